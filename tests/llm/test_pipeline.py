"""The chain of corpus stages, and the operators' jobs that it uses, on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from zonalytics.llm import packing, quality, unigram
from zonalytics.llm.ranks import read_ranks
from zonalytics.llm.rows import Known

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(pick, n=150):
    """Invented prose with the small words that running text has."""
    small = ["the", "of", "and", "to", "in", "is", "that", "for", "with", "as"]
    words = [pick.choice(small) if i % 3 == 0 else "".join(pick.choices("abdeghilmnorstu", k=pick.randint(4, 8))) for i in range(n)]
    lines = [" ".join(words[i : i + 10]) for i in range(0, n, 10)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    texts = [prose(pick) for _ in range(40)]
    question = prose(pick, 30)
    shared = texts[3].split("\n")[2:7]
    texts += [
        texts[0],  # 40: a copy
        "$$$ ### !!! $$$",  # 41: junk
        prose(pick, 60) + "\n" + question + "\n" + prose(pick, 60),  # 42: holds a benchmark text
        "\n".join([*prose(pick).split("\n"), *shared]),  # 43: repeats five lines
        None,  # 44
        "",  # 45
    ]
    documents = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return documents + [documents[5]], [(1, question), (2, None)]  # one row comes twice


def test_pipeline(spark, rows, tmp_path):
    documents, items = rows
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r["doc_id"]: r["n_tokens"] for r in batches}
    assert len(batches) == len(tokens)  # each document once, and short enough for one piece
    assert set(tokens) == {*range(40), 43}
    encoding = read_ranks(RANKS)
    texts = {r[0]: r[1] for r in documents}
    texts[43] = "\n".join(texts[43].split("\n")[:15])
    assert tokens == {i: len(encoding.encode_ordinary(texts[i])) + 1 for i in tokens}


def test_stages_keep_the_columns(spark, rows, tmp_path):
    documents, items = rows
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([*documents, (None, "a b", None, None, None)], SCHEMA)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, str(tmp_path))
            assert found.dtypes == docs.dtypes, name
            assert found.count() <= table.count()


def test_keep_good(spark, rows):
    docs = spark.createDataFrame(rows[0], SCHEMA)
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == sorted([*range(41), 42, 43, 5])


def test_pack_documents(spark, rows):
    docs = spark.createDataFrame(rows[0], SCHEMA)
    found = packing.pack_documents(docs, RANKS, max_length=256, buckets=3, batch_tokens=1024).collect()
    encoding = read_ranks(RANKS)
    sizes = {r[0]: len(encoding.encode_ordinary(r[1] or "")) + 1 for r in rows[0]}
    total = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["first_token"] == 256 * r["piece"] and r["n_tokens"] <= r["bucket"] <= 256
        total[r["doc_id"]] += r["n_tokens"]
    sizes[5] *= 2
    assert total == sizes
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0


def test_count_pieces(spark, rows):
    docs = spark.createDataFrame(rows[0], SCHEMA)
    found = {(r["doc_id"], r["n_chars"], r["n_tokens"]) for r in unigram.count_pieces(docs, PIECES).collect()}
    counter = unigram.read_vocabulary(PIECES)
    expected = {(i, len(t or ""), counter.count("▁" + t.replace(" ", "▁")) if t else 0) for i, t, *_ in rows[0]}
    assert found == expected
    assert all(0 < n <= size for _, size, n in expected if size)
    assert unigram.count_pieces(docs.limit(0), PIECES).count() == 0


def test_kept_words_are_bounded_in_bytes():
    known = Known(most_bytes=1_000_000)
    for i in range(200):
        long_words = [f"{i}" + "x" * 10_000, "short"]
        for word in known.missing([long_words]):
            known.values[word] = i
        assert all(word in known.values for word in long_words)
        assert sum(map(len, known.values)) <= 1_100_000
