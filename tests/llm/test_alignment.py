"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, corpus
from zonalytics.llm import alignment

A_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_alphabet():
    """The characters by which a byte-level vocabulary writes the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_alignment(rows):
    a_model, b_model = Tokenizer.from_file(A_PATH), sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    a_model.encode_special_tokens = True
    alphabet = byte_alphabet()

    def groups(text):
        encoded = a_model.encode(" " + text, add_special_tokens=False)
        a = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
        a_bytes = bytes(alphabet[c] for t in encoded.tokens for c in t)
        ids = b_model.encode(text)
        parts = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, b_model.id_to_piece(ids))]
        if not (a_bytes == b"".join(parts) == (" " + text).encode()):
            return []
        out, at_a, at_b, start_a, start_b = [], 0, 0, 0, 0
        ends_a, ends_b = np.cumsum([n for _, n in a]).tolist(), np.cumsum(list(map(len, parts))).tolist()
        for end in sorted(set(ends_a) & set(ends_b)):
            at_a, at_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            out.append(([i for i, _ in a[start_a:at_a]], ids[start_b:at_b]))
            start_a, start_b = at_a, at_b
        return out

    found = [(i, groups(text) if text else []) for i, text, *_ in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for _, g in found]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return sorted(
        (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(),
            sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()),
            hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest() if g else "",
        )
        for (i, g), own in zip(found, links)
    )


ODD = [
    " ", "  ", " x", "x ", "x  ", "a\n b", "\n", "a \n\n  b\t", "<|endoftext|> <s> x", "a▁b", "日本語のテキスト です", "a b", "é 🙂🙂",
    "0" * 500, "\x00", "zz" * 300 + "  " * 50 + "ñ",
]


@pytest.mark.parametrize("chunk_chars", [1 << 16, 16])
def test_equal_to_plain_version(spark, chunk_chars):
    rows = corpus(seed=4)
    rows += [(1000 + i, text, "k", "n") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = alignment.align_tokens(docs, A_PATH, B_PATH, chunk_chars=chunk_chars)
    assert sorted(map(tuple, found.collect())) == plain_alignment(rows)


def test_fragments_join_in_any_grouping():
    pick = random.Random(7)

    def equal(x, y):
        return all(np.array_equal(getattr(x, f), getattr(y, f)) for f in vars(x))

    def part(ids, ends, bounds, n):
        """The tokens that end in the n-th part; each side has bounds of its own."""
        own = []
        for i, e, b in zip(ids, ends, bounds):
            keep = (e > b[n]) & (e <= b[n + 1])
            own += [i[keep], e[keep]]
        return alignment.Fragment.of(*own)

    for _ in range(2000):
        ends = [np.array(sorted(pick.sample(range(1, 40), pick.randint(0, 20))), np.int64) for _ in "ab"]
        ids = [np.arange(len(e)) for e in ends]
        bounds = [[0, *sorted(pick.choices(range(41), k=2)), 41] for _ in "ab"]
        x, y, z = (part(ids, ends, bounds, n) for n in range(3))
        whole = alignment.Fragment.of(ids[0], ends[0], ids[1], ends[1])
        assert equal((x + y) + z, whole)
        assert equal(x + (y + z), whole)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id bigint, text string")
    for chunk_chars in (1, 100):
        found = alignment.align_tokens(docs, A_PATH, B_PATH, chunk_chars=chunk_chars).collect()
        assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in found) == [(0, 2, 4), (0, 2, 4), (3, 0, 0)]
        assert alignment.align_tokens(docs.limit(0), A_PATH, B_PATH, chunk_chars=chunk_chars).count() == 0
