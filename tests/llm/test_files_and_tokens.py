"""Round trips of archives and token files, token counts and URL rules."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, corpus
from zonalytics.llm import token_store, unigram, url_filter, warc
from zonalytics.llm.bpe import PieceEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://h/{i}", t) for i, t, *_ in corpus()] + [(None, None, "one"), (900, "http://x y", "é" * 3000), (901, "u", "é" * 3000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    files = warc.write_archives(table, str(tmp_path), sample_bytes=5000)
    found = {r["page_id"]: r for r in warc.read_archives(files, str(tmp_path)).collect()}
    newest = {}
    for page, _, html in pages:
        newest[html or ""] = max(page if page is not None else -1, newest.get(html or "", -1))
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, first = found[page], newest[html or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len((html or "").encode()), digest(html))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page == first else ("revisit", first))
        assert r["payload"] == ((html or "").encode() if page == first else None)
    assert warc.read_archives(warc.write_archives(table.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_cut_archives_are_an_error():
    out = io.BytesIO()
    out.close = lambda: None
    writer = warc.ArchiveWriter(out, 1000, 1000)
    for i in range(20):
        writer.add(b"record %d " % i * 20)
    writer.close()
    whole = out.getvalue()
    assert len(list(warc.read_archive(io.BytesIO(whole)))) == 20
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_archive(io.BytesIO(whole[:-3])))


def test_small_payloads_are_never_revisits(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id int, url string, html string")
    found = warc.read_archives(warc.write_archives(table, str(tmp_path), least_bytes=3), str(tmp_path))
    assert {r["page_id"]: r["refers_to"] for r in found.collect()} == {1: None, 2: None, 3: 4, 4: None}


@pytest.mark.parametrize("high", [1, 2, 300, 70_000, 1 << 32])
def test_token_blocks_round_trip(high):
    rng = np.random.default_rng(high)
    for size in (1, 511, 512, 5000):
        ids = rng.integers(0, high, size, dtype=np.uint64).astype(np.uint32)
        ids[:: 50] = high - 1
        assert np.array_equal(token_store.decode_group(token_store.encode_group(ids)), ids)


def test_token_files(spark, tmp_path):
    docs = spark.createDataFrame(corpus(), SCHEMA).repartition(3)
    files = token_store.write_tokens(docs, str(tmp_path), TOKENIZER, end_id=2)
    tokenizer, start, expected = PieceEncoder(TOKENIZER).tokenizer, 0, []
    for i, text, *_ in sorted(corpus()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_tokens(files, str(tmp_path)).collect())) == expected
    none = token_store.write_tokens(docs.limit(0), str(tmp_path), TOKENIZER, end_id=2)
    assert token_store.read_tokens(none, str(tmp_path)).count() == 0


def test_cached_pieces_give_the_tokenizers_ids():
    encoder, pick = PieceEncoder(TOKENIZER), random.Random(4)
    parts = ["a", "B", "é", "1", "!", "'s", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "\u3000", "<|endoftext|>", "漢字", "'ll"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bytes_for_unknown", [True, False])
def test_piece_counts_equal_the_tokenizers(bytes_for_unknown):
    """Whole-number scores make ties frequent."""
    from tokenizers import Tokenizer, models

    pick = random.Random(7)
    pieces = {"▁": -3.0} | {"".join(pick.choices("abc", k=pick.randint(1, 4))): -float(pick.randint(1, 6)) for _ in range(40)}
    pieces |= {"▁" + p: -float(pick.randint(1, 6)) for p in list(pieces)[1:15]}
    low = min(pieces.values())
    special = [("<unk>", low)] + [(f"<0x{i:02X}>", low) for i in range(256)] * bytes_for_unknown
    library = Tokenizer(models.Unigram([*special, *pieces.items()], 0, bytes_for_unknown))
    counter = unigram.PieceCounter(list(pieces.items()), bytes_for_unknown)
    for _ in range(1500):
        text = "".join(pick.choices("abc▁é", [5, 5, 5, 2, 1], k=pick.randint(1, 25)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_url_rules(spark):
    rules = [
        ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
        ("block", "example.com", "/en/pri"), ("block", "net", ""), ("allow", "net", "/a/b"),
    ]
    urls = [
        None, "", "no host", "http://example.com", "http://EXAMPLE.com/en/", "http://a.example.com/en/x?y#z", "http://www.example.com/en/",
        "http://www.example.com/en/private", "http://notexample.com/en/", "http://x.net", "http://net/a/bc", "http://net/a", "a://com/?x", "http://org/en/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [(len(h), len(p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, *best[2:]), url


def test_white_pieces_are_encoded_by_themselves():
    """The vocabulary has a token for both of these pieces together."""
    encoder, pieces = PieceEncoder(TOKENIZER), [" \xa0", " \xa0 "]
    encoder._learn(pieces)
    for piece in pieces:
        ids = encoder.tokenizer.encode(piece, add_special_tokens=False).ids
        assert np.frombuffer(encoder.known.values[piece], "<u4").tolist() == ids
