"""Resampling towards a target text collection against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, corpus
from zonalytics.llm import resampling


def features(text, longest):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, longest, n_buckets=10_000):
    def buckets(texts):
        return Counter(zlib.crc32(f.encode()) % n_buckets for t in texts for f in features(t, longest))

    s, t = buckets(r[1] for r in rows), buckets(target)
    all_s, all_t = s.total(), t.total()
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (all_s + n_buckets) / ((s[b] + 1) * (all_t + n_buckets)))) for b in range(n_buckets)
    ]
    out = {}
    for i, text, *_ in rows:
        own = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % n_buckets] for f in own)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [i for i, text, *_ in rows if len(features(text, 1)) >= 20]
    for rank, i in enumerate(sorted(able, key=lambda i: (-out[i][2], i))[: 10 * len(able) // 100]):
        out[i][3] = rank + 1
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_equal_to_plain_version(spark, longest, monkeypatch):
    rows = corpus(seed=3, n=150)
    target = ["w1 w2 w3 the W4", "w1 w5, w6", None, "é"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: list(r[1:]) for r in resampling.resample(docs, wanted, longest=longest).collect()}
    assert got == plain_resample(rows, target, longest)
    assert any(v[3] for v in got.values())


def test_crcs_and_blocks():
    pick = random.Random(2)
    words = [pick.randbytes(pick.choice([0, 1, 2, 7, 7, 7, 40, 300])) for _ in range(500)]
    assert resampling.crc32_of_all(words).tolist() == [zlib.crc32(w) for w in words]
    text = b"ab, " * (resampling.BLOCK_BYTES // 2) + b"end"  # several blocks
    (n_words,), (one,) = resampling.hashed([text], 2, 10_000)
    assert n_words == text.count(b"ab") + 1
    assert len(one) == 2 * n_words - 1
    assert sorted(set(one.tolist())) == sorted({zlib.crc32(f) % 10_000 for f in (b"ab", b"end", b"ab ab", b"ab end")})


def test_odd_rows(spark):
    text = " ".join(["w"] * 20)
    rows = [(None, text)] * 5 + [(4, text)] * 6 + [(5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = resampling.resample(docs, docs.select("text"), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert {(r["n_features"], r["weight"]) for r in found if r["doc_id"] in (5, 6)} == {(0, 0)}
    assert resampling.resample(docs.limit(0), docs).count() == 0
