"""Documents drawn so that their words look like those of a target text collection.

Word runs are hashed into buckets by CRC-32.  A bucket's gain is how much
more often the target holds it than the corpus, as a logarithm; a document's
weight is the sum over its features.  Adding Gumbel noise to the weights and
taking the greatest sums draws documents without replacement, each with
a chance in proportion to the exponential of its weight.

CRCs are computed for many features at once: features of equal length form
the rows of a byte matrix, and each column updates all their CRCs together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import save, slices, utf8
from zonalytics.operators.components import dense_index

#: Makes letters lower case and everything that isn't a letter or digit of ASCII a space; other bytes stay.
PLAIN = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A column costs about the same for one row as for thousands; the few longer features take a CRC each.
MOST_COLUMNS = 256
BLOCK_BYTES = 1 << 20
MOST_WAITING = 200_000


def crc_table() -> np.ndarray:
    """CRC-32 of every single byte, without the initial and final inversion."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    return crc


def crc32_of_all(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature, in their order."""
    table = crc_table()
    data = np.frombuffer(b"".join(features), np.uint8)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    crcs = np.empty(len(features), np.uint32)
    for rows in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = lengths[rows[0]] if len(rows) else 0
        if length > MOST_COLUMNS:
            crcs[rows] = [zlib.crc32(features[row]) for row in rows]
            continue
        matrix = data[starts[rows, None] + np.arange(length)]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = table[(crc ^ column) & 0xFF] ^ (crc >> 8)
        crcs[rows] = ~crc
    return crcs


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks of bounded size."""
    plain, at = text.translate(PLAIN), 0
    while at < len(plain):
        end = plain.find(b" ", at + BLOCK_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def word_runs(text: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """(words, their runs of 1 to ``longest`` words) of each block; a run belongs to the block it ends in."""
    before: list[bytes] = []
    for words in word_blocks(text):
        joined, runs = before + words, list(words)
        for size in range(2, longest + 1):
            first = max(0, len(before) - size + 1)
            runs += map(b" ".join, zip(*(joined[first + i :] for i in range(size))))
        before = joined[-(longest - 1) :] if longest > 1 else []
        yield len(words), runs


def hashed(texts: list[bytes], longest: int, n_buckets: int) -> tuple[list[int], list[np.ndarray]]:
    """Number of words and feature buckets of every text."""
    n_words = [0] * len(texts)
    buckets: list[list[np.ndarray]] = [[np.empty(0, np.int32)] for _ in texts]
    waiting: list[tuple[int, list[bytes]]] = []
    size = 0

    def hash_waiting() -> None:
        distinct = list(set().union(*(runs for _, runs in waiting)))
        bucket = dict(zip(distinct, (crc32_of_all(distinct) % n_buckets).tolist())).__getitem__
        for row, runs in waiting:
            buckets[row].append(np.fromiter(map(bucket, runs), np.int32, len(runs)))
        waiting.clear()

    for row, text in enumerate(texts):
        for n, runs in word_runs(text, longest):
            n_words[row] += n
            waiting.append((row, runs))
            size += len(runs)
            if size > MOST_WAITING:
                hash_waiting()
                size = 0
    hash_waiting()
    return n_words, [np.concatenate(b) for b in buckets]


def feature_buckets(docs: DataFrame, id_col: str, text_col: str, longest: int, n_buckets: int) -> DataFrame:
    """(id, n_words, buckets) of every row, with a bucket for each feature, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, buckets = hashed(utf8(batch.column(1)), longest, n_buckets)
            ends = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(buckets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), lists], ["id", "n_words", "buckets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, buckets array<int>")


def bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features fall into each bucket; tasks send one sum for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = features.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    counts = np.zeros(n_buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one added to all counts."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist())
    ratios = (float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n)) for s, t in pairs)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    longest: int = 1,
    n_buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, and ``rank`` counts them from 1 in order of falling score; it is
    null for the others.  Equal scores go by the smaller id.  Null and empty
    texts have no features and weight 0.  Noise depends on seed and id alone, so
    repeated rows get equal scores (and neighbouring ranks); a null id
    counts as an empty one, and comes first among equals.
    """
    features = save(feature_buckets(docs, id_col, text_col, longest, n_buckets), "feature-buckets")
    wanted = feature_buckets(target.select(F.lit(0).alias("id"), F.col(target_col).alias("text")), "id", "text", longest, n_buckets)
    gains = bucket_gains(bucket_counts(features, n_buckets), bucket_counts(wanted, n_buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[batch.column(2).flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            weights = sums[ends] - sums[ends - sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(weights)], ["id", "n_words", "n_features", "weight"]
            )

    kind = features.schema["id"].dataType.simpleString()
    weighted = features.mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    long_enough = F.col("n_words") >= least_words
    scored = save(
        weighted.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (~long_enough).alias("short")),
        "resampling-scores",
    )
    drawn = scored.where("not short").count() * percent // 100
    placed = dense_index(scored.withColumn("falling", -F.col("score")), ["short", "falling", "id"], "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
