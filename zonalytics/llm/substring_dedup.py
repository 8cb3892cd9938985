"""Removal of word passages that occur earlier in a corpus, by super-k-mers.

Every run of ``size`` words is a window.  Its minimiser is the smallest hash
of the shorter word runs inside it.  Consecutive windows mostly share their
minimiser, and equal windows always have equal ones; so they travel together as one packed
string to the bucket of the minimiser, where windows are sorted and each
distinct one keeps its first place.

Two steps keep the strings few.  A minimiser that occurs once has no repeats,
so its windows never travel; and equal strings are merged on the way, which
leaves one of thousands of copies.  A bucket with very many different strings
(a common phrase in changing company) is dealt out by single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import free_name, save, slices, utf8, with_row_key

#: Words in the runs that minimisers are chosen from.
SEED_WORDS = 6
#: Low bits of a hash that hold its place among the words at hand.
PLACE = np.uint64((1 << 28) - 1)
#: Buckets with more distinct strings are dealt out by window.
HEAVY_STRINGS = 2_000


def super_kmers(words: list[bytes], lengths: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(document, first window, windows, minimiser) of each super-k-mer.

    ``words`` are those of several documents in a row, ``lengths`` their
    numbers of words.
    """
    seeds = min(SEED_WORDS, size)
    n = len(words) - size + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - seeds + 1, np.uint64)
    for i in range(seeds):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - seeds + 1 + i]
    runs ^= runs >> np.uint64(32)  # high bits of products are the better ones; spread them
    runs *= np.uint64(0xD6E8FEB86659FD93)
    # the place in the low bits makes equal hashes differ: the first one is the minimiser
    low = runs & ~PLACE | np.arange(len(runs), dtype=np.uint64)
    span, width = size - seeds + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    place = np.minimum(low[:n], low[span - width : span - width + n]) & PLACE

    doc = np.repeat(np.arange(len(lengths)), lengths)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.flatnonzero(doc[:n] == doc[size - 1 :])
    if not len(inside):
        return (np.empty(0, np.int64),) * 4
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (doc[inside[1:]] != doc[inside[:-1]])
    at = np.flatnonzero(new)
    first = inside[at]
    return doc[first], first - begins[doc[first]], np.diff(at, append=len(inside)), runs[place[first]].view(np.int64)


def _mentions(docs: DataFrame, size: int) -> DataFrame:
    """(seed, key, first, n) of every super-k-mer of ``docs`` (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.split() for t in utf8(batch.column(1))]
            lengths = np.array([len(t) for t in texts], np.int64)
            doc, first, n, seed = super_kmers([w for t in texts for w in t], lengths, size)
            keys = batch.column(0).to_numpy(zero_copy_only=False)[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(keys, pa.int64()), pa.array(first, pa.int32()), pa.array(n, pa.int32())],
                ["seed", "key", "first", "n"],
            )

    return docs.mapInArrow(run, "seed bigint, key bigint, first int, n int")


def _packed(docs: DataFrame, size: int) -> DataFrame:
    """(seed, words, key, first): the super-k-mers in ``mentions`` of ``docs`` (key, text, mentions) as strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[list] = [[], [], [], []]
            for key, text, listed in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2)):
                words = text.split()
                seeds, firsts, counts = (c.to_pylist() for c in listed.values.flatten())
                out[0] += seeds
                out[1] += [b" ".join(words[a : a + n + size - 1]) for a, n in zip(firsts, counts)]
                out[2] += [key] * len(seeds)
                out[3] += firsts
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(out, kinds)], ["seed", "words", "key", "first"]
            )

    return docs.select("key", "text", "mentions").mapInArrow(run, "seed bigint, words binary, key bigint, first int")


def _first_places(strings: DataFrame, size: int) -> DataFrame:
    """(key, at) of the first place of every distinct window in ``strings`` (seed, words, key, first)."""
    heavy = strings.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HEAVY_STRINGS)
    heavy = save(heavy, "frequent-seeds")
    words = F.split(F.col("words").cast("string"), " ")
    numbers = F.sequence(F.lit(0), F.size("list") - size)
    window = F.array_join(F.slice("list", F.col("i") + 1, size), " ")
    marked = strings.join(heavy, "seed", "left")
    light = marked.where("n is null").select(F.col("seed").alias("bucket"), "words", "key", "first")
    single = (
        marked.where("n is not null")
        .withColumn("list", words)
        .select("*", F.explode(numbers).alias("i"))
        .select(window.alias("one"), "key", (F.col("first") + F.col("i")).alias("first"))
        .groupBy("one")
        .agg(F.min(F.struct("key", "first")).alias("place"))
        .select(F.xxhash64("one").alias("bucket"), F.col("one").cast("binary").alias("words"), "place.*")
    )
    return (
        light.union(single)
        .repartition("bucket")
        .withColumn("list", words)
        .select("bucket", "list", "key", "first", F.explode(numbers).alias("i"))
        .select("bucket", window.alias("window"), F.struct("key", (F.col("first") + F.col("i")).alias("at")).alias("place"))
        .groupBy("bucket", "window")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20
) -> DataFrame:
    """(id, n_words, n_removed, kept_sha256, kept) of every row of ``docs``.

    A window of ``size`` words is a repeat if the same words also start
    earlier: in a document of smaller id, or earlier in the same one.  The
    words that repeats cover are removed; ``kept`` holds the others, joined by
    single spaces.  Null texts have no words, and texts of fewer than ``size``
    words stay whole.  Rows with null or repeated ids count as documents of
    their own, in the order of id and text.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, id_col, text_col, key)
    rows = keyed.select(F.col(key).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    mentions = _mentions(rows.select("key", "text"), size)
    shared = mentions.groupBy("seed").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("seed")
    shared = save(shared, "shared-seeds")  # a table of its own lets Spark split the join at frequent minimisers
    listed = save(
        mentions.join(shared, "seed").groupBy("key").agg(F.collect_list(F.struct("seed", "first", "n")).alias("mentions")),
        "shared-minimisers",
    )

    packed = _packed(rows.join(listed, "key"), size)
    strings = save(
        packed.groupBy("seed", "words").agg(F.min(F.struct("key", "first")).alias("place")).select("seed", "words", "place.*"),
        "packed-windows",
    )
    places = save(_first_places(strings, size).groupBy("key").agg(F.collect_list("at").alias("firsts")), "first-windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, digests, kept = [], [], [], []
            for text, windows, firsts in zip(utf8(batch.column(1)), batch.column(2), batch.column(3)):
                words = text.split()
                n_words.append(len(words))
                if windows.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    _, begin, n = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in windows.values.flatten())
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + n, -1)
                    repeat = np.cumsum(edge)[:-1] > 0
                    if firsts.is_valid:
                        repeat[firsts.values.to_numpy(zero_copy_only=False)] = False
                    starts = np.flatnonzero(repeat)
                    cover = np.zeros(len(words) + 1, np.int64)
                    cover[starts] += 1
                    cover[starts + size] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    whole = rows.join(listed, "key", "left").join(places, "key", "left").select("id", "text", "mentions", "firsts")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept string"
    return save(whole.mapInArrow(run, schema), "passages-removed").withColumnRenamed("id", id_col)
