"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the XXH64
hashes of its word shingles.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and groups are what links connect.

Candidates come from the pigeonring principle.  Cut a fingerprint into m
segments on a ring.  If two differ in at most t bits overall, then from some
segment on, every chain of l consecutive segments differs in at most
``l * t / m`` bits.  The first segments of such a chain are therefore equal,
and of the next few all but one are: these form a join key.  Longer chains
are checked before the whole fingerprints are.

Copies share a fingerprint and collapse before any search.  Within a key,
fingerprints are first linked to the smallest and largest one; only keys
that still hold several groups compare members, and only across groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import free_name, save, slices, utf8, with_row_key
from zonalytics.operators.components import connected_components

BITS = 64


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    elif words:
        parts, n = [b" ".join(words)], 1
    else:
        return 0
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(p, seed) for p in parts), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 15):
        block = hashes[at : at + (1 << 15)]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(id, fp) of every row; a null text has no words and gets 0."""

    def run(batches):
        for batch in slices(batches):
            fps = [fingerprint(t, shingle, seed) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


class Ring:
    """Chain budgets of ``max_bits`` differing bits over ``segments`` ring segments."""

    def __init__(self, max_bits: int, segments: int):
        if BITS % segments or not 0 <= max_bits < segments:
            raise ValueError("segments must divide 64 and exceed max_bits")
        self.segments, self.width = segments, BITS // segments
        budget = [length * max_bits // segments for length in range(segments + 1)]
        #: The longest chain of each budget; it covers the shorter ones.
        self.chains = [(n, b) for n, b in enumerate(budget) if n and (n == segments or budget[n + 1] > b)]
        self.equal = max(n for n, b in enumerate(budget) if b == 0)
        self.reach = max(n for n, b in enumerate(budget) if b <= 1)
        #: Key masks: all segments up to ``reach``, without one of those that may differ.
        spare = range(self.equal, self.reach) if self.reach > self.equal else [None]
        self.masks = [self._mask([s for s in range(self.reach) if s != out]) for out in spare]

    def _mask(self, places) -> int:
        bits = sum(((1 << self.width) - 1) << (BITS - self.width * (s + 1)) for s in places)
        return bits - (1 << BITS) if bits >> (BITS - 1) else bits

    def rotated(self, fp: str) -> str:
        """SQL for ``fp`` turned so that the chain of ``slot`` starts at its highest bits."""
        turn = f"(slot div {len(self.masks)}) * {self.width}"
        return f"(shiftleft({fp}, int({turn})) | shiftrightunsigned({fp}, int({BITS} - {turn})))"

    def keys(self, fps: DataFrame) -> DataFrame:
        """(slot, key, fp): the join keys of every fingerprint."""
        slots = self.segments * len(self.masks)
        masks = "array({})".format(", ".join(f"{m}L" for m in self.masks))
        return fps.select("fp", F.expr(f"explode(sequence(0, {slots - 1}))").alias("slot")).select(
            "slot", F.expr(f"{self.rotated('fp')} & {masks}[slot % {len(self.masks)}]").alias("key"), "fp"
        )

    def near(self, a: str, b: str) -> Column:
        """Whether two fingerprints of one slot keep every chain's budget, the whole ring's last."""
        differ = self.rotated(f"({a} ^ {b})")
        return F.expr(
            " and ".join(f"bit_count({differ} & {self._mask(range(n))}L) <= {most}" for n, most in self.chains)
        )


def _components(edges: DataFrame) -> DataFrame:
    """(id, component) of every end of an edge (src, dst)."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return connected_components(ends, edges)


def linked_groups(fps: DataFrame, max_bits: int = 3, segments: int = 8) -> DataFrame:
    """(fp, root) of every fingerprint with a link to another; ``root`` names its group.

    ``fps`` holds distinct values in ``fp``.  Some without a link are there
    too, as groups of their own.
    """
    ring = Ring(max_bits, segments)
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ring.keys(fps.repartition(tasks, "fp"))  # each row becomes many keys
    shared = keys.groupBy("slot", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    members = save(keys.join(shared, ["slot", "key"]), "simhash-members")

    to_ends = [
        members.where((F.col("fp") != F.col(end)) & ring.near("fp", end)).select(
            F.col("fp").alias("src"), F.col(end).alias("dst")
        )
        for end in ("low", "high")
    ]
    first = _components(to_ends[0].union(to_ends[1]))
    rooted = save(
        members.join(first.withColumnRenamed("id", "fp"), "fp", "left").select(
            "slot", "key", "fp", F.coalesce("component", "fp").alias("root")
        ),
        "simhash-rooted",
    )

    mixed = rooted.groupBy("slot", "key").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 < r1")
    a = rooted.join(mixed.select("slot", "key"), ["slot", "key"])
    b = a.select(F.col("slot").alias("slot2"), F.col("key").alias("key2"), F.col("fp").alias("fp2"), F.col("root").alias("root2"))
    across = a.join(b, F.expr("slot = slot2 and key = key2 and root < root2") & ring.near("fp", "fp2"))
    second = _components(across.select(F.col("root").alias("src"), F.col("root2").alias("dst")))

    return (
        rooted.select("fp", "root")
        .distinct()
        .join(second.withColumnRenamed("id", "root"), "root", "left")
        .select("fp", F.coalesce("component", "root").alias("root"))
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    segments: int = 8,
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest id that links lead to, the row's own included.  It is null only
    where no row of the group has an id.  Repeated rows get equal results.
    """
    found = save(fingerprints(docs, id_col, text_col, shingle), "simhash-fingerprints")
    lowest = found.groupBy("fp").agg(F.min("id").alias("low"))
    linked = linked_groups(found.select("fp").distinct(), max_bits, segments).join(lowest, "fp")
    linked = save(linked, "simhash-groups")
    groups = linked.groupBy("root").agg(F.min("low").alias("component"))
    named = linked.join(groups, "root").select("fp", "component")
    labels = lowest.join(named, "fp", "left").select("fp", F.coalesce("component", "low").alias("component_id"))
    labels = save(labels, "simhash-labels")  # a table of its own lets Spark split the join where many rows are copies
    return found.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    A row without an id stays only if no row of its group has one.  Of rows
    with the same id, that with the smallest text stays.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, id_col, text_col, key)
    # row keys put null ids first; here they come last
    keyed = keyed.withColumn(key, F.when(F.col(id_col).isNull(), F.col(key) + F.lit(1 << 62)).otherwise(F.col(key)))
    labels = near_duplicates(keyed, key, text_col, **options)
    kept = labels.where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)
