"""Graph helpers: dense row positions and connected components.

Connected components use the alternating large-star / small-star rounds
of Kiveris et al. (2014, "Connected components in MapReduce and beyond"),
which converge in O(log^2 n) rounds; every round writes its links as a
table.  Dense positions come from per-partition offsets of a
range-partitioned sort, so they follow the key order and need no
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.session import cut_lineage, write_table


def dense_index(df: DataFrame, key, out: str = "pos") -> DataFrame:
    """Add ``out`` = 0-based position in ascending order of ``key``.

    ``key`` is a column name or a list of sort columns that together are
    unique.  A range-partitioned sort puts rows in global order; each
    partition's offset comes from one small count per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ordered = cut_lineage(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets: list = []
    running = 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(running)]
        running += n
    offset_of = F.create_map(*offsets) if offsets else F.create_map(F.lit(0), F.lit(0))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.select(*df.columns, (offset_of[F.col("_pid")] + local).cast("bigint").alias(out))


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _undirected(edges)
    low = sym.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    return (
        sym.where(F.col("b") > F.col("a"))
        .join(low, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    )
    low = oriented.groupBy("a").agg(F.min("b").alias("m"))
    joined = oriented.join(low, "a")
    leaves = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return leaves.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable from id.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` (any direction).
    Rounds go on until one changes nothing.
    """
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b")).distinct()
    current = write_table(links, "component-links")
    changed = True
    while changed:
        nxt = write_table(_small_star(_large_star(current)), "component-links")
        changed = not (nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty())
        current = nxt
    sym = _undirected(current)
    comp = sym.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("component"))
    return (
        vertices.select("id")
        .join(comp.withColumnRenamed("a", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def number_groups(labels: DataFrame, group: str, out: str = "cluster", keep: DataFrame | None = None) -> DataFrame:
    """Renumber groups 0, 1, ... in order of each group's smallest zone_id.

    ``labels`` has zone_id and ``group``; null groups map to -1.  The
    mapping has one row per group and is ranked by the group's minimum.
    """
    firsts = labels.where(F.col(group).isNotNull()).groupBy(group).agg(F.min("zone_id").alias("_first"))
    ranked = dense_index(firsts, "_first", "_rank")
    return labels.join(ranked.select(group, "_rank"), group, "left").select(
        *[c for c in labels.columns if c != group],
        F.coalesce(F.col("_rank").cast("int"), F.lit(-1)).alias(out),
    )
