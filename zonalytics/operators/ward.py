"""Exact Ward trees, merged in rounds of reciprocal nearest clusters.

Ward linkage is reducible: merging two clusters never brings the result
nearer to a third than the closer of the two was.  So all pairs that are each
other's nearest can merge in one round (Murtagh 1983), and a cluster keeps its
nearest neighbour until that neighbour merges.  Each round searches only for
the new clusters and for those that lost their neighbour, which keeps the whole
tree at the quadratic work that exact Ward needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.components import connected_components, dense_index, number_groups
from zonalytics.operators.tiles import over_tiles, squared_distances
from zonalytics.session import cut_lineage, write_table

CLUSTER = ["cid", "size", "c", "minleaf"]
NO_TREE = "step int, left_id bigint, right_id bigint, height double, size bigint"


def _nearest_in_block(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Each cluster's nearest other one of the block; ties go to the smallest id."""
    others = others.sort_values("cid")
    if some.empty or others.empty:
        return pd.DataFrame(columns=[*CLUSTER, "height", "nn"])
    a, b = some["size"].to_numpy(float)[:, None], others["size"].to_numpy(float)[None, :]
    height = np.sqrt(2.0 * (a * b) / (a + b)) * np.sqrt(squared_distances(some["c"], others["c"]))
    height[some["cid"].to_numpy()[:, None] == others["cid"].to_numpy()[None, :]] = np.inf
    best = height.argmin(axis=1)
    found = some[CLUSTER].assign(height=height[np.arange(len(some)), best], nn=others["cid"].to_numpy()[best])
    return found[np.isfinite(found["height"])]


def _with_nearest(some: DataFrame, clusters: DataFrame, n: int) -> DataFrame:
    """``some`` clusters with ``height`` and ``nn`` of the nearest of all ``clusters``."""
    schema = "cid bigint, size bigint, c array<double>, minleaf bigint, height double, nn bigint"
    found = over_tiles(some.select(*CLUSTER), clusters.select(*CLUSTER), "cid", n, _nearest_in_block, schema)
    best = F.min(F.struct("height", "nn")).alias("best")
    carried = [F.any_value(column).alias(column) for column in CLUSTER[1:]]
    return found.groupBy("cid").agg(*carried, best).select(*CLUSTER, "best.height", "best.nn")


def _reciprocal_pairs(state: DataFrame, number: int) -> DataFrame:
    """Merges of one round: both ids, height and the merged cluster."""
    a, b = state.alias("a"), state.alias("b")
    size = F.col("a.size") + F.col("b.size")
    minleaf = F.least("a.minleaf", "b.minleaf")
    centre = F.zip_with("a.c", "b.c", lambda p, q: (p * F.col("a.size") + q * F.col("b.size")) / size)
    mutual = (F.col("a.nn") == F.col("b.cid")) & (F.col("b.nn") == F.col("a.cid")) & (F.col("a.cid") < F.col("b.cid"))
    return a.join(b, mutual).select(
        F.col("a.cid").alias("left_id"),
        F.col("b.cid").alias("right_id"),
        F.col("a.height").alias("height"),
        # A round number and the smallest leaf name a merged cluster.
        (F.lit((number + 1) << 32) + minleaf).alias("cid"),
        size.alias("size"),
        centre.alias("c"),
        minleaf.alias("minleaf"),
        F.lit(number).alias("round"),
    )


def ward_linkage(points: DataFrame) -> DataFrame:
    """Full Ward merge tree of (zone_id, features): (step, left_id, right_id, height, size).

    Leaves are 0..n-1 in zone_id order; merges are numbered by height and
    merge s creates cluster n + s.  Fewer than two points give no rows.
    """
    leaves = dense_index(points.select("zone_id", "features"), "zone_id", "cid")
    return linkage(leaves.select("cid", F.lit(1).cast("bigint").alias("size"), F.col("features").alias("c"), F.col("cid").alias("minleaf")))


def linkage(start: DataFrame) -> DataFrame:
    """``ward_linkage`` from clusters numbered from 0: (cid, size, c, minleaf), the last two being mean and number again."""
    n = left = start.count()
    if n < 2:
        return start.sparkSession.createDataFrame([], NO_TREE)
    state = write_table(_with_nearest(start, start, n), "ward-clusters")
    rounds: list[DataFrame] = []
    refreshed = False
    while left > 1:
        merged = write_table(_reciprocal_pairs(state, len(rounds)), "ward-merges")
        count = merged.count()
        if count == 0:
            # Rounding can break a tie between neighbours found in different rounds.
            if refreshed:
                raise ValueError("no two clusters are nearest to each other: are all features finite?")
            state, refreshed = write_table(_with_nearest(state, state, left), "ward-clusters"), True
            continue
        rounds.append(merged)
        refreshed = False
        left -= count
        gone = merged.select(F.explode(F.array("left_id", "right_id")).alias("gone"))
        kept = state.join(gone, F.col("cid") == F.col("gone"), "left_anti")
        settled = kept.join(gone, F.col("nn") == F.col("gone"), "left_anti")
        bereft = kept.join(gone, F.col("nn") == F.col("gone"), "left_semi")
        new = merged.select(*CLUSTER)
        searching = bereft.select(*CLUSTER).unionByName(new)
        everyone = kept.select(*CLUSTER).unionByName(new)
        if left > 1:
            state = write_table(settled.unionByName(_with_nearest(searching, everyone, left)), "ward-clusters")
    return _numbered(rounds, n)


def _numbered(rounds: list[DataFrame], n: int) -> DataFrame:
    """Merges of all rounds in height order, with clusters named by their step."""
    merges = rounds[0]
    for later in rounds[1:]:
        merges = merges.unionByName(later)
    merges = merges.select("left_id", "right_id", "height", "size", "round", "cid")
    ordered = cut_lineage(dense_index(merges, ["height", "round", "cid"], "step"))
    names = ordered.select("cid", (F.col("step") + n).alias("name"))
    out = ordered.drop("cid")
    for side in ("left_id", "right_id"):
        named = names.withColumnRenamed("cid", side)
        out = out.join(named, side, "left").withColumn(side, F.coalesce("name", side)).drop("name")
    return out.select(
        F.col("step").cast("int").alias("step"),
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "height",
        "size",
    )


def flat_clusters(tree: DataFrame, points: DataFrame, keep_steps) -> DataFrame:
    """(zone_id, cluster) after applying the merges selected by ``keep_steps``.

    The kept merges are edges of a forest over leaves and merged ids;
    connected components give the groups, numbered by smallest zone_id.
    """
    leaves = dense_index(points.select("zone_id"), "zone_id", "leaf")
    kept = tree.where(keep_steps)
    n = leaves.count()
    edges = kept.select(F.col("left_id").alias("src"), (F.col("step") + F.lit(n)).alias("dst")).unionByName(
        kept.select(F.col("right_id").alias("src"), (F.col("step") + F.lit(n)).alias("dst"))
    )
    verts = leaves.select(F.col("leaf").alias("id"))
    comp = connected_components(verts, edges)
    labelled = leaves.join(comp.withColumnRenamed("id", "leaf"), "leaf").select("zone_id", "component")
    return number_groups(labelled, "component", "cluster")
