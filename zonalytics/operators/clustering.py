"""Feature standardisation, silhouettes, density clusters and tiers.

Points are ``(zone_id, features array<double>)``.  What compares points with
each other works on pairs of bounded blocks and keeps a few values a point;
only silhouettes need all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.functions.numeric import round_half_even
from zonalytics.operators.components import connected_components, dense_index, number_groups
from zonalytics.operators.neighbors import NearBlocks, knn, over_near_blocks
from zonalytics.operators.tiles import over_tiles, squared_distances
from zonalytics.session import cut_lineage

#: Points in a block for silhouettes, which hold only a small part of its distances at once.
SILHOUETTE_ROWS = 32_768


def standardize(zones: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Nulls to 0, then z-scores with the population deviation; constants give 0.

    Means and deviations are one aggregate of 2 x columns scalars.
    """
    filled = zones.select("zone_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).collect()[0]
    scaled = []
    for i, c in enumerate(columns):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        if not s:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((F.col(c) - F.lit(m)) / F.lit(s))
    return filled.select("zone_id", F.array(*[F.col(c) for c in columns]).alias("raw"), F.array(*scaled).alias(out))


def _distance_sums(some: pd.DataFrame, others: pd.DataFrame, clusters: int) -> pd.DataFrame:
    """Sum of the distances from each point to the block's members of every cluster.

    Points that share their clusters in all labellings stand together, so that
    their distances are summed once.  Squares come from a matrix product, which
    would be inexact for close points; those are compared anew.
    """
    if some.empty or others.empty:
        return pd.DataFrame(columns=["zone_id", "sums"])
    p, q = np.stack(some["features"].to_numpy()), np.stack(others["features"].to_numpy())
    kinds, kind = np.unique(np.stack(others["clusters"].to_numpy()), axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    q, kind = q[order], kind.ravel()[order]
    member = np.zeros((len(kinds), clusters))
    member[np.arange(len(kinds))[:, None], kinds] = 1.0
    norms = (p**2).sum(axis=1)
    left = np.hstack([p, norms[:, None], np.ones((len(p), 1))])
    right = np.vstack([-2 * q.T, np.ones(len(q)), (q**2).sum(axis=1)])
    sums = np.zeros((len(p), clusters))
    for j in range(0, len(q), 512):  # a part's distances stay in the processor's cache
        own = kind[j : j + 512]
        here = np.arange(own[0], own[-1] + 1)
        of_kind = (own[:, None] == here).astype(float)
        for i in range(0, len(p), 128):
            squares = left[i : i + 128] @ right[:, j : j + 512]
            close = 1e-5 * norms[i : i + 128, None]
            if squares.min() <= close.max():
                a, b = np.divmod(np.flatnonzero(squares <= close), len(own))
                squares[a, b] = ((p[i + a] - q[j + b]) ** 2).sum(axis=1)
            distances = np.sqrt(squares, out=squares)
            sums[i : i + 128] += distances @ of_kind @ member[here] if len(here) < clusters else distances @ member[own]
    return pd.DataFrame({"zone_id": some["zone_id"], "sums": list(sums)})


def silhouette(points: DataFrame, labels: DataFrame, label_key: Sequence[str] = (), rows: int = SILHOUETTE_ROWS) -> DataFrame:
    """Per zone: (b - a) / max(a, b) with plain Euclidean distance; 0 in clusters of one.

    ``labels`` is (zone_id, cluster); with ``label_key`` columns, e.g. the k of
    a sweep, it holds several labellings of every zone, scored in one pass.
    Blocks of about ``rows`` points meet, and return one sum for each point and
    cluster of all labellings.
    """
    packed = labels.groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct(*label_key, "cluster"))).alias("packed"))
    pts = cut_lineage(points.select("zone_id", "features").join(packed, "zone_id"))
    counts = pts.select(F.posexplode("packed").alias("slot", "key")).groupBy("slot", "key.cluster").count().collect()
    if not counts:
        return labels.select(*label_key, "zone_id", "cluster", F.lit(0.0).alias("silhouette")).limit(0)
    slots, clusters, sizes = zip(*sorted(map(tuple, counts)))

    def number(slot: Column, cluster: Column) -> Column:
        return F.struct(slot.cast("int").alias("slot"), cluster.cast("int").alias("cluster"))

    numbers = F.array(*[number(F.lit(s), F.lit(c)) for s, c in zip(slots, clusters)])
    numbered = F.transform("packed", lambda x, slot: (F.array_position(numbers, number(slot, x["cluster"])) - 1).cast("int"))
    sides = pts.select("zone_id", "features", numbered.alias("clusters"))

    def add(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _distance_sums(some, others, len(sizes))

    parts = over_tiles(sides, sides, "zone_id", pts.count(), add, "zone_id bigint, sums array<double>", rows)
    sums = parts.groupBy("zone_id").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(sizes))]).alias("sums"))
    per = pts.select("zone_id", F.posexplode("packed").alias("slot", "key")).join(sums, "zone_id")

    def mean_to(own: bool) -> list[Column]:
        """Mean distance to each cluster that is the zone's own one, or not, and null for the others."""
        return [
            F.when(
                (F.col("slot") == slot) & ((F.col("key.cluster") == cluster) == F.lit(own)),
                F.try_divide(F.col("sums")[i], F.lit(float(size - own))),
            )
            for i, (slot, cluster, size) in enumerate(zip(slots, clusters, sizes))
        ]

    per = per.withColumn("a", F.array_min(F.array(*mean_to(True)))).withColumn("b", F.array_min(F.array(*mean_to(False))))
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return per.select(
        *[F.col("key")[k].alias(k) for k in label_key], "zone_id", F.col("key.cluster").alias("cluster"), score.alias("silhouette")
    )


def select_k(sweep: DataFrame, min_k: int = 3) -> DataFrame:
    """Best-silhouette k (smallest on ties), raised to at least ``min_k``."""
    best = sweep.orderBy(F.desc("silhouette"), F.asc("k")).limit(1).select(
        F.col("k").alias("best_k"), F.col("silhouette").alias("best_silhouette")
    )
    chosen = best.withColumn("k", F.greatest(F.col("best_k"), F.lit(min_k)))
    at_k = sweep.select(F.col("k"), F.col("silhouette").alias("silhouette_at_k"))
    return chosen.join(at_k, "k", "left").select(
        F.col("k").cast("int").alias("k"), F.col("best_k").cast("int").alias("best_k"), "best_silhouette", "silhouette_at_k"
    )


def cluster_profiles(zones: DataFrame, labels: DataFrame, rate_columns: Sequence[str]) -> DataFrame:
    """Zone count, mean rates and mean index per cluster, 2 places."""
    joined = zones.join(labels, "zone_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_zones"),
        *[round_half_even(F.avg(c), 2).alias("mean_" + c) for c in rate_columns],
        round_half_even(F.avg("composite_index"), 2).alias("mean_index"),
    )


def risk_tiers(labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Highest rounded mean index High, lowest Low, the rest Medium (ties by cluster)."""
    w_desc = Window.orderBy(F.desc("mean_index"), F.asc("cluster"))
    ranked = profiles.select("cluster", "mean_index").withColumn("_r", F.row_number().over(w_desc))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    tiers = ranked.withColumn("_n", n).select(
        "cluster",
        F.when(F.col("_r") == 1, "High").when(F.col("_r") == F.col("_n"), "Low").otherwise("Medium").alias("risk_tier"),
    )
    return labels.join(F.broadcast(tiers), "cluster").select("zone_id", "cluster", "risk_tier")


def _search_points(points: DataFrame) -> tuple[DataFrame, int]:
    """The points as (id, p), and their number of features."""
    first = points.first()
    return points.select(F.col("zone_id").alias("id"), F.col("features").alias("p")), len(first["features"]) if first else 1


def k_distance(points: DataFrame, k: int = 3) -> DataFrame:
    """Distance to the k-th nearest point counting the point itself, descending.

    Where there are fewer than k points, the farthest counts.
    """
    pts, dims = _search_points(points)
    far = knn(pts, k - 1, dims).groupBy(F.col("src").alias("zone_id")).agg(F.max("distance").alias("far"))
    out = points.select("zone_id").join(far, "zone_id", "left")
    out = out.select("zone_id", F.coalesce("far", F.lit(0.0)).alias("k_distance"))
    ranked = dense_index(out, [F.desc("k_distance"), F.asc("zone_id")], "pos")
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "zone_id", "k_distance")


def _spanning_links(close: np.ndarray, some: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``close`` connects, at most one for each point."""
    links = []
    unseen_rows, unseen = np.ones(len(some), bool), np.ones(len(others), bool)
    for first in range(len(some)):
        waiting = [first] if unseen_rows[first] else []
        unseen_rows[first] = False
        while waiting:
            row = waiting.pop()
            reached = np.flatnonzero(close[row] & unseen)
            unseen[reached] = False
            links += [(int(some[row]), int(others[j])) for j in reached]
            for j in reached:
                back = np.flatnonzero(close[:, j] & unseen_rows)
                unseen_rows[back] = False
                links += [(int(some[i]), int(others[j])) for i in back]
                waiting += back.tolist()
    return links


def dbscan(points: DataFrame, eps: float = 1.0, min_samples: int = 2) -> DataFrame:
    """(zone_id, cluster); noise is -1, clusters numbered by smallest zone_id.

    Core points have at least ``min_samples`` points within ``eps``
    (itself included).  Clusters are connected components of core points;
    a border point joins its lowest adjacent cluster.  Points meet only the
    blocks within ``eps`` of them, and each pair of blocks returns links that
    span its components, not all close pairs.
    """

    def close(some: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        return np.sqrt(squared_distances(some["p"], others["p"])) <= eps

    def count(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": some["id"], "n": close(some, others).sum(axis=1)})

    def link(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links = _spanning_links(close(some, others), some["id"].to_numpy(), others["id"].to_numpy())
        return pd.DataFrame(links, columns=["src", "dst"])

    def adjacent(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame(columns=["id", "component"])
        component = np.where(close(some, others), others["component"].to_numpy(float)[None, :], np.inf).min(axis=1)
        return pd.DataFrame({"id": some["id"], "component": component})[np.isfinite(component)]

    blocks = NearBlocks(*_search_points(points))
    pts, radius = blocks.points, F.lit(float(eps))
    counted = over_near_blocks(blocks.near(pts, radius), pts, count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    pts = cut_lineage(pts.join(counted, "id"))
    core, rest = pts.where(F.col("n") >= min_samples), pts.where(F.col("n") < min_samples)
    once = blocks.near(core, radius).where(F.col("other") >= F.col("block"))
    links = over_near_blocks(once, core, link, "src bigint, dst bigint")
    found = cut_lineage(core.join(connected_components(core.select("id"), links), "id").select("id", "p", "block", "component"))
    border = over_near_blocks(blocks.near(rest, radius), found, adjacent, "id bigint, component double").groupBy("id").agg(
        F.min("component").cast("bigint").alias("component")
    )
    labelled = found.select("id", "component").unionByName(border).withColumnRenamed("id", "zone_id")
    return number_groups(points.select("zone_id").join(labelled, "zone_id", "left"), "component", "cluster")
