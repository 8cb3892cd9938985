"""Exact neighbour search over blocks of points that lie close together.

``NearBlocks`` sorts the points along one coordinate after the other and cuts
each order into parts of equal length.  So a block never holds more than
``BLOCK_ROWS`` points, however dense they lie, and far outliers cost no empty
cells.  Every block has a bounding box; a point meets only the blocks whose
box lies within its search radius.

Points are a DataFrame ``(id bigint, p array<double>)``.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.operators.components import dense_index
from zonalytics.operators.tiles import squared_distances
from zonalytics.session import cut_lineage

BLOCK_ROWS = 2048


class NearBlocks:
    """``points`` with their ``block``, and the search for blocks near a point."""

    def __init__(self, points: DataFrame, dims: int):
        spread = [F.max(F.col("p")[i]) - F.min(F.col("p")[i]) for i in range(dims)]
        self.n, *spans = points.agg(F.count(F.lit(1)), *spread).first()
        self.dims = dims
        placed = points.select("id", "p", F.lit(0).alias("block"))
        cuts = self._cuts(ceil(self.n / BLOCK_ROWS))
        widest = sorted(range(dims), key=lambda i: -(spans[i] or 0.0))
        length = ceil(self.n / int(np.prod(cuts)))
        self.slab_blocks = int(np.prod(cuts[1:]))
        for i, axis in enumerate(widest[: len(cuts)]):
            part = length * int(np.prod(cuts[i + 1 :]))
            placed = dense_index(placed, ["block", F.col("p")[axis], "id"], "_pos").select(
                "id", "p", F.floor(F.col("_pos") / part).cast("int").alias("block")
            )
        if cuts:
            # Blocks count in the shortest parts, so a slab is a run of their numbers.
            self.axis = widest[0]
            self.points = cut_lineage(placed)
            self._measure()
        else:
            self.points = placed

    def _cuts(self, blocks: int) -> list[int]:
        """Parts to cut each coordinate's order into, for at least ``blocks`` blocks."""
        cuts = []
        for left in range(self.dims, 0, -1):
            if blocks > 1:
                cuts.append(max(2, ceil(round(blocks ** (1 / left), 9))))
                blocks = ceil(blocks / cuts[-1])
        return cuts

    def _measure(self) -> None:
        ends = [F.array(*[f(F.col("p")[i]) for i in range(self.dims)]) for f in (F.min, F.max)]
        boxes = self.points.groupBy(F.col("block").alias("other")).agg(ends[0].alias("lo"), ends[1].alias("hi"))
        slab = F.floor(F.col("other") / self.slab_blocks).cast("int").alias("slab")
        self.boxes = cut_lineage(boxes.select("*", slab))
        # At most one row for each part of the first coordinate: the square root of the blocks, or fewer.
        low, high = F.min(F.col("lo")[self.axis]), F.max(F.col("hi")[self.axis])
        self.slabs = self.boxes.groupBy("slab").agg(low.alias("low"), high.alias("high")).collect()

    def near(self, queries: DataFrame, radius: Column) -> DataFrame:
        """``queries`` (with ``p``), once for each block (``other``) that may hold points within ``radius``."""
        if self.n <= BLOCK_ROWS:
            return queries.withColumn("other", F.lit(0))
        at = F.col("p")[self.axis]
        slabs = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in s.asDict().items()]) for s in self.slabs])
        touched = F.filter(slabs, lambda s: (s["low"] - at <= F.col("_r")) & (at - s["high"] <= F.col("_r")))
        gap = F.lit(0.0)
        for i in range(self.dims):
            beyond = F.greatest(F.col("lo")[i] - F.col("p")[i], F.col("p")[i] - F.col("hi")[i], F.lit(0.0))
            gap = gap + beyond * beyond
        return (
            queries.withColumn("_r", radius)
            .withColumn("slab", F.explode(F.transform(touched, lambda s: s["slab"])))
            .join(self.boxes, "slab")
            .where(F.sqrt(gap) <= F.col("_r"))
            .select(*queries.columns, "other")
        )


def over_near_blocks(
    queries: DataFrame,
    points: DataFrame,
    function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Rows of ``function(queries of a block, points of another)`` for the pairs that ``near`` found."""
    pairs = queries.select("block", "other").distinct()
    others = points.withColumnRenamed("block", "other").join(pairs, "other")
    # New column identities keep the sides apart where both come from one table.
    others = others.select(*[F.col(c).alias(c) for c in others.columns])
    return queries.groupBy("block", "other").cogroup(others.groupBy("block", "other")).applyInPandas(function, schema)


def knn(points: DataFrame, k: int, dims: int, places: int = 9) -> DataFrame:
    """Directed edges (src, dst, distance, rank) to the k nearest other points.

    Distances are rounded to ``places`` decimals before ranking; ties go to
    the smaller dst.  The k nearest within a point's own block bound the radius
    in which other blocks are searched, so the result is exact.
    """

    def nearest(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("id")
        src, dst = some["id"].to_numpy(), others["id"].to_numpy()
        far = np.round(np.sqrt(squared_distances(some["p"], others["p"])), places)
        far[src[:, None] == dst[None, :]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame(
            {
                "src": np.repeat(src, order.shape[1]),
                "dst": dst[order].ravel(),
                "distance": np.take_along_axis(far, order, axis=1).ravel(),
            }
        )
        return found[np.isfinite(found["distance"])]

    schema = "src bigint, dst bigint, distance double"
    blocks = NearBlocks(points, dims)
    own = blocks.points.withColumn("other", F.col("block"))
    found = over_near_blocks(own, blocks.points, nearest, schema)
    if blocks.n > BLOCK_ROWS:
        found = cut_lineage(found)
        bound = found.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("m"), F.max("distance").alias("kth"))
        # Rounded distances may tie with points that lie a little farther.
        radius = F.when(F.col("m") >= k, F.col("kth") + 10.0**-places).otherwise(F.lit(float("inf")))
        queries = blocks.near(blocks.points.join(bound, "id", "left"), radius).where(F.col("other") != F.col("block"))
        found = found.unionByName(over_near_blocks(queries.select("id", "p", "block", "other"), blocks.points, nearest, schema))
    order = Window.partitionBy("src").orderBy("distance", "dst")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return cut_lineage(ranked.select("src", "dst", "distance", "rank"))
