"""Zones cut into the square tiles of web maps.

Polygons are projected to the unit square of the web map's plane.  A tile's
part of a zone is cut into its four quarters, level by level, so each cut
sees only the vertices that are left.  First the zones are cut down to the
coarsest tiles, which are then dealt out anew: a large zone becomes many
tasks' work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.session import cut_lineage

TILE = ["zoom", "tile_x", "tile_y"]
PART = "zone_id bigint, zoom int, tile_x int, tile_y int, area double, polygons array<array<array<array<double>>>>"
LEAST_AREA = 1e-6  # of a tile
BATCH_PARTS = 2000

Polygons = list[list[np.ndarray]]


def _each_point(polygons: Column, function: Callable[[Column], Column]) -> Column:
    return F.transform(polygons, lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, function)))


def _to_plane(point: Column) -> Column:
    lat = F.radians(point[1])
    return F.array((point[0] + 180) / 360, (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)


def _to_degrees(point: Column) -> Column:
    return F.array(point[0] * 360 - 180, F.degrees(F.atan(F.sinh(math.pi * (1 - 2 * point[1])))))


def _side(ring: np.ndarray, axis: int, line: float, low: bool) -> np.ndarray:
    """The part of an open ring on one side of ``line``; points on the line belong to both sides."""
    away = ring[:, axis] - line
    inside = away <= 0 if low else away >= 0
    if inside.all():
        return ring
    beyond = np.roll(away, -1)
    crosses = away * beyond < 0
    share = np.where(crosses, away / np.where(crosses, away - beyond, 1), 0)
    cuts = ring + share[:, None] * (np.roll(ring, -1, axis=0) - ring)
    cuts[:, axis] = line
    return np.stack([ring, cuts], axis=1).reshape(-1, 2)[np.stack([inside, crosses], axis=1).ravel()]


def _ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return abs(float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))) / 2


def _area(polygons: Polygons) -> float:
    return sum(_ring_area(outer) - sum(map(_ring_area, holes)) for outer, *holes in polygons)


def _half(polygons: Polygons, axis: int, line: float, low: bool) -> Polygons:
    """One side of every polygon; those whose outer ring lies on the other side go."""
    cut = [[_side(ring, axis, line, low) for ring in polygon] for polygon in polygons]
    return [[ring for ring in polygon if len(ring) > 2] for polygon in cut if len(polygon[0]) > 2]


def _quarters(polygons: Polygons, tile: tuple[int, int, int], last: int) -> Iterator[tuple[tuple[int, int, int], float, Polygons]]:
    """The parts in ``tile`` and in all tiles within it down to zoom ``last``, with their areas in tiles."""
    zoom, x, y = tile
    area = _area(polygons) * 4.0**zoom
    if area <= 0:
        return
    yield tile, area, polygons
    if zoom < last:
        middle_x, middle_y = (2 * x + 1) / 2 ** (zoom + 1), (2 * y + 1) / 2 ** (zoom + 1)
        for right in (0, 1):
            half = _half(polygons, 0, middle_x, not right)
            for down in (0, 1):
                yield from _quarters(_half(half, 1, middle_y, not down), (zoom + 1, 2 * x + right, 2 * y + down), last)


def _cut(parts: DataFrame, first: int, last: int) -> DataFrame:
    """``parts`` cut into the tiles of the zooms ``first`` to ``last``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["zone_id", *TILE, "area", "polygons"], []
        for batch in batches:
            for zone, zoom, x, y, polygons in batch[["zone_id", *TILE, "polygons"]].itertuples(index=False):
                rings = [[np.array([list(point) for point in ring]) for ring in polygon] for polygon in polygons]
                for tile, area, found in _quarters(rings, (zoom, x, y), last):
                    if tile[0] >= first:
                        rows.append((zone, *tile, area, [[ring.tolist() for ring in polygon] for polygon in found]))
                    if len(rows) == BATCH_PARTS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    return parts.mapInPandas(cut, PART)


def zone_parts(zones: DataFrame, first: int = 11, last: int = 16) -> DataFrame:
    """(zone_id, zoom, tile_x, tile_y, area, polygons) of every tile that holds a zone.

    ``zones`` has zone_id and usable ``polygons`` in degrees.  ``area`` is that
    of the zone's part, in tiles; ``polygons`` are closed rings in degrees.
    """
    open_rings = F.transform("polygons", lambda polygon: F.transform(polygon, lambda ring: F.slice(ring, 1, F.size(ring) - 1)))
    whole = zones.select("zone_id", *[F.lit(0).alias(c) for c in TILE], _each_point(open_rings, _to_plane).alias("polygons"))
    coarse = cut_lineage(_cut(whole, first, first))
    parts = _cut(coarse.repartition("zone_id", *TILE), first, last).where(F.col("area") > LEAST_AREA)
    closed = F.transform("polygons", lambda polygon: F.transform(polygon, lambda ring: F.concat(ring, F.slice(ring, 1, 1))))
    return parts.withColumn("polygons", _each_point(closed, _to_degrees))


def tile_summary(parts: DataFrame, index: DataFrame) -> DataFrame:
    """Number of zones, covered area and composite index of every tile; ``index`` has zone_id and composite_index."""
    return parts.select("zone_id", *TILE, "area").join(index, "zone_id", "left").groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("area").alias("coverage"),
        F.avg("composite_index").alias("mean_index"),
        F.max("composite_index").alias("max_index"),
    )


def write_tiles(parts: DataFrame, properties: DataFrame, path: str) -> None:
    """Write one GeoJSON collection per tile, in folders named for zoom, tile_x and tile_y.

    ``properties`` has zone_id and what each feature shall tell.  A file's lines
    are sorted into place and written one by one; no tile is held in memory.
    """
    told = F.struct(*[F.col(c) for c in properties.columns if c != "zone_id"])
    shape = F.struct(F.lit("MultiPolygon").alias("type"), F.col("polygons").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.col("zone_id").alias("id"), told.alias("properties"), shape.alias("geometry"))
    line = F.row_number().over(Window.partitionBy(*TILE).orderBy("zone_id"))
    numbered = parts.join(properties, "zone_id", "left").select(*TILE, line.alias("line"), F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))
    features = numbered.withColumn("value", F.concat(F.when(F.col("line") > 1, ",").otherwise(""), "value"))
    ends = F.array(
        F.struct(F.lit(0).alias("line"), F.lit('{"type":"FeatureCollection","features":[').alias("value")),
        F.struct(F.lit(2**31 - 1).alias("line"), F.lit("]}").alias("value")),
    )
    lines = features.unionByName(parts.select(*TILE).distinct().select(*TILE, F.inline(ends)))
    placed = lines.repartition(*TILE).sortWithinPartitions(*TILE, "line").drop("line")
    placed.write.mode("errorifexists").partitionBy(*TILE).text(path)
