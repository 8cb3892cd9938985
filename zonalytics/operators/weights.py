"""Spatial weights as edge DataFrames ``(src, dst, weight)``.

Queen contiguity is a self equi-join of the distinct vertex table on the
exact (lon, lat) pair, so it shuffles by vertex and never compares
polygons pairwise.  The KNN fallback uses the grid search of
``zonalytics.operators.neighbors`` on centroids in degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.operators import neighbors


def zone_vertices(features: DataFrame) -> DataFrame:
    """Distinct (zone_id, lon, lat) of every vertex of usable features."""
    rings = features.where(F.col("usable")).select("zone_id", F.explode(F.flatten("polygons")).alias("ring"))
    verts = rings.select("zone_id", F.explode("ring").alias("xy"))
    return verts.select("zone_id", F.col("xy")[0].alias("lon"), F.col("xy")[1].alias("lat")).distinct()


def queen_neighbors(features: DataFrame) -> DataFrame:
    """Symmetric directed edges (src, dst) of zones sharing an exactly equal vertex."""
    v = zone_vertices(features)
    a = v.select(F.col("zone_id").alias("src"), "lon", "lat")
    b = v.select(F.col("zone_id").alias("dst"), "lon", "lat")
    return a.join(b, ["lon", "lat"]).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def row_standardize(edges: DataFrame) -> DataFrame:
    """Weight of each edge divided by the sum of weights leaving its src."""
    if "weight" not in edges.columns:
        edges = edges.withColumn("weight", F.lit(1.0))
    w = Window.partitionBy("src")
    return edges.withColumn("weight", F.col("weight") / F.sum("weight").over(w))


def islands(zone_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Zones that are src of no edge."""
    return zone_ids.select("zone_id").join(
        edges.select(F.col("src").alias("zone_id")).distinct(), "zone_id", "left_anti"
    )


def knn_neighbors(centroids: DataFrame, k: int = 4) -> DataFrame:
    """Directed edges to the k nearest other centroids (degrees, 9 places)."""
    points = centroids.select(
        F.col("zone_id").alias("id"), F.array(F.col("centroid_lon"), F.col("centroid_lat")).alias("p")
    )
    return neighbors.knn(points, k, dims=2)


def spatial_lag(values: DataFrame, edges: DataFrame, value: str = "value") -> DataFrame:
    """Per src: sum over its edges of weight * value of dst."""
    v = values.select(F.col("zone_id").alias("dst"), F.col(value).alias("_v"))
    return (
        edges.join(v, "dst")
        .groupBy("src")
        .agg(F.sum(F.col("weight") * F.col("_v")).alias("lag"))
        .withColumnRenamed("src", "zone_id")
    )
