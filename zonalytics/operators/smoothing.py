"""Rates of small zones drawn towards those of their neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.operators.indicators import PER


def smoothed_rates(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """(zone_id, category, rate, smoothed_rate, weight) by local empirical Bayes.

    ``zones`` has zone_id, category, total and population, ``edges`` src and
    dst.  A zone and its neighbours give a mean rate, and how far their rates
    spread beyond what chance explains.  The more they do, and the more people
    live in the zone, the more its own rate counts.  Zones with no population
    above 0 are left out, also as neighbours.
    """
    zones = zones.where(F.col("population") > 0).withColumn("own", F.col("total") / F.col("population"))
    around = edges.select("src", "dst").union(zones.select("zone_id", "zone_id").distinct())
    near = around.join(zones, around["dst"] == zones["zone_id"]).select("src", "category", "total", "population", "own")
    same = Window.partitionBy("src", "category")
    near = near.withColumn("people", F.sum("population").over(same)).withColumn("mean", F.sum("total").over(same) / F.col("people"))
    spread = near.groupBy(F.col("src").alias("zone_id"), "category").agg(
        F.first("mean").alias("mean"),
        ((F.sum(F.col("population") * (F.col("own") - F.col("mean")) ** 2) - F.first("mean") * F.count(F.lit(1))) / F.first("people")).alias("real"),
    )
    share = F.col("real") / (F.col("real") + F.col("mean") / F.col("population"))
    weight = F.when((F.col("real") > 0) & (F.col("mean") > 0), share).otherwise(0.0)
    found = zones.join(spread, ["zone_id", "category"]).withColumn("weight", weight)
    smoothed = F.col("weight") * F.col("own") + (1 - F.col("weight")) * F.col("mean")
    return found.select("zone_id", "category", (PER * F.col("own")).alias("rate"), (PER * smoothed).alias("smoothed_rate"), "weight")
