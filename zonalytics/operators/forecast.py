"""Next year's severity bands from the years before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.classification import decode, label_codes
from zonalytics.operators.components import dense_index
from zonalytics.operators.forest import BatchedForest
from zonalytics.session import cut_lineage


def forecast_bands(past: DataFrame, year: int, trees: int = 200, depth: int = 5, seed: int = 42) -> DataFrame:
    """(zone_id, previous_band, predicted_band) for ``year`` from (zone_id, year, features, band) of earlier years.

    A zone's features of one year and its band of the next make an example.
    A balanced forest learns from all of them and gets the features of the
    year before ``year``.  Without examples, or without that year, there are no rows.
    """
    last = past.where(F.col("year") == year - 1)
    after = past.select("zone_id", (F.col("year") - 1).alias("year"), F.col("band").alias("next_band"))
    examples = past.join(after, ["zone_id", "year"])
    known = examples.select("zone_id", "year", "features", "next_band").unionByName(
        last.select("zone_id", "year", "features", F.lit(None).cast("string").alias("next_band"))
    )
    # the forest tells rows apart by zone_id; here each zone has one row a year
    rows = cut_lineage(dense_index(known, ["year", "zone_id"], "row"))
    coded, names = label_codes(rows.where("next_band is not null"), "next_band")
    previous = last.select("zone_id", F.col("band").alias("previous_band"))
    if len(names) < 2:
        only = F.lit(names[0] if names else None).cast("string")
        return previous.withColumn("predicted_band", only).where(F.col("predicted_band").isNotNull())
    rows = rows.join(coded.select("row", "code"), "row", "left")
    frame = cut_lineage(rows.select(F.col("row").alias("zone_id"), "features", F.coalesce("code", F.lit(0)).alias("code")))
    folds = rows.select(F.lit(0).cast("bigint").alias("fold"), F.col("row").alias("zone_id"), F.col("next_band").isNotNull().alias("train"))
    forest = BatchedForest(frame, folds, len(past.first()["features"]), len(names), trees, depth, seed).fit()
    found = forest.predictions().where("not train").select(F.col("zone_id").alias("row"), decode(F.col("pred"), names).alias("predicted_band"))
    return found.join(rows.select("row", "zone_id"), "row").join(previous, "zone_id").select("zone_id", "previous_band", "predicted_band")
