"""Rates per 100,000 residents, min-max scaling and the composite index.

The zone result table is kept wide (one row per zone, one column per
category) so that scaling and the index are plain column arithmetic with
no shuffle; per-category minima and maxima are one global aggregate of a
few scalars.  ``long_indicators`` turns it into one row per zone and
category when that shape is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.numeric import round_half_even
from zonalytics.functions.text import fold_udf

PER = 100_000.0


def slug(category: str) -> str:
    """Column-name form of a category: lower case, spaces as underscores."""
    return category.lower().replace(" ", "_")


def rate_col(category: str) -> str:
    return "rate_" + slug(category)


def total_col(category: str) -> str:
    return "total_" + slug(category)


def scaled_col(category: str) -> str:
    return "scaled_" + slug(category)


def pivot_totals(totals: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per zone with a total column per category; absent cells are 0.

    The category list is given, so this is a single conditional-sum
    aggregate with no discovery job.
    """
    return totals.groupBy("zone").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("category") == c, F.col("total"))), F.lit(0.0)).cast("double").alias(total_col(c))
            for c in categories
        ]
    )


def exact_median(values: DataFrame, column: str, buckets: int = 1000) -> float | None:
    """Median of all non-null values (mean of the middle two when even), found by narrowing a range.

    Each round counts the values in equal parts of the range and goes on with
    the part that holds the middle, so no task gathers or sorts them.
    """
    value = F.col(column).cast("double")
    n, low, high = values.agg(F.count(value), F.min(value), F.max(value)).first()
    first, second = (n - 1) // 2, n // 2  # places of the middle two within the range
    while n and low < high:
        part = F.least(F.floor((value - low) / ((high - low) / buckets)), F.lit(buckets - 1)).alias("part")
        inside = values.where((value >= low) & (value <= high)).groupBy(part)
        parts = sorted(inside.agg(F.count(value), F.min(value), F.max(value)).collect())
        at = 0
        while first >= parts[at][1]:
            first, second, at = first - parts[at][1], second - parts[at][1], at + 1
        _, inside_part, low, high = parts[at]
        if second >= inside_part:  # the other one begins the next part
            return (high + parts[at + 1][2]) / 2
    return low


def population_median(population: DataFrame) -> float | None:
    """Exact median of all non-null populations."""
    return exact_median(population, "population")


def folded_population(population: DataFrame) -> DataFrame:
    """Population keyed by folded zone name; one row per folded name."""
    return (
        population.select(fold_udf("zone").alias("pop_zone"), F.col("population").cast("double").alias("pop"))
        .groupBy("pop_zone")
        .agg(F.max("pop").alias("pop"))
    )


def attach_population(zones: DataFrame, population: DataFrame, median: float | None) -> DataFrame:
    """Left lookup on the folded name; a miss or null gets the whole table's median."""
    pop = folded_population(population)
    joined = zones.join(pop, zones["zone"] == pop["pop_zone"], "left").drop("pop_zone")
    return joined.withColumn("population_imputed", F.col("pop").isNull()).withColumn(
        "population", F.coalesce(F.col("pop"), F.lit(median).cast("double"))
    ).drop("pop")


def rate_expr(total: Column, population: Column, per: float = PER) -> Column:
    """``total / population * per`` rounded half to even to 2 places."""
    return round_half_even(F.try_divide(total, population) * F.lit(per), 2)


def zone_rates_wide(totals_year: DataFrame, population: DataFrame, categories: Sequence[str], median: float | None) -> DataFrame:
    """Data zones of one year: totals, population (with imputation flag) and rates."""
    wide = attach_population(pivot_totals(totals_year, categories), population, median)
    return wide.select(
        "zone",
        *[total_col(c) for c in categories],
        "population",
        "population_imputed",
        *[rate_expr(F.col(total_col(c)), F.col("population")).alias(rate_col(c)) for c in categories],
    )


def zone_rates_long(wide: DataFrame, categories: Sequence[str], year: int | None) -> DataFrame:
    """Long form of ``zone_rates_wide``: one row per zone and category."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("category"), F.col(total_col(c)).alias("total"), F.col(rate_col(c)).alias("rate"))
            for c in categories
        ]
    )
    return wide.select(
        F.lit(year).cast("int").alias("year"),
        "zone",
        F.inline(cells),
        "population",
        "population_imputed",
    ).select("year", "zone", "category", "total", "population", "population_imputed", "rate")


def attach_zones(features: DataFrame, rates_wide: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Polygons left-join data zones on the folded name; no match gives zeros.

    Data zones without a polygon are dropped here; ``unmatched_zones``
    reports them.
    """
    r = rates_wide.withColumnRenamed("zone", "data_zone")
    joined = features.join(r, features["zone"] == r["data_zone"], "left")
    fills = [total_col(c) for c in categories] + [rate_col(c) for c in categories] + ["population"]
    out = joined.withColumn("has_data", F.col("data_zone").isNotNull())
    for c in fills:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out.drop("data_zone", "population_imputed")


def composite_index(zones: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Min-max scale each rate across zones and sum the scaled values (4 places).

    A constant rate scales to 0.  Minima and maxima are one aggregate of
    2 x categories scalars, inlined as literals.
    """
    aggs = []
    for c in categories:
        aggs += [F.min(rate_col(c)).alias("lo_" + slug(c)), F.max(rate_col(c)).alias("hi_" + slug(c))]
    bounds = zones.agg(*aggs).collect()[0].asDict()
    out = zones
    for c in categories:
        lo, hi = bounds["lo_" + slug(c)], bounds["hi_" + slug(c)]
        lo_l = F.lit(lo).cast("double")
        hi_l = F.lit(hi).cast("double")
        scaled = F.when(hi_l == lo_l, F.lit(0.0)).otherwise((F.col(rate_col(c)) - lo_l) / (hi_l - lo_l))
        out = out.withColumn(scaled_col(c), F.coalesce(scaled, F.lit(0.0))).withColumn(
            "min_" + rate_col(c), lo_l
        ).withColumn("max_" + rate_col(c), hi_l)
    total = sum((F.col(scaled_col(c)) for c in categories[1:]), F.col(scaled_col(categories[0])))
    return out.withColumn("composite_index", round_half_even(total, 4))


def long_indicators(zones: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per zone and category: total, population, rate, scaled, index."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("category"),
                F.col(total_col(c)).alias("total"),
                F.col(rate_col(c)).alias("rate"),
                F.col(scaled_col(c)).alias("scaled"),
                F.col("min_" + rate_col(c)).alias("min_rate"),
                F.col("max_" + rate_col(c)).alias("max_rate"),
            )
            for c in categories
        ]
    )
    return zones.select("zone_id", "zone", "population", "composite_index", "has_data", F.inline(cells))


def unmatched_zones(features: DataFrame, rates_wide: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Names failing the polygon join, from both sides."""
    total = sum((F.col(total_col(c)) for c in categories[1:]), F.col(total_col(categories[0])))
    data_only = (
        rates_wide.join(features.select("zone").where(F.col("zone").isNotNull()).distinct(), "zone", "left_anti")
        .select(F.lit("data_only").alias("side"), "zone", F.lit(None).cast("bigint").alias("zone_id"), total.alias("total"))
    )
    data_names = rates_wide.select(F.col("zone").alias("data_zone"))
    polygon_only = (
        features.join(data_names, features["zone"] == data_names["data_zone"], "left_anti")
        .select(F.lit("polygon_only").alias("side"), "zone", "zone_id", F.lit(0.0).alias("total"))
    )
    return data_only.unionByName(polygon_only)


def yearly_composite(
    features: DataFrame,
    totals: DataFrame,
    population: DataFrame,
    categories: Sequence[str],
    median: float | None,
    years: Sequence[int],
) -> DataFrame:
    """Composite index of every polygon for each year, with the year as a key.

    One pass for all years: totals pivot by (year, zone), polygons are
    repeated per year, and per-(year, category) bounds are one small
    aggregate (a row per year) joined back by broadcast.
    """
    per_year = totals.where(F.col("year").isNotNull()).groupBy("year", "zone").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("category") == c, F.col("total"))), F.lit(0.0)).alias(total_col(c))
            for c in categories
        ]
    )
    with_pop = attach_population(per_year, population, median)
    rates = with_pop.select(
        "year",
        F.col("zone").alias("data_zone"),
        *[rate_expr(F.col(total_col(c)), F.col("population")).alias(rate_col(c)) for c in categories],
    )
    polygons = features.select("zone_id", "zone", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))
    joined = polygons.join(
        rates, (polygons["zone"] == rates["data_zone"]) & (polygons["year"] == rates["year"]), "left"
    ).select(
        "zone_id",
        "zone",
        polygons["year"].alias("year"),
        *[F.coalesce(F.col(rate_col(c)), F.lit(0.0)).alias(rate_col(c)) for c in categories],
    )
    bounds = joined.groupBy("year").agg(
        *[F.min(rate_col(c)).alias("lo_" + slug(c)) for c in categories],
        *[F.max(rate_col(c)).alias("hi_" + slug(c)) for c in categories],
    )
    scaled = joined.join(F.broadcast(bounds), "year")
    parts = []
    for c in categories:
        lo, hi = F.col("lo_" + slug(c)), F.col("hi_" + slug(c))
        parts.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.col(rate_col(c)) - lo) / (hi - lo)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return scaled.select(
        F.col("year").cast("int").alias("year"), "zone_id", "zone", round_half_even(total, 4).alias("composite_index")
    )
