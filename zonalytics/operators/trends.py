"""Do rates rise or fall over the years?  Every year has its own population."""

from __future__ import annotations

from collections.abc import Sequence
from math import erfc, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from zonalytics.functions.text import fold_udf
from zonalytics.operators.components import dense_index
from zonalytics.operators.indicators import rate_expr


def yearly_population(figures: DataFrame, years: Sequence[int]) -> DataFrame:
    """(zone, year, population) for folded zones and all ``years``.

    ``figures`` has figure_id, zone, year and population; of several figures
    for one year the greatest id counts, and those not above 0 are left out.
    Between two figures the population changes evenly; before the first and
    after the last it stays.
    """
    known = figures.where(F.col("population") > 0).select(fold_udf("zone").alias("zone"), "year", "figure_id", "population")
    known = known.groupBy("zone", "year").agg(F.max_by(F.col("population").cast("double"), "figure_id").alias("people"))
    by_zone = known.groupBy("zone").agg(F.sort_array(F.collect_list(F.struct("year", "people"))).alias("known"))
    each = by_zone.withColumn("year", F.explode(F.array(*[F.lit(y).cast("int") for y in years])))
    before = F.try_element_at(F.filter("known", lambda f: f["year"] <= F.col("year")), F.lit(-1))
    after = F.get(F.filter("known", lambda f: f["year"] >= F.col("year")), F.lit(0))
    each = each.select("zone", "year", before.alias("before"), after.alias("after"))
    part = (F.col("year") - F.col("before.year")) / (F.col("after.year") - F.col("before.year"))
    between = F.col("before.people") + (F.col("after.people") - F.col("before.people")) * part
    whole = F.when(F.col("before.year") < F.col("after.year"), between)
    return each.select("zone", "year", F.coalesce(whole, "before.people", "after.people").alias("population"))


def yearly_medians(population: DataFrame) -> DataFrame:
    """(year, median): exact, from places in one sorted order, so that no task holds a whole year."""
    placed = dense_index(population, ["year", "population", "zone"], "at")
    middle = placed.groupBy("year").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    return (
        placed.join(middle, "year")
        .where((F.col("at") - F.col("first")).between(low, high))
        .groupBy("year")
        .agg(F.avg("population").alias("median"))
    )


def yearly_rates(totals: DataFrame, population: DataFrame, categories: Sequence[str], years: Sequence[int]) -> DataFrame:
    """(zone, category, year, total, population, population_imputed, rate) for every zone in ``totals``.

    ``totals`` has year, zone, category and total.  Zones without a population
    get the median of the year.
    """
    cells = totals.select("zone").distinct().select(
        "zone",
        F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"),
    )
    cells = cells.withColumn("year", F.explode(F.array(*[F.lit(y).cast("int") for y in years])))
    joined = (
        cells.join(totals.select("zone", "category", "year", "total"), ["zone", "category", "year"], "left")
        .join(population, ["zone", "year"], "left")
        .join(yearly_medians(population), "year", "left")
    )
    return joined.select(
        "zone",
        "category",
        "year",
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce("population", "median").alias("population"),
        F.col("population").isNull().alias("population_imputed"),
    ).withColumn("rate", rate_expr(F.col("total"), F.col("population")))


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal variable lies at least as far from 0 as ``z``."""
    return z.map(lambda v: erfc(abs(v) / sqrt(2)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, v: total + v)


def rate_trends(rates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Theil-Sen slope and Mann-Kendall test of every zone and category.

    ``rates`` has one row per zone, category and year.  The normal
    approximation is corrected for ties and continuity.
    """
    series = rates.groupBy("zone", "category").agg(F.sort_array(F.collect_list(F.struct("year", "rate"))).alias("r"))

    def changes(early: Column) -> Column:
        later = F.filter("r", lambda late: late["year"] > early["year"])
        return F.transform(later, lambda late: (late["rate"] - early["rate"]) / (late["year"] - early["year"]))

    def tie_term(one: Column) -> Column:
        same = F.size(F.filter("r", lambda other: other["rate"] == one["rate"])).cast("bigint")
        return (same - 1) * (2 * same + 5)

    found = series.select(
        "zone",
        "category",
        F.size("r").alias("n_years"),
        F.col("r")[0]["rate"].alias("first_rate"),
        F.element_at("r", -1)["rate"].alias("last_rate"),
        F.sort_array(F.flatten(F.transform("r", changes))).alias("changes"),
        _total(F.transform("r", tie_term)).alias("ties"),
    )
    pairs, n = F.size("changes"), F.col("n_years").cast("bigint")
    low, high = F.floor((pairs - 1) / 2).cast("int"), F.floor(pairs / 2).cast("int")
    s = _total(F.transform("changes", lambda c: F.signum(c).cast("bigint")))
    variance = (n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18
    found = found.withColumn("slope", (F.get("changes", low) + F.get("changes", high)) / 2).withColumn("s", s.cast("int"))
    z = F.when(F.col("s") != 0, (F.abs("s") - 1) / F.sqrt(variance)).otherwise(0.0)
    found = found.withColumn("p", two_sided_p(z))
    direction = F.when(F.col("s") > 0, "rising").otherwise("falling")
    trend = F.when((F.col("p") < alpha) & (F.col("s") != 0), direction).otherwise("none")
    return found.select("zone", "category", "n_years", "first_rate", "last_rate", "slope", "s", "p", trend.alias("trend"))
