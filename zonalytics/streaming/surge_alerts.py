"""Alerts on weeks with far more incidents than the year before, while records keep arriving.

A batch changes the weekly counts by the difference between the old and the
new versions of its records.  The zones and categories that it touches are
judged again as a whole, so a late or corrected record can raise an alert or
withdraw one.  The records themselves are stored last: a batch that runs again
after a restart still finds their old versions, and one whose records are
stored has been counted and judged.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from zonalytics.functions.text import fold_udf, normalize_category
from zonalytics.operators.clean import keep_condition
from zonalytics.operators.reports import utc_day
from zonalytics.session import cut_lineage
from zonalytics.streaming.current_records import newest_versions, records_table, with_versions
from zonalytics.streaming.incremental import start_stream
from zonalytics.streaming.keyed_table import KeyedTable

YEAR_WEEKS = 52
SERIES = ["zone", "category"]
ALERT = "week int, n bigint, expected double, p double"


def counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """(zone, category, week, n): current records of every week."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES, "week").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, f"{output.rstrip('/')}/counts", "zone string, category string, week int, n bigint", merge)


def alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """One row per zone and category: its first week and its alerts, as its last batch left them."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES).agg(F.max(F.struct("batch", "first_week", "alerts")).alias("last")).select(*SERIES, "last.*")

    schema = f"zone string, category string, batch bigint, first_week int, alerts array<struct<{ALERT.replace(' ', ':').replace(',:', ',')}>>"
    return KeyedTable(spark, f"{output.rstrip('/')}/alerts", schema, merge)


@F.pandas_udf(DoubleType())
def poisson_tail(n: pd.Series, mean: pd.Series) -> pd.Series:
    """Probability that a Poisson variable is at least ``n``, for ``n`` above its mean; summed from the tail, so small values are exact."""
    at, rate = n.to_numpy(float), mean.to_numpy(float)
    term = np.exp(at * np.log(rate) - rate - np.array([lgamma(v + 1) for v in at]))
    total = term.copy()
    while (term > total * 1e-17).any():
        at = at + 1
        term = term * rate / at
        total += term
    return pd.Series(total)


def weekly_changes(before: DataFrame, after: DataFrame, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """(zone, category, week, n): what replacing the versions ``before`` by ``after`` adds to the weekly counts."""
    rows = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
    # Weeks since Monday, 29 December 1969.
    week = F.floor((utc_day(F.col("version.reported_at")) + 3) / 7).cast("int")
    rows = rows.select("version.zone", normalize_category("version.category").alias("category"), week.alias("week"), "n")
    rows = rows.where(F.col("category").isin(list(tracked)) & F.col("week").isNotNull())
    sums = rows.groupBy(*SERIES, "week").agg(F.sum("n").alias("n")).withColumn("zone", fold_udf("zone"))
    kept = sums.where(keep_condition("zone", "category", tracked, excluded))
    return kept.groupBy(*SERIES, "week").agg(F.sum("n").alias("n")).where("n != 0")


def judge(counts: DataFrame, alpha: float) -> DataFrame:
    """(zone, category, first_week, alerts) of every series in ``counts``; weeks without records don't count."""
    year = Window.partitionBy(*SERIES).orderBy("week").rangeBetween(-YEAR_WEEKS, -1)
    expected = (F.coalesce(F.sum("n").over(year), F.lit(0)) + 1) / YEAR_WEEKS
    weeks = counts.where("n > 0").withColumn("expected", expected)
    high = weeks.where(F.col("n") > F.col("expected")).withColumn("p", poisson_tail("n", "expected")).where(F.col("p") < alpha)
    alerts = high.groupBy(*SERIES).agg(F.collect_list(F.struct("week", "n", "expected", "p")).alias("alerts"))
    first = counts.groupBy(*SERIES).agg(F.min(F.when(F.col("n") > 0, F.col("week"))).alias("first_week"))
    return first.join(alerts, SERIES, "left").withColumn("alerts", F.coalesce("alerts", F.array()))


def start_surge_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    tracked: Sequence[str],
    excluded: Sequence[str],
    alpha: float = 0.001,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process what ``source`` holds beyond the last run, then stop."""

    def update(batch: DataFrame, batch_id: int) -> None:
        records = records_table(spark, f"{output.rstrip('/')}/records")
        if records.holds(batch_id):
            return
        arrived = cut_lineage(newest_versions(with_versions(batch)))
        before = cut_lineage(records.read(arrived.select("record_id")))
        changes = cut_lineage(weekly_changes(before, newest_versions(before.unionByName(arrived)), tracked, excluded))
        counts = counts_table(spark, output)
        counts.add(changes, batch_id)
        judged = judge(counts.read(changes.select(*SERIES).distinct()), alpha)
        alerts_table(spark, output).add(judged.select(*SERIES, F.lit(batch_id).cast("bigint").alias("batch"), "first_week", "alerts"), batch_id)
        records.add(arrived, batch_id)

    return start_stream(spark, source, checkpoint, update, max_files_per_trigger)


def read_surge_alerts(spark: SparkSession, output: str) -> DataFrame:
    """(zone, category, week, n, expected, p) of the alerts that hold now; ``week`` is a Monday.

    Alerts begin a year after the first week with records of any zone.
    """
    series = alerts_table(spark, output).read()
    first = series.agg(F.min("first_week")).first()[0]
    judged = series.select(*SERIES, F.inline("alerts")).where(F.col("week") >= F.lit(first) + YEAR_WEEKS)
    return judged.withColumn("week", F.date_from_unix_date(F.col("week") * 7 - 3))
