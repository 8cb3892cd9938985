"""When incidents happened and when they were reported: late reports and near repeats.

Both work on the current version of every record, counted by day or month
before anything is joined, so that a busy zone costs no more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.functions.text import fold_udf, normalize_category
from zonalytics.operators.clean import keep_condition
from zonalytics.session import cut_lineage
from zonalytics.streaming.current_records import ORDER

WEEKS = 4


def utc_day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86_400).cast("int")


def _month(day: Column) -> Column:
    """Months since year 0."""
    date = F.date_from_unix_date(day)
    return F.year(date) * 12 + F.month(date) - 1


def count_current(incidents: DataFrame, tracked: Sequence[str], excluded: Sequence[str], **keys: Column) -> DataFrame:
    """(zone, category, keys..., n): current records that are kept and have a time, by ``keys``.

    The keys are expressions of ``reported_at`` and ``arrived_at``, the time of
    a record's first delivery.
    """
    # The text comes last in the order of versions, so it decides nothing that is used here.
    version = F.struct(*(F.col(c).cast(t).alias(c) for c, t in ORDER.items() if c != "narrative"))
    newest = incidents.groupBy("record_id").agg(F.max(version).alias("v"), F.min("loaded_at").alias("arrived_at"))
    rows = newest.select("v.zone", normalize_category("v.category").alias("category"), "v.reported_at", "arrived_at")
    rows = rows.where(F.col("category").isin(list(tracked)) & F.col("reported_at").isNotNull())
    names = list(keys)
    counts = rows.select("zone", "category", *(c.alias(k) for k, c in keys.items())).groupBy("zone", "category", *names)
    folded = counts.agg(F.count(F.lit(1)).alias("n")).withColumn("zone", fold_udf("zone"))
    kept = folded.where(keep_condition("zone", "category", tracked, excluded))
    return kept.groupBy("zone", "category", *names).agg(F.sum("n").alias("n"))


def nowcast(incidents: DataFrame, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """(category, month, observed, estimate, completeness): incidents known by now and expected in the end.

    Chain ladder: from months that are old enough, learn by which factor the
    records known after d months grow within another month, and apply the
    factors that a recent month still has before it.
    """
    reported, arrived = _month(utc_day(F.col("reported_at"))), _month(utc_day(F.col("arrived_at")))
    month = F.least(reported, arrived)
    cells = count_current(incidents, tracked, excluded, m=month, delay=arrived - month)
    cells = cut_lineage(cells.groupBy("category", "m", "delay").agg(F.sum("n").alias("n")))
    last = incidents.agg(_month(utc_day(F.max("loaded_at")))).first()[0] or 0
    longest = cells.groupBy("category").agg(F.max("delay").alias("longest"))
    # A record counts after d months if its delay is at most d, for every d that its month has behind it.
    first, end = F.greatest(F.col("delay") - 1, F.lit(0)), F.least(F.col("longest"), F.lit(last) - F.col("m")) - 1
    steps = cells.join(longest, "category").where(first <= end).withColumn("d", F.explode(F.sequence(first, end)))
    known = F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")))
    factors = steps.groupBy("category", "d").agg(F.coalesce(F.sum("n") / known, F.lit(1.0)).alias("factor"))
    ladder = factors.groupBy("category").agg(F.sort_array(F.collect_list(F.struct("d", "factor"))).alias("ladder"))
    months = cells.groupBy("category", "m").agg(F.sum("n").alias("observed")).join(ladder, "category", "left")
    ahead = F.filter(F.coalesce("ladder", F.array()), lambda f: f["d"] >= F.lit(last) - F.col("m"))
    growth = F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"])
    return months.select(
        "category",
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        "observed",
        (F.col("observed") * growth).alias("estimate"),
        (F.col("observed") / (F.col("observed") * growth)).alias("completeness"),
    )


def _link_counts(rows: DataFrame, partners: dict[str, Column]) -> dict[str, dict[str, tuple[int, int]]]:
    """By category and name of ``partners``: pairs of incidents, and ordered pairs of such pairs that share an incident.

    The ``n`` incidents of a row have that many partners each.  Decimals keep the sums exact.
    """
    n = F.col("n").cast("decimal(12,0)")
    sums = []
    for name in partners:
        k = F.col(name).cast("decimal(12,0)")
        sums += [F.sum(n * k).alias(f"{name}_ends"), F.sum(n * (k * (k - 1))).alias(f"{name}_forks")]
    found = rows.select("category", "n", *[c.alias(name) for name, c in partners.items()]).groupBy("category").agg(*sums)
    return {r["category"]: {name: (int(r[f"{name}_ends"]) // 2, int(r[f"{name}_forks"])) for name in partners} for r in found.collect()}


def _chance(n: int, near: tuple[int, int], soon: tuple[int, int]) -> tuple[float, float]:
    """Exact mean and deviation of the pairs both near and soon if ``n`` incidents swap their days at random.

    ``near`` and ``soon`` hold the number of pairs and of ordered pairs of pairs sharing an incident.
    """
    (a, a2), (b, b2) = near, soon
    mean = Fraction(2 * a * b, n * (n - 1))
    square = mean
    if n > 2:
        square += Fraction(a2 * b2, n * (n - 1) * (n - 2))
    if n > 3:
        square += Fraction(4 * (a * a - a - a2) * (b * b - b - b2), n * (n - 1) * (n - 2) * (n - 3))
    return float(mean), sqrt(square - mean * mean)


def near_repeats(days: DataFrame, neighbors: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Knox test: do incidents follow each other nearby within weeks more often than by chance?

    ``days`` has category, place, day and n (incidents), ``neighbors`` src and
    dst, each pair of places both ways.  Pairs are counted from daily counts, never listed, and the
    chance figures are exact.  Only a few sums per category leave the tasks.
    """
    days = cut_lineage(days)
    beside = days.join(neighbors.where("src < dst"), F.col("place") == F.col("dst"))
    beside = beside.groupBy("category", F.col("src").alias("place"), "day").agg(F.sum("n").alias("beside"))
    both = days.join(beside, ["category", "place", "day"], "full").na.fill(0, ["n", "beside"])
    timeline = Window.partitionBy("category", "place").orderBy("day")

    def within(what: str, window, first: int, last: int) -> Column:
        return F.coalesce(F.sum(what).over(window.rangeBetween(first, last)), F.lit(0))

    def around(what: str, window, week: int) -> Column:
        """Sum of ``what`` over the days ``week`` whole weeks away, before and after; week 0 holds the day itself."""
        if week == 0:
            return within(what, window, -6, 6)
        return within(what, window, 7 * week, 7 * week + 6) + within(what, window, -7 * week - 6, -7 * week)

    def exact(c: Column) -> Column:
        return c.cast("decimal(12,0)")

    weeks = range(WEEKS)
    near = both.select("category", "n", *[around("n", timeline, w).alias(f"same{w}") for w in weeks], *[around("beside", timeline, w).alias(f"neighbour{w}") for w in weeks])
    sums = [F.sum("n").alias("n")]
    sums += [F.sum(exact(F.col("n")) * exact(F.col(f"same{w}") - (1 if w == 0 else 0))).alias(f"same{w}") for w in weeks]
    sums += [F.sum(exact(F.col("n")) * exact(F.col(f"neighbour{w}"))).alias(f"neighbour{w}") for w in weeks]
    pairs = {r["category"]: r for r in near.groupBy("category").agg(*sums).collect()}

    places = days.groupBy("category", "place").agg(F.sum("n").alias("n"))
    others = places.select("category", F.col("place").alias("dst"), F.col("n").alias("m")).join(neighbors, "dst")
    others = others.groupBy("category", F.col("src").alias("place")).agg(F.sum("m").alias("m"))
    places = places.join(others, ["category", "place"], "left").na.fill(0, ["m"])
    by_day = days.groupBy("category", "day").agg(F.sum("n").alias("n"))
    calendar = Window.partitionBy("category").orderBy("day")  # one row a day

    near_links = _link_counts(places, {"same": F.col("n") - 1, "neighbour": F.col("m")})
    soon_links = _link_counts(by_day, {f"week{w}": around("n", calendar, w) - (1 if w == 0 else 0) for w in weeks})
    rows = []
    for category in categories:
        total = pairs[category]["n"] if category in pairs else 0
        for band in ("same", "neighbour"):
            for week in weeks:
                seen, mean, deviation = 0, 0.0, 0.0
                if total > 1:
                    # Within one place every pair is seen from both ends.
                    seen = int(pairs[category][f"{band}{week}"]) // (2 if band == "same" else 1)
                    mean, deviation = _chance(total, near_links[category][band], soon_links[category][f"week{week}"])
                ratio = seen / mean if mean else None
                rows.append((category, band, week, seen, mean, deviation, ratio, (seen - mean) / deviation if deviation else None))
    schema = "category string, place_band string, week_lag int, pairs bigint, expected double, sd double, ratio double, z double"
    return days.sparkSession.createDataFrame(rows, schema)
