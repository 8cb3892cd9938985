"""Late reports, near repeats and rate trends against plain versions, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations, permutations
from math import erfc, sqrt
from statistics import mean, median, pstdev

import pytest
from pyspark.sql import functions as F

from zonalytics.operators import reports, trends

INCIDENTS = (
    "record_id bigint, year int, zone string, category string, quantity string, reported_at timestamp, loaded_at timestamp, "
    "source_file string, narrative string"
)


def incidents(spark, rows):
    """Rows of (record_id, zone, category, reported_at, loaded_at); times are UTC texts."""
    texts = [(i, 2020, z, c, "1", r, at, "f", None) for i, z, c, r, at in rows]
    frame = spark.createDataFrame(texts, INCIDENTS.replace("timestamp", "string"))
    return frame.withColumns({c: F.to_timestamp(c) for c in ("reported_at", "loaded_at")})


def test_nowcast_equals_plain_ladder(spark):
    rnd = random.Random(4)
    rows, start = [], datetime(2020, 1, 5)
    for i in range(300):
        reported = start + timedelta(days=rnd.randrange(330))
        loaded = reported + timedelta(days=rnd.choice([-40, 0, 1, 20, 45, 100]))
        if loaded < datetime(2020, 12, 1):
            rows.append((i, " north ", rnd.choice(["a", "B "]), str(reported), str(loaded)))
    rows += rows[:30] + [(900, "x", "C", "2020-01-01", "2020-01-01"), (901, "x", "A", None, "2020-01-01")]
    # corrected later: the month of the first delivery counts, and the newest version's category
    rows += [(902, "x", "C", "2020-02-01", "2020-03-01"), (902, "x", "A", "2020-02-01", "2020-06-01")]

    def month(text):
        return int(text[:4]) * 12 + int(text[5:7]) - 1

    last = max(month(r[4]) for r in rows)
    records = {}
    for i, _, category, reported, loaded in rows:
        first = min(records.get(i, (loaded,))[0], loaded)
        newest = max(records.get(i, (None, ("",)))[1], (loaded, category.strip().upper(), reported))
        records[i] = (first, newest)
    want = {}
    for category in "AB":
        cells = []
        for first, (_, name, reported) in records.values():
            if name == category and reported:
                m = min(month(reported), month(first))
                cells.append((m, month(first) - m))
        longest = max(d for _, d in cells)

        def factor(d):
            old = [(m, late) for m, late in cells if m + d + 1 <= last]
            below = sum(late <= d for _, late in old)
            return sum(late <= d + 1 for _, late in old) / below if below else 1.0

        for m in {m for m, _ in cells}:
            seen = estimate = sum(m == other for other, _ in cells)
            for d in range(last - m, longest):
                estimate *= factor(d)
            want[category, m] = (seen, pytest.approx(estimate), pytest.approx(seen / estimate))
    got = reports.nowcast(incidents(spark, rows), ["A", "B"], []).collect()
    assert {(r.category, r.month.year * 12 + r.month.month - 1): (r.observed, r.estimate, r.completeness) for r in got} == want


def test_near_repeats_equal_all_permutations(spark):
    """Pairs are those listed one by one; mean and deviation are those over all orders of the days."""
    rnd = random.Random(8)
    beside = {(1, 2), (2, 3)}
    events = {"A": [(rnd.randint(1, 4), rnd.randint(0, 25)) for _ in range(6)] + [(1, 3)], "B": [(1, 5)], "D": [(1, 5), (1, 5), (2, 12)]}

    def count(places, days, band, week):
        hits = 0
        for i, j in combinations(range(len(days)), 2):
            p, q = sorted((places[i], places[j]))
            hits += (p == q if band == "same" else (p, q) in beside) and abs(days[i] - days[j]) // 7 == week
        return hits

    rows = [(c, p, d) for c, some in events.items() for p, d in some]
    days = spark.createDataFrame(rows, "category string, place bigint, day int").groupBy("category", "place", "day").agg(F.count("*").alias("n"))
    edges = spark.createDataFrame([*beside, *[(b, a) for a, b in beside]], "src bigint, dst bigint")
    got = reports.near_repeats(days, edges, ["A", "B", "C", "D"]).collect()
    assert len(got) == 32
    for r in got:
        some = events.get(r.category, [])
        places, dates = [p for p, _ in some], [d for _, d in some]
        every = [count(places, order, r.place_band, r.week_lag) for order in permutations(dates)]
        assert r.pairs == count(places, dates, r.place_band, r.week_lag)
        assert (r.expected, r.sd) == (pytest.approx(mean(every)), pytest.approx(pstdev(every)))
        assert r.z == (pytest.approx((r.pairs - r.expected) / r.sd) if r.sd else None)


def test_population_between_figures(spark):
    rows = [(1, "Á", 2015, 100), (2, "A", 2019, 300), (3, "A", 2019, 500), (4, "A", 2017, 0), (5, "B", 2018, 10), (6, "C", 2018, 40), (7, "D", 2018, None)]
    figures = spark.createDataFrame(rows, "figure_id bigint, zone string, year int, population bigint")
    found = trends.yearly_population(figures, [2014, 2016, 2019, 2021])
    got = {(r.zone, r.year): r.population for r in found.collect()}
    assert [got["A", y] for y in (2014, 2016, 2019, 2021)] == [100, 200, 500, 500]
    assert {z for z, _ in got} == {"A", "B", "C"}
    assert {r["year"]: r["median"] for r in trends.yearly_medians(found).collect()} == {2014: 40, 2016: 40, 2019: 40, 2021: 40}
    totals = spark.createDataFrame([("E", "x", 2016, 2.0)], "zone string, category string, year int, total double")
    rates = {(r.category, r.year): r.rate for r in trends.yearly_rates(totals, found, ["x", "y"], [2014, 2016]).collect()}
    assert rates == {("x", 2014): 0.0, ("x", 2016): 5000.0, ("y", 2014): 0.0, ("y", 2016): 0.0}


def test_trends_equal_plain_test(spark):
    rnd = random.Random(2)
    series = {f"z{i}": [float(rnd.randint(0, 4) + i * y % 7) for y in range(8)] for i in range(12)}
    series |= {"up": [float(y) for y in range(8)], "flat": [3.0] * 8, "one": [5.0]}
    rows = [(z, "c", 2010 + y, v) for z, values in series.items() for y, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "zone string, category string, year int, rate double")
    for r in trends.rate_trends(frame).collect():
        v = series[r.zone]
        n, pairs = len(v), list(combinations(range(len(v)), 2))
        s = sum((v[j] > v[i]) - (v[j] < v[i]) for i, j in pairs)
        ties = sum(t * (t - 1) * (2 * t + 5) for t in (v.count(x) for x in set(v)))
        spread = (n * (n - 1) * (2 * n + 5) - ties) / 18
        p = erfc((abs(s) - 1) / sqrt(spread) / sqrt(2)) if s else 1.0
        assert (r.n_years, r.first_rate, r.last_rate, r.s, r.p) == (n, v[0], v[-1], s, pytest.approx(p))
        assert r.slope == (pytest.approx(median((v[j] - v[i]) / (j - i) for i, j in pairs)) if pairs else None)
        assert r.trend == ("none" if p >= 0.05 else "rising" if s > 0 else "falling")
