"""Surge alerts on made-up deliveries, against a plain version over all rows."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta
from math import exp, factorial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from zonalytics.streaming.keyed_table import KeyedTable
from zonalytics.streaming.surge_alerts import read_surge_alerts, start_surge_alerts

SCHEMA = (
    "record_id bigint, year int, zone string, category string, quantity string, reported_at string, loaded_at string, "
    "source_file string, narrative string"
)


def plain_alerts(rows, alpha):
    newest = {}
    for r in rows:
        newest[r[0]] = max(newest.get(r[0], r), r, key=lambda v: (v[6], v[5] or ""))
    weeks = Counter()
    for _, _, zone, category, _, reported, *_ in newest.values():
        if category.strip().upper() == "A" and zone and reported:
            day = date.fromisoformat(reported[:10])
            weeks[zone.strip().upper(), day - timedelta(days=day.weekday())] += 1
    first, found = min(week for _, week in weeks), {}
    for (zone, week), n in weeks.items():
        before = sum(weeks[zone, week - timedelta(weeks=w)] for w in range(1, 53) if (zone, week - timedelta(weeks=w)) in weeks)
        mean = (before + 1) / 52
        p = 1 - sum(exp(-mean) * mean**k / factorial(k) for k in range(n))
        if p < alpha and week - first >= timedelta(weeks=52):
            found[zone, week] = (n, pytest.approx(mean), pytest.approx(p, rel=1e-6, abs=1e-13))
    return found


def test_alerts_after_late_and_corrected_records_and_a_failure(spark, monkeypatch):
    rnd = random.Random(6)
    start, rows = datetime(2020, 1, 1), []

    def record(i, zone, day, loaded, category="a"):
        reported = None if day is None else str(start + timedelta(days=day, hours=5))
        return (i, 2020, zone, category, "3", reported, f"2023-01-{loaded:02d}", "f", None)

    rows = [record(i, rnd.choice(["north", " North", "south"]), rnd.randrange(900), 1) for i in range(120)]
    rows += [record(200 + i, "north", 500 + i % 3, 1) for i in range(6)] + [record(300 + i, "east", 420, 1) for i in range(3)]
    late = [record(400 + i, "south", 700, 2) for i in range(5)] + rows[:20] + [record(500, None, 5, 2), record(501, "north", None, 2)]
    # the surge in the east was a mistake; one record moves before all others and so changes the first week judged
    fixed = [record(300 + i, "east", 420, 3, "b") for i in range(3)] + [record(0, "west", -30, 3)]
    work = tempfile.mkdtemp(prefix="surge-test-")
    add, failures = KeyedTable.add, []

    def add_or_fail(table, changes, batch_id):
        if table.root.endswith("records") and batch_id == 1 and not failures:
            failures.append(batch_id)
            raise RuntimeError("lost before the records were stored")
        add(table, changes, batch_id)

    monkeypatch.setattr(KeyedTable, "add", add_or_fail)

    def run():
        start_surge_alerts(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", ["A"], [], 0.01).awaitTermination()

    seen = []
    for number, drop in enumerate((rows, late, fixed)):
        frame = spark.createDataFrame(drop, SCHEMA).withColumns({c: F.to_timestamp(c) for c in ("reported_at", "loaded_at")})
        frame.coalesce(1).write.mode("append").parquet(f"{work}/in")
        if number == 1:
            with pytest.raises(StreamingQueryException):
                run()
        run()
        seen += drop
        got = {(r.zone, r.week): (r.n, r.expected, r.p) for r in read_surge_alerts(spark, f"{work}/out").collect()}
        assert got == plain_alerts(seen, 0.01)
        assert (("EAST", date(2021, 2, 22)) in got) == (number < 2)
        assert (("SOUTH", date(2021, 11, 29)) in got) == (number > 0)
    assert failures == [1]
