"""Name suggestions, hotspot streaks and current record versions on small made-up rows."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from zonalytics.operators.autocorrelation import with_streaks
from zonalytics.operators.names import nearest_names
from zonalytics.streaming.current_records import read_current_records, start_current_records


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def test_nearest_names_equal_all_pairs(spark):
    rnd = random.Random(5)
    targets = sorted({"".join(rnd.choices("AB1", k=rnd.randint(1, 6))) for _ in range(40)})
    names = sorted({"".join(rnd.choices("AB1Ñ", k=rnd.randint(1, 7))) for _ in range(80)} - set(targets)) + ["A" * 5000]
    want = set()
    for name in names:
        near = {t: d for t in targets if len(name) < 100 and (d := _edits(name, t)) <= 2 and _digits(t) == _digits(name)}
        best = [t for t, d in near.items() if d == min(near.values())]
        only = len(best) == 1
        want.add((name, len(best), best[0] if only else None, near[best[0]] if only else None))
    got = nearest_names(*(spark.createDataFrame([(n,) for n in side], "name string") for side in (names, targets)))
    assert set(map(tuple, got.collect())) == want


def test_forms_of_names_are_not_broadcast(spark):
    names, targets = (spark.createDataFrame([(n,) for n in side], "name string") for side in (["PRADO 1"], ["PRADOS 1", "PRADOS 2"]))
    plan = nearest_names(names, targets)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_missing_year_and_changed_class_end_a_streak(spark):
    rows = [(1, 2018, "a"), (1, 2019, "a"), (1, 2021, "a"), (1, 2022, "b"), (1, 2023, "a"), (2, 2019, "a")]
    got = with_streaks(spark.createDataFrame(rows, "zone_id bigint, year int, hotspot string"))
    assert {(r.zone_id, r.year): r.streak for r in got.collect()} == {
        (1, 2018): 1, (1, 2019): 2, (1, 2021): 1, (1, 2022): 1, (1, 2023): 1, (2, 2019): 1,
    }


def test_current_records_whatever_the_order_of_arrival(spark):
    schema = "record_id bigint, year int, zone string, category string, quantity string, reported_at timestamp, loaded_at timestamp, source_file string, narrative string"
    drops = [
        [(1, 2020, "new", None, "2", None, "2024-01-03", "f", None), (2, 2020, "x", None, None, None, "2024-01-01", "f", None)],
        [(1, 2020, "old", None, "1", None, "2024-01-02", "g", None), (2, 2020, "x", None, None, None, "2024-01-01", "f", "text")],
        [(1, 2020, "old", None, "1", None, "2024-01-02", "g", None), (3, None, None, None, None, None, "2024-01-01", "f", None)],
    ]
    work = tempfile.mkdtemp(prefix="records-test-")
    for drop in drops:  # a stopped and restarted stream after every delivery
        text = spark.createDataFrame(drop, schema.replace("timestamp", "string"))
        text.withColumns({c: F.to_timestamp(c) for c in ("reported_at", "loaded_at")}).coalesce(1).write.mode("append").parquet(f"{work}/in")
        start_current_records(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", 1).awaitTermination()
    got = {r.record_id: (r.zone, r.quantity, r.narrative, r.n_deliveries) for r in read_current_records(spark, f"{work}/out").collect()}
    assert got == {1: ("new", "2", None, 3), 2: ("x", None, "text", 2), 3: (None, None, None, 1)}
