"""Runs with parameters of their own, bound to the files they began with, and their reports."""

from __future__ import annotations

import os
import shutil

import pytest

from zonalytics.operators.classification import macro_f1
from zonalytics.operators.ward import ward_linkage
from zonalytics.plans import queries as q
from zonalytics.sources.tables import NAMES


@pytest.fixture
def tables(smallest, tmp_path):
    """The small tables, each as a folder that can take more files."""
    for name in NAMES:
        os.makedirs(tmp_path / f"{name}.parquet")
        shutil.copy(f"{smallest}/{name}.parquet", tmp_path / f"{name}.parquet" / "a.parquet")
    return str(tmp_path)


def beside(spark, result, name):
    """The report of that name beside a job's result."""
    return spark.read.parquet(result.inputFiles()[0].rpartition("/")[0].rpartition("/")[0] + f"/{name}")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_files_that_arrive_during_a_run_change_nothing(spark, tables):
    run = q.begin_analysis(spark, tables, per=100_000.0)
    years = rows(q.distinct_years(spark, run))
    more = os.path.join(tables, "incident_records.parquet", "b.parquet")
    shutil.copy(os.path.join(tables, "incident_records.parquet", "a.parquet"), more)
    once = q.zone_category_totals(spark, run).agg({"n_rows": "sum"}).first()[0]
    assert rows(q.distinct_years(spark, run)) == years
    twice = q.zone_category_totals(spark, tables).agg({"n_rows": "sum"}).first()[0]
    assert twice == 2 * once > 0


def test_parameters(spark, smallest):
    latest = q.latest_year(spark, smallest).first()["year"]
    run = q.begin_analysis(spark, smallest, year=latest - 1, ks=(2, 3))
    assert run is q.begin_analysis(spark, smallest, year=latest - 1, ks=(2, 3))
    assert {r["k"] for r in q.kmeans_sweep(spark, run).collect()} == {2, 3}
    index = q.yearly_composite_index(spark, smallest).where(f"year = {latest - 1}").select("zone_id", "composite_index")
    assert rows(run.zone_table().select("zone_id", "composite_index")) == rows(index)
    other = run.with_parameters(dbscan_eps=100.0)
    assert other.zone_table() is run.zone_table()
    assert {r["cluster"] for r in q.dbscan_zones(spark, other).collect()} == {0}


def test_reports_lie_beside_results(spark, smallest):
    zones = q.zone_indicator_table(spark, smallest)
    assert rows(beside(spark, zones, "unmatched_zones")) == rows(q.unmatched_zone_keys(spark, smallest))
    hotspots = q.hotspot_analysis(spark, smallest)
    assert rows(beside(spark, hotspots, "global_moran")) == rows(q.moran_permutation_test(spark, smallest))


def test_macro_f1(spark):
    pairs = [(1, "a", "a"), (1, "a", "b"), (1, "c", "c"), (2, "a", "b")]
    found = macro_f1(spark.createDataFrame(pairs, "fold int, risk_tier string, predicted_tier string"), ["fold"])
    assert rows(found) == [(1, pytest.approx((2 / 3 + 0 + 1) / 3)), (2, 0.0)]


def test_exact_median(spark):
    import random

    from zonalytics.operators.indicators import exact_median

    pick = random.Random(1)
    for n in (0, 1, 2, 3, 50, 51):
        for top in (1, 5, 10**12):
            values = [pick.randint(-top, top) for _ in range(n)]
            found = exact_median(spark.createDataFrame([(v,) for v in [*values, None]], "v bigint"), "v", buckets=3)
            ordered = sorted(values)
            assert found == ((ordered[(n - 1) // 2] + ordered[n // 2]) / 2 if n else None)


def test_forecast_learns_from_earlier_years_only(spark):
    from zonalytics.operators.forecast import forecast_bands

    # a zone's band is that which its feature named the year before
    bands = ["low", "medium", "high"]
    past = [(z, y, [float((z + y) % 3), 1.0], bands[(z + y - 1) % 3]) for z in range(30) for y in range(2018, 2023)]
    schema = "zone_id bigint, year int, features array<double>, band string"
    table = spark.createDataFrame(past, schema)
    found = {r["zone_id"]: r for r in forecast_bands(table, 2023, trees=20).collect()}
    assert {z: r["predicted_band"] for z, r in found.items()} == {z: bands[(z + 2022) % 3] for z in range(30)}
    assert {z: r["previous_band"] for z, r in found.items()} == {z: bands[(z + 2021) % 3] for z in range(30)}
    assert forecast_bands(table, 2030, trees=5).count() == 0
    assert forecast_bands(table.where("year = 2022"), 2023, trees=5).count() == 0
    alike = forecast_bands(table.withColumn("band", table["band"].substr(9, 1)), 2023, trees=5)
    assert {r["predicted_band"] for r in alike.collect()} == {""}


def test_smoothed_rates(spark):
    from zonalytics.operators.smoothing import smoothed_rates

    people = {1: 1000.0, 2: 50.0, 3: 8000.0, 4: 0.0, 5: 300.0}
    totals = {"X": {1: 10.0, 2: 9.0, 3: 20.0, 4: 5.0, 5: 0.0}, "Y": dict.fromkeys(people, 0.0)}
    edges = [(1, 2), (1, 3), (2, 1), (2, 4), (3, 1), (3, 5), (5, 4)]
    expected = {}
    for category, total in totals.items():
        for zone in (1, 2, 3, 5):
            near = [z for z in (zone, *(b for a, b in edges if a == zone)) if people[z] > 0]
            all_people = sum(people[z] for z in near)
            mean = sum(total[z] for z in near) / all_people
            spread = sum(people[z] * (total[z] / people[z] - mean) ** 2 for z in near) / all_people
            real = spread - mean * len(near) / all_people
            own = total[zone] / people[zone]
            weight = real / (real + mean / people[zone]) if real > 0 and mean > 0 else 0.0
            expected[zone, category] = (1e5 * own, 1e5 * (weight * own + (1 - weight) * mean), weight)
    rows_in = [(z, c, t[z], people[z]) for c, t in totals.items() for z in people]
    zones = spark.createDataFrame(rows_in, "zone_id bigint, category string, total double, population double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in smoothed_rates(zones, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
    assert any(0 < weight < 1 for _, _, weight in found.values())
