"""Rankings, shares, bands and summaries of a hand-worked table of five zones.

Zones 1 and 4 tie at the top, zone 3 has neither a name nor incidents.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonalytics.operators import autocorrelation, clean, clustering, indicators, weights
from zonalytics.plans import queries as q
from zonalytics.plans.analysis import AnalysisConfig, ZoneAnalysis
from zonalytics.sources.tables import TableSet

CATEGORIES = ["HURTO", "DANO GRAVE"]
ZONES = [
    (0, "ALTO NORTE", 10.0, 0.0, True),
    (1, "BAJO", 20.0, 4.0, True),
    (2, "CENTRO", 0.0, 2.0, True),
    (3, None, 0.0, 0.0, False),
    (4, "DELTA", 20.0, 4.0, True),
]
TIERS = [(0, 1, "Medium"), (1, 0, "High"), (2, 1, "Medium"), (3, 2, "Low"), (4, 0, "High")]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("zones")
    catalog = [("HURTO", True, 6.0, 25.0), ("DANO GRAVE", True, None, None), ("OTRO", False, 1.0, 1.0)]
    frame = spark.createDataFrame(catalog, "category string, tracked boolean, radar_factor double, gauge_ceiling double")
    frame.write.parquet(str(root / "offence_catalog.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def analysis(spark, tables_dir):
    """An analysis whose first stages are given."""
    raw = spark.createDataFrame(ZONES, "zone_id bigint, zone string, rate_hurto double, rate_dano_grave double, has_data boolean")
    raw = raw.select("*", *[F.col(indicators.rate_col(c)).alias(indicators.total_col(c)) for c in CATEGORIES], F.lit(100_000).alias("population"))
    local = [(i, "composite_index", 1.0, "High-High", p, h) for i, p, h in (
        (0, 0.5, "Not significant"), (1, 0.01, "High-High"), (2, 0.5, "Not significant"), (3, 0.5, "Not significant"), (4, 0.01, "High-High"))]
    moran = [("composite_index", 0.31234567, -0.25, 0.001, 3.0, True, "positive"), ("HURTO", 0.2, -0.25, 0.2, 1.0, False, "positive"),
             ("DANO GRAVE", None, -0.25, None, None, False, None)]
    scores = [("loo_test_accuracy", 5, 0.9, 0.0), ("loo_test_f1_macro", 5, 0.75, 0.0), ("spatial_accuracy", 5, 0.8, 0.0)]
    predicted = spark.createDataFrame([(i, t, t) for i, _, t in TIERS], "zone_id bigint, risk_tier string, predicted_tier string")
    made = ZoneAnalysis(TableSet(spark, tables_dir), AnalysisConfig(year=2024))
    made._stages.update({
        "categories": CATEGORIES,
        "zone_table:2024": indicators.composite_index(raw, CATEGORIES).persist(),
        "tiers": spark.createDataFrame(TIERS, "zone_id bigint, cluster int, risk_tier string"),
        "local_moran": spark.createDataFrame(local, "zone_id bigint, variable string, lisa_i double, quadrant string, lisa_p double, hotspot string"),
        "moran": spark.createDataFrame(moran, "variable string, moran_i double, expected_i double, p double, z double, significant boolean, sign string"),
        "cv_summary": spark.createDataFrame(scores, "score string, n_folds bigint, mean double, std double"),
        "chosen_k": spark.createDataFrame([(3, 2, 0.6, 0.5)], "k int, best_k int, best_silhouette double, silhouette_at_k double"),
        "sweep": spark.createDataFrame([(3, 1.0, 0.5), (2, 2.0, 0.6)], "k int, inertia double, silhouette double"),
        "forest": (predicted, [("rate_hurto", 0.3, 1), ("area_km2", 0.7, 2)]),
    })
    return made


@pytest.fixture
def run(spark, tables_dir, analysis, monkeypatch):
    """Rows of a job, as tuples of the named columns."""
    monkeypatch.setattr(q, "_a", lambda *_: analysis)

    def rows(job, *columns, ordered=False, **parameters):
        found = [tuple(r) for r in job(spark, tables_dir, **parameters).select(*columns).collect()]
        return found if ordered else sorted(found, key=str)

    return rows


def test_index_and_scaled_rates(run):
    assert run(q.minmax_scaled_rates, "zone_id", "scaled") == [
        (0, 0.0), (0, 0.5), (1, 1.0), (1, 1.0), (2, 0.0), (2, 0.5), (3, 0.0), (3, 0.0), (4, 1.0), (4, 1.0)]
    assert run(q.zero_data_zones, "zone_id", "has_data") == [(2, True), (3, False)]


def test_rankings(run):
    top = [(1, 1, 2.0), (2, 4, 2.0), (3, 0, 0.5), (4, 2, 0.5), (5, 3, 0.0)]
    assert run(q.top_zones_by_index, "rank", "zone_id", "composite_index") == top
    assert run(q.ranking_table, "position", "zone_id", key="rate_hurto", ascending=True) == [(1, 2), (2, 3), (3, 0), (4, 1), (5, 4)]
    assert run(q.ranking_table, "position", "zone_id", text="t") == [(1, 4), (2, 0), (3, 2)]
    assert run(q.sorted_zones, "position", "zone_id") == [(p, z) for p, z, _ in top]
    assert run(q.sorted_zones, "position", "zone_id", key="zone", ascending=True) == [(1, 0), (2, 1), (3, 2), (4, 4), (5, 3)]
    assert run(q.top_zones_by_category, "category", "rank", "zone_id", n=3) == [
        ("DANO GRAVE", 1, 1), ("DANO GRAVE", 2, 4), ("DANO GRAVE", 3, 2), ("HURTO", 1, 1), ("HURTO", 2, 4), ("HURTO", 3, 0)]
    assert run(q.top_total_rate, "n_zones", "total_rate") == [(5, 60.0)]


def test_search_and_profile(run):
    assert run(q.zone_search, "zone_id", "n_matched", "n_total") == [(0, 1, 5)]
    assert run(q.zone_search, "zone_id", text="%") == []
    assert run(q.zone_profile, "zone_id", "category", "rate", "hotspot", "risk_tier", names=["Bajó"]) == [
        (1, "DANO GRAVE", 4.0, "High-High", "High"), (1, "HURTO", 20.0, "High-High", "High")]


def test_percentages_and_dominant_category(run):
    assert run(q.percent_of_category_max, "category", "zone_id", "pct") == [
        ("DANO GRAVE", 0, 0.0), ("DANO GRAVE", 1, 100.0), ("DANO GRAVE", 2, 50.0), ("DANO GRAVE", 3, 0.0), ("DANO GRAVE", 4, 100.0),
        ("HURTO", 0, 50.0), ("HURTO", 1, 100.0), ("HURTO", 2, 0.0), ("HURTO", 3, 0.0), ("HURTO", 4, 100.0)]
    got = {(z, c): p for z, c, p in run(q.percent_of_zone_max, "zone_id", "category", "pct")}
    assert got[1, "DANO GRAVE"] == 20.0 and got[2, "DANO GRAVE"] == 100.0 and got[3, "HURTO"] == 0.0
    assert run(q.dominant_category, "zone_id", "category", "rate") == [
        (0, "HURTO", 10.0), (1, "HURTO", 20.0), (2, "DANO GRAVE", 2.0), (3, "HURTO", 0.0), (4, "HURTO", 20.0)]


def test_bands_open_above_their_cut(run):
    assert [b for _, b in run(q.index_bands, "zone_id", "band")] == ["low", "high", "low", "low", "high"]
    assert [b for _, b in run(q.index_bands, "zone_id", "band", cuts=(0.5, 2.0))] == ["low", "medium", "low", "low", "medium"]
    heat = {(z, c): b for z, c, b in run(q.heat_bands, "zone_id", "category", "band")}
    assert (heat[0, "HURTO"], heat[1, "HURTO"], heat[2, "HURTO"]) == ("medium", "high", "low")


def test_capped_scores(run):
    got = {(z, c): rest for z, c, *rest in run(q.capped_scores, "zone_id", "category", "radar", "gauge", "gauge_band")}
    assert got[0, "HURTO"] == [60.0, 40.0, "medium"]
    assert got[1, "HURTO"] == [100.0, 80.0, "high"]
    assert got[1, "DANO GRAVE"] == [0.0, 0.0, "low"]


def test_choropleth_classes(run):
    assert run(q.choropleth_classes, "zone_id", "class_index", "lower_break", "upper_break", "fraction", stops=4) == [
        (0, 1, 0.5, 1.0, 0.0), (1, 3, 1.5, 2.0, 1.0), (2, 1, 0.5, 1.0, 0.0), (3, 0, 0.0, 0.5, 0.0), (4, 3, 1.5, 2.0, 1.0)]


def test_shares_and_members(run):
    assert run(q.risk_tier_shares, "risk_tier", "n", "pct") == [("High", 2, 40.0), ("Low", 1, 20.0), ("Medium", 2, 40.0)]
    assert run(q.hotspot_shares, "hotspot", "n", "pct") == [("High-High", 2, 40.0), ("Not significant", 3, 60.0)]
    assert run(q.tier_members, "risk_tier", "members", "n_members") == [
        ("High", "BAJO, DELTA", 2), ("Low", "", 0), ("Medium", "ALTO NORTE, CENTRO", 2)]


def test_summaries(run):
    assert run(q.headline_kpis, "*") == [(5, 2024, "BAJO", 2.0, 20.0, 2, 40.0, 40.0)]
    assert run(q.run_metrics, "*") == [(2024, 5, 0.3123, 0.001, 3.0, True, 0.9, 0.8, 0.75, 3, 0.6, "area_km2")]
    verdicts = run(q.validation_verdicts, "gap", "optimistic", "robust", "separated", "balanced")[0]
    assert verdicts == (pytest.approx(0.1), True, False, True, False)
    assert run(q.risk_model_run, "zone_id", "predicted_tier", "k")[0] == (0, "Medium", 3)


def test_category_statistics(run):
    assert run(q.defined_category_statistics, "category", "moran_i") == [("HURTO", 0.2)]
    got = run(q.rates_with_category_moran, "zone_id", "category", "rate", "moran_i")
    assert len(got) == 10 and got[:2] == [(0, "DANO GRAVE", 0.0, None), (0, "HURTO", 10.0, 0.2)]


def test_chart_series(run):
    series = run(q.chart_series, "silhouette_by_k", "importances", "moran_by_category", "tier_distribution", "top_zones")[0]
    assert [tuple(r) for r in series[0]] == [(2, 0.6), (3, 0.5)]
    assert [r["feature"] for r in series[1]] == ["rate_hurto", "area_km2"]
    assert [r["category"] for r in series[2]] == ["DANO GRAVE", "HURTO"]
    assert [tuple(r) for r in series[3]] == [("High", 2), ("Low", 1), ("Medium", 2)]
    assert [r["zone_id"] for r in series[4]] == [1, 4, 0, 2, 3]


def test_display_labels(run):
    got = {raw: rest for raw, *rest in run(q.display_labels, "raw", "title", "first_word", "prefix8", "rate_column")}
    assert got["DANO GRAVE"] == ["Dano Grave", "Dano", "Dano Gra", "rate_dano_grave"]
    assert got["ALTO NORTE"] == ["Alto Norte", "Alto", "Alto Nor", None] and len(got) == 6


def test_profiles_and_tiers(spark, analysis):
    labels = spark.createDataFrame([(i, c) for i, c, _ in TIERS], "zone_id bigint, cluster int")
    profiles = clustering.cluster_profiles(analysis.zone_table(), labels, ["rate_hurto"])
    assert sorted(map(tuple, profiles.collect())) == [(0, 2, 20.0, 2.0), (1, 2, 5.0, 0.5), (2, 1, 0.0, 0.0)]
    assert sorted(map(tuple, clustering.risk_tiers(labels, profiles).collect())) == TIERS


def test_standardize_constants_and_nulls(spark):
    zones = spark.createDataFrame([(0, 1.0, 5.0), (1, None, 5.0), (2, 2.0, 5.0)], "zone_id bigint, a double, b double")
    got = {r["zone_id"]: r["features"] for r in clustering.standardize(zones, ["a", "b"]).collect()}
    assert got[0] == [0.0, 0.0] and got[1] == pytest.approx([-(1.5**0.5), 0.0]) and got[2] == pytest.approx([1.5**0.5, 0.0])


def test_spatial_lag_and_scatter(spark):
    edges = spark.createDataFrame([(0, 1, 0.5), (0, 2, 0.5), (1, 0, 1.0), (2, 0, 1.0)], "src bigint, dst bigint, weight double")
    values = spark.createDataFrame([(0, 4.0), (1, 1.0), (2, 1.0)], "zone_id bigint, value double")
    assert sorted(map(tuple, weights.spatial_lag(values, edges).collect())) == [(0, 1.0), (1, 4.0), (2, 4.0)]
    scatter = autocorrelation.moran_scatter(values.select("zone_id", F.array("value").alias("y")), edges)
    first = scatter.orderBy("zone_id").first()
    assert (first["std_value"], first["lag_std"], first["fitted"]) == pytest.approx((2**0.5, -(0.5**0.5), -(0.5**0.5)))


def test_hotspot_label_needs_a_significant_quadrant(spark):
    cases = spark.createDataFrame([("High-High", 0.049), ("Low-Low", 0.05), (None, 0.01), ("Low-High", None)], "quadrant string, p double")
    got = [r[0] for r in cases.select(autocorrelation.hotspot_label(F.col("quadrant"), F.col("p"))).collect()]
    assert got == ["High-High"] + ["Not significant"] * 3


def test_profile_table(spark, analysis):
    zones = analysis.zone_table().select("zone_id", "zone")
    rows = clean.profile_table(zones, zones.where("zone is not null").select("zone")).collect()
    assert [tuple(r) for r in rows] == [("raw", 5, 2, ["zone_id", "zone"]), ("cleaned", 4, 1, ["zone"])]
