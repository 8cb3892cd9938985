"""Class weights, the classification report and spatial folds."""

from __future__ import annotations

import random

import pytest

from zonalytics.operators import classification

TRUTH = ["High", "High", "Low", "Low", "Low", "Medium"]
PRED = ["High", "Low", "Low", "Low", "Low", "Low"]


def test_balanced_weights(spark):
    tiers = spark.createDataFrame([(i, t) for i, t in enumerate(TRUTH)], "zone_id bigint, risk_tier string")
    got = {r["risk_tier"]: r["weight"] for r in classification.class_weights(tiers).collect()}
    assert got == pytest.approx({"High": 1.0, "Low": 2 / 3, "Medium": 2.0})


def test_single_class_fails(spark):
    tiers = spark.createDataFrame([(0, "High"), (1, "High")], "zone_id bigint, risk_tier string")
    with pytest.raises(ValueError):
        classification.class_weights(tiers)


def test_report(spark):
    pred = spark.createDataFrame(list(zip(TRUTH, PRED)), "risk_tier string, predicted_tier string")
    rows = {r["label"]: r for r in classification.classification_report(pred).collect()}
    assert rows["High"]["f1"] == pytest.approx(2 / 3)
    assert rows["Low"]["f1"] == pytest.approx(3 / 4)
    assert rows["Medium"]["f1"] == 0.0
    assert rows["accuracy"]["precision"] == pytest.approx(2 / 3)
    assert rows["macro avg"]["f1"] == pytest.approx(17 / 36)
    assert rows["weighted avg"]["support"] == 6


def test_label_codes_alphabetical(spark):
    tiers = spark.createDataFrame([(0, "Medium"), (1, "High"), (2, "Low")], "zone_id bigint, risk_tier string")
    coded, names = classification.label_codes(tiers)
    assert names == ["High", "Low", "Medium"]
    assert {r["risk_tier"]: r["code"] for r in coded.collect()} == {"High": 0, "Low": 1, "Medium": 2}


def test_spatial_folds_on_3x3(spark):
    from tests.test_spatial import grid_features
    from zonalytics.operators import weights

    edges = weights.row_standardize(weights.queen_neighbors(grid_features(spark, 3, 3)))
    zones = spark.createDataFrame([(i,) for i in range(9)], "zone_id bigint")
    tiers = spark.createDataFrame([(i, "High" if i % 2 else "Low") for i in range(9)], "zone_id bigint, risk_tier string")
    got = {r["zone_id"]: r for r in classification.spatial_folds(zones, tiers, edges).collect()}
    assert [got[z]["n_train"] for z in (0, 1, 4)] == [5, 3, 0]
    assert sorted(z for z, r in got.items() if r["kept"]) == [0, 2, 6, 8]


def test_spatial_blocks_and_their_folds(spark):
    rnd = random.Random(2)
    zones = [(i, float(rnd.randint(0, 9)), float(rnd.randint(0, 9))) for i in range(33)] + [(99, None, None)]
    want, at = {99: -1}, 0
    by_lon = sorted(zones[:-1], key=lambda z: (z[1], z[0]))
    for strip, size in enumerate([7, 7, 7, 6, 6]):
        by_lat = sorted(by_lon[at : at + size], key=lambda z: (z[2], z[0]))
        places = [p for p, n in enumerate([2, 2, 1, 1, 1] if size == 7 else [2, 1, 1, 1, 1]) for _ in range(n)]
        want |= {z[0]: 5 * strip + p for z, p in zip(by_lat, places)}
        at += size
    blocks = classification.spatial_blocks(spark.createDataFrame(zones, "zone_id bigint, centroid_lon double, centroid_lat double"))
    assert dict(map(tuple, blocks.collect())) == want

    edges = [(0, 1), (1, 0), (2, 3)]
    folds = classification.block_folds(blocks, spark.createDataFrame(edges, "src bigint, dst bigint"))
    beside = {(want[s], d) for s, d in edges}
    assert sorted(map(tuple, folds.collect())) == sorted(
        (b, z, own != b) for b in set(want.values()) for z, own in want.items() if own == b or (b, z) not in beside
    )
