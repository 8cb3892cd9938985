"""Validations that leave out a few zones a fold: the same forests as when each fold grows its own."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonalytics.operators.forest import POISSON1_CDF, BatchedForest, all_zone_fold, left_out_scores
from zonalytics.operators.left_out_forests import LeftOutForests
from zonalytics.operators.small_forests import SmallForests


def one_by_one(forests, zones, codes, bins, without):
    """Each fold's forest, grown alone from its own rows."""
    for fold, gone in without.items():
        lacking = np.isin(zones, [fold, *gone])
        shown = ~lacking | (zones == fold)
        n = int(shown.sum())
        table = pa.table({
            "fold": pa.array([0] * n), "share": pa.array([0] * n), "zone_id": zones[shown], "code": codes[shown],
            "bins": pa.array(list(bins[shown]), pa.list_(pa.int32())), "train": ~lacking[shown],
        })
        grown = [r for r in forests.grow(table).to_pylist() if r["zone_id"] is not None]
        pred = {r["zone_id"]: int(np.argmax(r["votes"])) for r in grown}
        hits = [pred[r["zone_id"]] == r["code"] for r in grown if r["train"]]
        yield fold, pred[fold], sum(hits) / len(hits) if hits else None


@pytest.mark.parametrize("n, classes, features, seed", [(60, 3, 7, 1), (150, 3, 5, 2), (40, 2, 2, 3), (9, 3, 4, 4), (2, 2, 3, 5), (1, 1, 2, 6)])
@pytest.mark.parametrize("alone", [True, False])
def test_shared_counts_grow_the_forest_of_every_fold(n, classes, features, seed, alone):
    rnd = np.random.default_rng(seed)
    zones = np.sort(rnd.choice(1000, n, replace=False)).astype(np.int64)
    codes = rnd.integers(0, classes, n).astype(np.int32)
    bins = np.clip(rnd.integers(0, 6, (n, features)) + codes[:, None], 0, 7).astype(np.int32)
    without = {int(z): [] if alone else rnd.choice(zones, min(4, n - 1), replace=False).tolist() for z in zones[:: 1 if alone else 2]}
    forests = SmallForests(features, classes, 25, 4, 42, max(1, int(features**0.5)), 1, alone, POISSON1_CDF)
    table = pa.table({
        "zone_id": zones, "code": codes, "bins": pa.array(list(bins), pa.list_(pa.int32())),
        "without": pa.array([without.get(int(z)) for z in zones], pa.list_(pa.int64())),
    })
    found = {r["fold"]: (r["pred"], r["train_accuracy"]) for r in LeftOutForests(forests).score(table).to_pylist()}
    want = {fold: (pred, accuracy if alone else None) for fold, pred, accuracy in one_by_one(forests, zones, codes, bins, without)}
    assert found == want


def test_scores_do_not_need_a_row_for_each_pair_of_zones(spark):
    """3,000 folds over 3,000 zones, which would be nine million rows one by one."""
    rnd = random.Random(5)
    points = [(i, [i % 3 + rnd.gauss(0, 0.4), rnd.random(), rnd.random()], i % 3) for i in range(3000)]
    rows = spark.createDataFrame(points, "zone_id bigint, features array<double>, code int")
    alone = rows.select("zone_id", F.array().cast("array<bigint>").alias("without"))
    found = left_out_scores(rows, alone, 3, 3, trees=20, depth=3).collect()
    assert sorted(r["fold"] for r in found) == list(range(3000))
    whole = BatchedForest(rows, all_zone_fold(rows), 3, 3, trees=20, depth=3).fit().predictions()
    accuracy = whole.where("pred = code").count() / 3000
    assert all(r["train_accuracy"] == pytest.approx(accuracy, abs=0.01) for r in found)
    assert sum(r["pred"] == r["code"] for r in found) / 3000 == pytest.approx(accuracy, abs=0.02)
