"""The batched random forest: separable data, fold isolation, importances."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from zonalytics.operators.forest import BatchedForest, all_zone_fold, loo_folds


def _rows(spark, n=40, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        code = i % 2
        signal = (2.0 if code else -2.0) + rnd.gauss(0, 0.3)
        rows.append((i, [signal, rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)], code))
    return spark.createDataFrame(rows, "zone_id bigint, features array<double>, code int")


def test_separable_data_is_learned(spark):
    rows = _rows(spark)
    forest = BatchedForest(rows, all_zone_fold(rows), 4, 2, trees=20, depth=3, seed=42).fit()
    preds = forest.predictions().collect()
    assert len(preds) == 40
    assert all(r["pred"] == r["code"] for r in preds)
    imp = {r["feature"]: r["importance"] for r in forest.importances().collect()}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == 0
    assert all(v >= 0 for v in imp.values())


def test_leave_one_out_scores_each_held_out_row(spark):
    rows = _rows(spark, n=12)
    folds = loo_folds(rows)
    assert folds.count() == 144
    assert folds.where(~F.col("train")).where(F.col("fold") != F.col("zone_id")).count() == 0
    forest = BatchedForest(rows, folds, 4, 2, trees=10, depth=2, seed=1).fit()
    held = forest.predictions().where(~F.col("train")).collect()
    assert sorted(r["fold"] for r in held) == list(range(12))
    assert sum(r["pred"] == r["code"] for r in held) >= 10


def test_results_do_not_depend_on_partitioning(spark):
    rows = _rows(spark, n=20)
    a = BatchedForest(rows, all_zone_fold(rows), 4, 2, trees=8, depth=3, seed=5).fit().predictions()
    b = BatchedForest(rows.repartition(7), all_zone_fold(rows).repartition(3), 4, 2, trees=8, depth=3, seed=5).fit().predictions()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
