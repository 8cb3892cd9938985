"""Trees grown by one task: the same as those grown by joins, and no row for each tree."""

from __future__ import annotations

import random

import pytest

from zonalytics.operators.forest import BatchedForest, all_zone_fold, loo_folds


def test_both_ways_grow_the_same_trees(spark):
    rnd = random.Random(7)
    points = [(3 * i - 40, [rnd.gauss(i % 3, 1.5) for _ in range(5)], i % 3) for i in range(90)]
    rows = spark.createDataFrame(points, "zone_id bigint, features array<double>, code int")
    folds = loo_folds(rows).where("fold < -28")
    small, large = (
        BatchedForest(rows, folds, 5, 3, trees=9, depth=2, seed=4, most_task_rows=most).fit() for most in (90, 89)
    )
    assert small.instances is None and large.grown is None
    assert sorted(map(tuple, small.predictions().collect())) == sorted(map(tuple, large.predictions().collect()))
    got, want = ({(r["fold"], r["feature"]): r["importance"] for r in f.importances().collect()} for f in (small, large))
    assert got == pytest.approx(want)


def test_held_out_rows_alone(spark):
    rows = spark.createDataFrame([(i, [float(i % 2), 0.0], i % 2) for i in range(10)], "zone_id bigint, features array<double>, code int")
    forest = BatchedForest(rows, loo_folds(rows), 2, 2, trees=12, depth=2, score_training=False).fit()
    found = forest.predictions().collect()
    assert sorted(r["zone_id"] for r in found) == list(range(10)) and not any(r["train"] for r in found)


def test_large_folds_keep_one_row_for_each_zone(spark):
    """What is written of a fold in parts does not grow with the trees."""
    points = [(i, [float(i % 7), float(i % 5)], i % 7 // 4) for i in range(60)]
    rows = spark.createDataFrame(points, "zone_id bigint, features array<double>, code int")
    forest = BatchedForest(rows, all_zone_fold(rows), 2, 2, trees=20, depth=3, most_task_rows=25).fit()
    assert forest.instances.count() == 60 and forest.splits.count() == 20
    found = {r["zone_id"]: (r["code"], r["pred"]) for r in forest.predictions().collect()}
    assert len(found) == 60 and all(code == pred for code, pred in found.values())
