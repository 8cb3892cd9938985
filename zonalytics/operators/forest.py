"""Many random forests trained together, with fold and tree as key columns.

Validation needs one forest per held-out fold (leave-one-out: one per
zone).  Fitting them one by one costs a few seconds of scheduling each
whatever the data size, so all (fold, tree) pairs grow level by level in
the same Spark jobs instead:

* Features are binned once against shared quantile thresholds; a row goes
  left at threshold j when its bin is <= j.
* Each (fold, tree) draws a Poisson(1) bootstrap count per row from a hash
  of (seed, fold, tree, row); in-bag weight is count x the fold's balanced
  class weight.
* Each level: per node, a hash picks floor(sqrt(features)) candidate
  features; a histogram aggregate by (fold, tree, node, feature, bin)
  gives class weights, a running window turns them into left/right sides,
  and the Gini gain picks each node's split.  Every row (in-bag or not) is
  routed to a child, so out-of-bag and held-out rows land in leaves too.
* A leaf predicts its class distribution; a forest averages the trees'
  distributions and predicts the most likely class (lowest code on ties).

Gini importance sums weight x gain per feature, normalised per tree,
averaged over trees and normalised again.

A task grows all levels of a small fold's trees (``small_forests``).  Rows of
larger folds are counted in parts (``large_forests``).  Neither needs a table
row for each (fold, tree, row), and both draw the same numbers.  Validations
that leave out a few rows a fold share the counts of all folds (``left_out_scores``).
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.operators.large_forests import LargeForests
from zonalytics.operators.left_out_forests import LeftOutForests
from zonalytics.operators.small_forests import SmallForests
from zonalytics.session import write_table

#: Rows of a fold up to which one task grows its trees.
MOST_TASK_ROWS = 50_000
#: Tasks among which the trees of few small folds are dealt.
TREE_TASKS = 32
#: Rows up to which a task holds all of them to score its share of the folds, and the most folds of a task.
MOST_SHARED_ROWS, MOST_TASK_FOLDS = 250_000, 2_000
# Inverse CDF of Poisson(1) at 0..6; a draw above the last value counts 7.
POISSON1_CDF = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(7)]


def bin_thresholds(rows: DataFrame, n_features: int, max_bins: int = 32) -> list[list[float]]:
    """Sorted distinct candidate thresholds per feature (quantiles of all rows)."""
    probs = [i / max_bins for i in range(1, max_bins)]
    aggs = [F.percentile_approx(F.col("features")[f], probs, 10000).alias(f"t{f}") for f in range(n_features)]
    row = rows.agg(*aggs).collect()[0]
    return [sorted(set(float(v) for v in (row[f"t{f}"] or []))) for f in range(n_features)]


def _binned(rows: DataFrame, thresholds: list[list[float]]) -> DataFrame:
    bins = []
    for f, ts in enumerate(thresholds):
        v = F.col("features")[f]
        b = F.lit(0)
        for t in ts:
            b = b + F.when(v > F.lit(t), F.lit(1)).otherwise(F.lit(0))
        bins.append(b)
    return rows.select("zone_id", "code", F.array(*bins).alias("bins"))


def _most_likely(scores: DataFrame) -> DataFrame:
    """(fold, zone_id, train, code, pred): the code with the highest score in ``p``, the lowest one on ties."""
    best = F.array_max(F.transform("p", lambda x, i: F.struct(x.alias("x"), (-i).alias("neg"))))
    return scores.select("fold", "zone_id", "train", "code", (-best["neg"]).cast("int").alias("pred"))


class BatchedForest:
    """Balanced random forests for many folds at once.

    ``rows``: (zone_id, features array<double>, code int).
    ``folds``: (fold, zone_id, train boolean) — training rows and the rows
    to score (train false) of each fold.  Without ``score_training``,
    predictions may lack the training rows.
    """

    def __init__(self, rows: DataFrame, folds: DataFrame, n_features: int, classes: int, trees: int = 200, depth: int = 5,
                 seed: int = 42, max_bins: int = 32, score_training: bool = True, most_task_rows: int = MOST_TASK_ROWS):
        self.rows = rows
        self.folds = folds
        self.n_features = n_features
        self.classes = classes
        self.trees = trees
        self.depth = depth
        self.seed = seed
        self.mtry = max(1, int(math.sqrt(n_features)))
        self.thresholds = bin_thresholds(rows, n_features, max_bins)
        self.splits: DataFrame | None = None
        self.instances: DataFrame | None = None
        self.score_training = score_training
        self.most_task_rows = most_task_rows
        self.grown: DataFrame | None = None

    def _forests(self, shares: int) -> SmallForests:
        return SmallForests(
            self.n_features, self.classes, self.trees, self.depth, self.seed, self.mtry, shares, self.score_training, POISSON1_CDF
        )

    def _fit_small(self) -> DataFrame:
        """Votes for every row and gains of every feature, by fold and share of its trees."""
        shares = max(1, min(self.trees, TREE_TASKS // max(1, self.folds.select("fold").distinct().count())))
        share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
        members = self.folds.join(F.broadcast(_binned(self.rows, self.thresholds)), "zone_id")
        tasks = max(TREE_TASKS, int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        dealt = members.select("fold", share, "zone_id", "code", "bins", "train").repartition(tasks, "fold", "share")
        forests = self._forests(shares)
        return write_table(dealt.groupBy("fold", "share").applyInArrow(lambda table: forests.grow(table), SmallForests.SCHEMA), "forest-votes")

    def fit(self) -> "BatchedForest":
        n = self.rows.count()
        if n <= self.most_task_rows:
            self.grown = self._fit_small()
            return self
        n_bins = 1 + max((len(t) for t in self.thresholds), default=0)
        members = self.folds.join(_binned(self.rows, self.thresholds), "zone_id")
        forests = LargeForests(self._forests(1), n_bins, -(-n // self.most_task_rows))
        self.splits, self.instances = forests.fit(members)
        return self

    def predictions(self) -> DataFrame:
        """(fold, zone_id, train, code, pred) for every row of every fold."""
        c = self.classes
        if self.grown is not None:
            votes = F.array(*[F.sum(F.col("votes")[k]) for k in range(c)]).alias("p")
            return _most_likely(self.grown.where("zone_id is not null").groupBy("fold", "zone_id", "train", "code").agg(votes))
        return _most_likely(self.instances.withColumnRenamed("votes", "p"))

    def importances(self) -> DataFrame:
        """(fold, feature, importance) with importances summing to 1 per fold."""
        if self.grown is not None:
            gains = self.grown.where("zone_id is null").select("fold", F.posexplode("gains").alias("feature", "g"))
            norm = gains.where("g > 0")
        else:
            per_tree = self.splits.select("fold", "tree", F.posexplode("gains").alias("feature", "g")).where("g > 0")
            norm = per_tree.withColumn("g", F.col("g") / F.sum("g").over(Window.partitionBy("fold", "tree")))
        trees = F.lit(float(self.trees))
        mean = norm.groupBy("fold", "feature").agg((F.sum("g") / trees).alias("g"))
        final = mean.withColumn("importance", F.col("g") / F.sum("g").over(Window.partitionBy("fold")))
        feats = self.folds.select("fold").distinct().select("fold", F.explode(F.sequence(F.lit(0), F.lit(self.n_features - 1))).alias("feature"))
        return feats.join(final.select("fold", "feature", "importance"), ["fold", "feature"], "left").select(
            "fold", "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
        )


def left_out_scores(rows: DataFrame, without: DataFrame, n_features: int, classes: int, trees: int = 200, depth: int = 5,
                    seed: int = 42, max_bins: int = 32, score_training: bool = True) -> DataFrame:
    """(fold, code, pred, train_accuracy): each fold's own row scored by a forest that was grown without it.

    ``rows`` as for ``BatchedForest``.  ``without``: (zone_id, without array<bigint>), a row for each
    fold with the other zones that its training lacks.  Without ``score_training``, train_accuracy is null.
    Every fold's forest draws alike, as separate fits with one seed do.  More than
    MOST_SHARED_ROWS rows are scored fold by fold, each with draws of its own.
    """
    if rows.count() > MOST_SHARED_ROWS:
        beside = without.select(F.col("zone_id").alias("src"), F.explode("without").alias("dst"))
        folds = spatial_fold_members(rows, beside, without)
        fitted = BatchedForest(rows, folds, n_features, classes, trees, depth, seed, max_bins, score_training).fit()
        own, hit = ~F.col("train"), (F.col("pred") == F.col("code")).cast("double")
        return fitted.predictions().groupBy("fold").agg(
            F.max(F.when(own, F.col("code"))).alias("code"),
            F.max(F.when(own, F.col("pred"))).alias("pred"),
            F.avg(F.when(F.col("train") & F.lit(score_training), hit)).alias("train_accuracy"),
        )
    forests = SmallForests(
        n_features, classes, trees, depth, seed, max(1, int(math.sqrt(n_features))), 1, score_training, POISSON1_CDF
    )
    blocks = max(TREE_TASKS, -(-without.count() // MOST_TASK_FOLDS))
    own = F.pmod(F.xxhash64("zone_id"), F.lit(blocks)) == F.col("block")
    dealt = (
        _binned(rows, bin_thresholds(rows, n_features, max_bins))
        .join(without, "zone_id", "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("block", "zone_id", "code", "bins", F.when(own, F.col("without")).alias("without"))
        .repartitionByRange(blocks, "block")
    )
    scorer = LeftOutForests(forests)
    return dealt.groupBy("block").applyInArrow(lambda table: scorer.score(table), LeftOutForests.SCHEMA)


def loo_folds(zones: DataFrame) -> DataFrame:
    """Leave-one-out folds: fold i trains on every other zone and scores zone i.

    Folds are numbered by dense zone position; each zone row is repeated
    once per fold by a generator, so no join pairs zones up.
    """
    from zonalytics.operators.components import dense_index

    pos = dense_index(zones.select("zone_id"), "zone_id", "pos")
    n = pos.count()
    folds = pos.select("zone_id", "pos", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("fold_pos"))
    owner = pos.select(F.col("pos").alias("fold_pos"), F.col("zone_id").alias("fold"))
    return folds.join(owner, "fold_pos").select("fold", "zone_id", (F.col("pos") != F.col("fold_pos")).alias("train"))


def spatial_fold_members(zones: DataFrame, edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Spatial folds: fold i trains on all zones but i and its neighbours, scores i."""
    from zonalytics.operators.components import dense_index

    kpos = dense_index(kept.select("zone_id"), "zone_id", "fold_pos")
    m = kpos.count()
    owner = kpos.select("fold_pos", F.col("zone_id").alias("fold"))
    members = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(max(m - 1, 0)))).alias("fold_pos")).join(owner, "fold_pos")
    neighbours = edges.select(F.col("src").alias("fold"), F.col("dst").alias("zone_id"))
    out = members.join(neighbours, ["fold", "zone_id"], "left_anti").select(
        "fold", "zone_id", (F.col("fold") != F.col("zone_id")).alias("train")
    )
    return out if m > 0 else out.limit(0)


def all_zone_fold(zones: DataFrame) -> DataFrame:
    """One fold (0) that trains on and scores every zone."""
    return zones.select(F.lit(0).cast("bigint").alias("fold"), "zone_id", F.lit(True).alias("train"))
