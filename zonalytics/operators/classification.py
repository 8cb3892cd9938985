"""Risk-tier labels, class weights, spatial folds and the classification report.

The forests themselves are in ``zonalytics.operators.forest``.  Fold
bookkeeping here (how many zones and tiers train each spatial fold) is
plain joins and aggregates and never materialises a training set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.components import dense_index


def label_codes(tiers: DataFrame, label: str = "risk_tier") -> tuple[DataFrame, list[str]]:
    """Codes 0.. for the distinct labels in alphabetical order, and the label list."""
    names = sorted(r[label] for r in tiers.select(label).distinct().collect() if r[label] is not None)
    code = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(label)) - 1
    return tiers.withColumn("code", code.cast("int")), names


def class_weights(tiers: DataFrame, label: str = "risk_tier") -> DataFrame:
    """Balanced weight N / (classes * n_c) per label; fails on fewer than two labels."""
    counts = tiers.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.collect()
    if len(rows) < 2:
        raise ValueError(f"need at least two classes to weight, found {len(rows)}")
    total = sum(r["n"] for r in rows)
    return counts.select(label, "n", (F.lit(float(total)) / (F.lit(float(len(rows))) * F.col("n"))).alias("weight"))


def decode(col, names: Sequence[str]):
    return F.element_at(F.array(*[F.lit(n) for n in names]), col.cast("int") + 1)


def spatial_folds(zones: DataFrame, tiers: DataFrame, edges: DataFrame, min_train=5, min_classes=2) -> DataFrame:
    """Per zone: training size and tiers left after removing it and its neighbours.

    Exclusions are the edges plus self pairs; class totals minus excluded
    counts per class give the training tiers without building any fold.
    """
    ids = zones.select("zone_id")
    excluded = ids.select(F.col("zone_id").alias("fold"), F.col("zone_id").alias("member")).unionByName(
        edges.join(ids.withColumnRenamed("zone_id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("zone_id", "dst"), "dst", "left_semi")
        .select(F.col("src").alias("fold"), F.col("dst").alias("member"))
    ).distinct()
    t = tiers.select(F.col("zone_id").alias("member"), "risk_tier")
    ex_counts = excluded.join(t, "member").groupBy("fold", "risk_tier").agg(F.count(F.lit(1)).alias("ex"))
    totals = tiers.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("tot")).collect()
    classes = F.array(*[F.struct(F.lit(r["risk_tier"]).alias("risk_tier"), F.lit(r["tot"]).alias("tot")) for r in totals])
    per_class = (
        ids.select(F.col("zone_id").alias("fold"), F.inline(classes))
        .join(ex_counts, ["fold", "risk_tier"], "left")
        .select("fold", (F.col("tot") - F.coalesce("ex", F.lit(0))).alias("left"))
    )
    summary = per_class.groupBy("fold").agg(
        F.sum("left").alias("n_train"), F.count_if(F.col("left") > 0).alias("n_train_tiers")
    )
    return summary.select(
        F.col("fold").alias("zone_id"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_train_tiers").cast("bigint").alias("n_train_tiers"),
        ((F.col("n_train") >= min_train) & (F.col("n_train_tiers") >= min_classes)).alias("kept"),
    )


def _part(place: Column, n: Column, parts: int) -> Column:
    """Which of ``parts`` even groups of ``n`` places holds ``place``; larger groups come first."""
    size, larger = F.floor(n / parts), n % parts
    edge = larger * (size + 1)
    rest = larger + F.floor((place - edge) / F.greatest(size, F.lit(1)))
    return F.when(place < edge, F.floor(place / (size + 1))).otherwise(rest)


def spatial_blocks(zones: DataFrame, side: int = 5) -> DataFrame:
    """(zone_id, block): ``side`` strips by longitude, each cut into ``side`` blocks by latitude.

    ``zones`` has zone_id, centroid_lon and centroid_lat.  Ties go by
    zone_id; zones without a centroid form block -1.
    """
    located = zones.where("centroid_lon is not null and centroid_lat is not null").select(
        "zone_id", F.round("centroid_lon", 9).alias("lon"), F.round("centroid_lat", 9).alias("lat")
    )
    n = F.lit(located.count())
    strips = dense_index(located, ["lon", "zone_id"], "x").withColumn("strip", _part(F.col("x"), n, side))
    strip, larger = F.col("strip"), n % side
    begin = strip * F.floor(n / side) + F.least(strip, larger)
    size = F.floor(n / side) + (strip < larger).cast("int")
    placed = dense_index(strips, ["strip", "lat", "zone_id"], "y")
    blocks = placed.select("zone_id", (side * strip + _part(F.col("y") - begin, size, side)).cast("int").alias("block"))
    return zones.select("zone_id").join(blocks, "zone_id", "left").select("zone_id", F.coalesce("block", F.lit(-1)).alias("block"))


def block_folds(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """(fold, zone_id, train): each block is scored by the zones that are neither in it nor next to it."""
    names = [r["block"] for r in blocks.select("block").distinct().collect()]  # at most side * side + 1
    every = blocks.select("zone_id", "block", F.explode(F.array(*map(F.lit, names)).cast("array<bigint>")).alias("fold"))
    beside = edges.join(blocks.withColumnRenamed("zone_id", "src"), "src").select(
        F.col("block").cast("bigint").alias("fold"), F.col("dst").alias("zone_id")
    )
    own = F.col("fold") == F.col("block")
    train = every.where(~own).join(beside, ["fold", "zone_id"], "left_anti")
    return every.where(own).select("fold", "zone_id", F.lit(False).alias("train")).union(
        train.select("fold", "zone_id", F.lit(True))
    )


def classification_report(pred: DataFrame, truth: str = "risk_tier", predicted: str = "predicted_tier") -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy and averages."""
    spark: SparkSession = pred.sparkSession
    cells = pred.groupBy(truth, predicted).agg(F.count(F.lit(1)).alias("n")).collect()
    labels = sorted({r[truth] for r in cells} | {r[predicted] for r in cells})
    total = sum(r["n"] for r in cells)
    rows = []
    for lab in labels:
        tp = sum(r["n"] for r in cells if r[truth] == lab and r[predicted] == lab)
        support = sum(r["n"] for r in cells if r[truth] == lab)
        predicted_n = sum(r["n"] for r in cells if r[predicted] == lab)
        precision = tp / predicted_n if predicted_n else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((lab, precision, recall, f1, support))
    correct = sum(r["n"] for r in cells if r[truth] == r[predicted])
    acc = correct / total if total else 0.0
    k = len(rows)
    macro = tuple(sum(r[i] for r in rows) / k if k else 0.0 for i in (1, 2, 3))
    weighted = tuple(sum(r[i] * r[4] for r in rows) / total if total else 0.0 for i in (1, 2, 3))
    out = rows + [("accuracy", acc, acc, acc, total), ("macro avg", *macro, total), ("weighted avg", *weighted, total)]
    return spark.createDataFrame(out, "label string, precision double, recall double, f1 double, support bigint")


def macro_f1(pred: DataFrame, keys: Sequence[str], truth: str = "risk_tier", predicted: str = "predicted_tier") -> DataFrame:
    """``keys`` and f1: the plain mean F1 of the labels that occur among a key's true and predicted ones."""
    hit = (F.col(truth) == F.col(predicted)).cast("int")
    sides = F.array(F.struct(F.col(truth).alias("label"), hit.alias("hit")), F.struct(F.col(predicted).alias("label"), F.lit(0).alias("hit")))
    by_label = pred.select(*keys, F.inline(sides)).groupBy(*keys, "label")
    # each hit stands for one true and one predicted label
    scores = by_label.agg((2 * F.sum("hit") / F.count(F.lit(1))).alias("f1"))
    return scores.groupBy(*keys).agg(F.avg("f1").alias("f1"))
