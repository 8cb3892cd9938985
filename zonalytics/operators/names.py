"""Suggestions for zone names that match no polygon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters that may differ between a name and its suggestion.
MAX_EDITS = 2


def _shortened(name: Column) -> Column:
    """``name`` and every text that is left when up to two characters go."""

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.array_distinct(without_one(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, without_one))))


def nearest_names(names: DataFrame, targets: DataFrame) -> DataFrame:
    """(name, n_nearest, suggestion, distance) of every ``name`` of ``names``.

    A target is a candidate at one or two inserted, deleted or replaced
    characters, if it holds the same digits in the same order.  ``n_nearest``
    counts the candidates at the smallest distance; ``suggestion`` is set if
    there is exactly one.  Two texts so close share a form with at most two
    characters removed from each, so an equi-join on their digits and these
    forms finds every candidate without comparing all pairs.
    """
    digits = F.regexp_replace("name", r"\P{Nd}", "").alias("digits")
    form = F.explode(_shortened(F.col("name"))).alias("form")
    longest = targets.agg(F.max(F.length("name"))).first()[0] or 0
    comparable = names.where(F.length("name") <= longest + MAX_EDITS)  # longer ones are near to none
    left = comparable.select("name", digits, form)
    possible = targets.select("name", digits).join(comparable.select(digits).distinct(), "digits", "left_semi")
    right = possible.select(F.col("name").alias("target"), "digits", form)
    # a name has hundreds of forms, which Spark's size estimate leaves out: it would broadcast them all
    pairs = left.join(right.hint("merge"), ["digits", "form"]).select("name", "target").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "target")).where(F.col("edits").between(1, MAX_EDITS))
    counted = near.groupBy("name", "edits").agg(F.count(F.lit(1)).alias("n"), F.min("target").alias("target"))
    best = counted.groupBy("name").agg(F.min(F.struct("edits", "n", "target")).alias("best"))
    only = F.col("best.n") == 1
    return names.select("name").join(best, "name", "left").select(
        "name",
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("n_nearest"),
        F.when(only, F.col("best.target")).alias("suggestion"),
        F.when(only, F.col("best.edits")).cast("int").alias("distance"),
    )
