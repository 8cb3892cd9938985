"""Cleaning and filtering of incident rows.

The fact table is only ever touched by JVM-side expressions.  The one
Python step, the Unicode fold of zone names, runs either on rows that were
aggregated by raw spelling first (``kept_totals``), or on the distinct
spellings, which are joined back (``fold_column``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalytics.functions.text import (
    fold_udf,
    normalize_category,
    parse_quantity,
    quantity_parsed,
)

# Distinct keys up to this many are broadcast when joined back; above it the
# join shuffles both sides (and AQE splits a hot key).
BROADCAST_KEYS = 2_000_000


def tracked_categories(catalog: DataFrame) -> list[str]:
    """Tracked offence categories in display order (a bounded reference list)."""
    rows = (
        catalog.where(F.col("tracked"))
        .select("category", "display_order")
        .orderBy("display_order", "category")
        .collect()
    )
    return [r["category"] for r in rows]


def excluded_zones(exclusions: DataFrame, kinds: Sequence[str] | None = None) -> list[str]:
    """Folded zone names to drop; ``kinds`` restricts to some exclusion kinds."""
    df = exclusions
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    return sorted(r["zone"] for r in df.select(fold_udf("zone").alias("zone")).collect() if r["zone"] is not None)


def fold_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add the folded form of ``col`` as ``out`` via a dictionary of distinct keys.

    The dictionary is broadcast when its size, counted first, is below
    ``BROADCAST_KEYS``; otherwise the join shuffles.  Nulls stay null.
    """
    out = out or col
    keys = df.select(F.col(col).alias("_fold_raw")).where(F.col("_fold_raw").isNotNull()).distinct()
    mapping = keys.select("_fold_raw", fold_udf("_fold_raw").alias("_fold_value")).persist()
    if mapping.count() <= BROADCAST_KEYS:
        mapping = F.broadcast(mapping)
    joined = df.join(mapping, df[col].eqNullSafe(mapping["_fold_raw"]), "left").drop("_fold_raw")
    if out == col:
        joined = joined.drop(col)
    return joined.withColumnRenamed("_fold_value", out)


def keep_condition(zone: str, category: str, tracked: Sequence[str], excluded: Sequence[str]):
    """A row is kept for a tracked category and a real, non-excluded zone."""
    z = F.col(zone)
    return (
        F.col(category).isin(list(tracked))
        & z.isNotNull()
        & (z != F.lit(""))
        & ~z.isin(list(excluded))
    )


def clean_incidents(incidents: DataFrame, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """One row per kept incident row: record_id, year, zone, category, quantity.

    Zones are folded, categories upper-cased and stripped, quantities parsed
    (missing or unparsable count as 1).  Repeated rows are kept.
    """
    rows = incidents.select(
        "record_id",
        "year",
        F.col("zone").alias("raw_zone"),
        normalize_category("category").alias("category"),
        parse_quantity("quantity").alias("quantity"),
    ).where(F.col("category").isin(list(tracked)))
    folded = fold_column(rows, "raw_zone", "zone")
    return folded.where(keep_condition("zone", "category", tracked, excluded)).select(
        "record_id",
        F.col("year").cast("int").alias("year"),
        "zone",
        "category",
        F.col("quantity").cast("double").alias("quantity"),
    )


def kept_totals(incidents: DataFrame, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """Sum and row count of kept rows by year (null included), zone, category.

    Plan: a partial/final hash aggregate by raw spelling on the fact table,
    then the fold on those few rows, then a small re-aggregation.  A hot
    zone costs nothing extra: it is combined map-side before the shuffle.
    """
    by_spelling = (
        incidents.select(
            "year",
            F.col("zone").alias("raw_zone"),
            normalize_category("category").alias("category"),
            parse_quantity("quantity").alias("quantity"),
        )
        .where(F.col("category").isin(list(tracked)))
        .groupBy("year", "raw_zone", "category")
        .agg(F.sum("quantity").alias("total"), F.count(F.lit(1)).alias("n_rows"))
    )
    folded = by_spelling.withColumn("zone", fold_udf("raw_zone"))
    return (
        folded.where(keep_condition("zone", "category", tracked, excluded))
        .groupBy("year", "zone", "category")
        .agg(F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows"))
    )


def latest_year(totals: DataFrame) -> int | None:
    """Greatest non-null year among kept rows (taken after filtering)."""
    row = totals.where(F.col("year").isNotNull()).agg(F.max("year").alias("y")).collect()[0]
    return row["y"]


def zone_key_folding(incidents: DataFrame) -> DataFrame:
    """Each distinct raw zone spelling (null included) with its fold and row count."""
    counts = incidents.groupBy(F.col("zone").alias("raw_zone")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_zone", fold_udf("raw_zone").alias("zone"), "n_rows")


def category_normalization(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct raw offence text with its normalised form and tracked flag."""
    counts = incidents.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("n_rows"))
    tracked = catalog.where(F.col("tracked")).select(F.col("category").alias("_tracked_category"))
    normalized = counts.withColumn("category", normalize_category("raw_category"))
    joined = normalized.join(F.broadcast(tracked), F.col("category") == F.col("_tracked_category"), "left")
    return joined.select(
        "raw_category",
        "category",
        F.col("_tracked_category").isNotNull().alias("tracked"),
        "n_rows",
    )


def quantity_coercion(incidents: DataFrame) -> DataFrame:
    """Each distinct raw quantity text, the count it stands for, and whether it parsed."""
    counts = incidents.groupBy(F.col("quantity").alias("raw_quantity")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "raw_quantity",
        parse_quantity("raw_quantity").alias("quantity"),
        quantity_parsed("raw_quantity").alias("parsed"),
        "n_rows",
    )


def distinct_years(incidents: DataFrame) -> DataFrame:
    """Sorted distinct non-null years of the raw rows."""
    return incidents.select("year").where(F.col("year").isNotNull()).distinct().orderBy("year")


def value_counts(df: DataFrame, col: str, out: str, top: int | None = None) -> DataFrame:
    """Row frequency of each non-null value, descending, ties by value; optional top n."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("n_rows"))
    ordered = counts.orderBy(F.desc("n_rows"), F.asc(out))
    if top is not None:
        ordered = ordered.limit(top)
    # With ``top`` set, the ranking window sees only the limited rows.
    return ordered.select(
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(out))).cast("int").alias("rank"),
        out,
        "n_rows",
    )


def profile_table(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row and column counts with column names, before and after cleaning."""
    spark = raw.sparkSession
    raw_count = raw.count()
    clean_count = cleaned.count()
    return spark.createDataFrame(
        [
            ("raw", raw_count, len(raw.columns), list(raw.columns)),
            ("cleaned", clean_count, len(cleaned.columns), list(cleaned.columns)),
        ],
        "stage string, n_rows bigint, n_columns int, columns array<string>",
    )
