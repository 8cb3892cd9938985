"""Incident totals kept current while export rows keep arriving.

``incident_records`` is read as a file stream.  Each micro-batch is cleaned
and aggregated with the batch operators to what it adds to each (year, zone,
category), and upserted into a keyed table.

Late rows (reported long ago) simply add to their own year: there is no
watermark and nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonalytics.operators import clean
from zonalytics.streaming.keyed_table import KeyedTable

TOTALS_SCHEMA = "year int, zone string, category string, total double, n_rows bigint"


def totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """(year, zone, category, total, n_rows), one row for each of the first three."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("year", "zone", "category").agg(F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows"))

    return KeyedTable(spark, output, TOTALS_SCHEMA, merge)


def batch_totals(batch: DataFrame, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """What one micro-batch adds to the totals."""
    added = clean.kept_totals(batch, tracked, excluded).where(F.col("year").isNotNull())
    return added.select(F.col("year").cast("int").alias("year"), "zone", "category", "total", F.col("n_rows").cast("bigint").alias("n_rows"))


def start_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream over the Parquet files of ``source`` that hands every micro-batch to ``write``."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_incremental_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    tracked: Sequence[str],
    excluded: Sequence[str],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what exists, then stops.

    ``source`` is a folder of Parquet files (or a glob); new files are picked
    up in modification order.
    """
    return start_stream(
        spark,
        source,
        checkpoint,
        lambda batch, batch_id: totals_table(spark, output).add(batch_totals(batch, tracked, excluded), batch_id),
        max_files_per_trigger,
        available_now,
    )
