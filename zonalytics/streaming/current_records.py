"""The current version of every incident record while deliveries keep arriving.

Each micro-batch is reduced to one row per record, its newest version and
the number of deliveries, and upserted into a keyed table.  Versions are
compared by their values, so the order of arrival and batch boundaries never
matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonalytics.streaming.incremental import start_stream
from zonalytics.streaming.keyed_table import KeyedTable

#: What decides between versions, the most important first.
ORDER = {
    "loaded_at": "timestamp", "source_file": "string", "year": "int", "zone": "string", "category": "string", "quantity": "string",
    "reported_at": "timestamp", "narrative": "string",
}
RECORDS_SCHEMA = f"record_id bigint, version struct<{', '.join(f'{c}: {t}' for c, t in ORDER.items())}>, n_deliveries bigint"


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per record: its greatest ``version`` (null lowest) and all its deliveries."""
    return rows.groupBy("record_id").agg(F.max("version").alias("version"), F.sum("n_deliveries").alias("n_deliveries"))


def with_versions(rows: DataFrame) -> DataFrame:
    """Delivered rows as (record_id, version, n_deliveries)."""
    version = F.struct(*(F.col(c).cast(t).alias(c) for c, t in ORDER.items())).alias("version")
    return rows.select("record_id", version, F.lit(1).cast("bigint").alias("n_deliveries"))


def records_table(spark: SparkSession, output: str) -> KeyedTable:
    """(record_id, version, n_deliveries), one row for each record."""
    return KeyedTable(spark, output, RECORDS_SCHEMA, newest_versions)


def start_current_records(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process what ``source`` holds beyond the last run, then stop."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        records_table(spark, output).add(newest_versions(with_versions(batch)), batch_id)

    return start_stream(spark, source, checkpoint, upsert, max_files_per_trigger)


def read_current_records(spark: SparkSession, output: str) -> DataFrame:
    """Current version and number of deliveries of every record."""
    return records_table(spark, output).read().select("record_id", "version.*", "n_deliveries")
