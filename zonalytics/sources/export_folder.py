"""Import of a growing folder of export files, each file once.

Every run takes the files that no earlier run has imported, and writes
three tables to a folder of its own under ``target``: ``rows`` (parsed),
``quarantine`` (malformed lines with file, line and reason) and ``files``
(what each file delivered).  ``files`` comes last, and a run without it
doesn't count, so one that failed is repeated by the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.operators import clean
from zonalytics.session import complete_tables, write_table
from zonalytics.sources.csv_lines import parse_lines

SCHEMAS = {
    "rows": "file_id string, line_no bigint, year int, zone string, category string, quantity string",
    "quarantine": "file_id string, line_no bigint, reason string",
    "files": (
        "file_id string, n_lines bigint, n_rows bigint, n_quarantined bigint, n_kept bigint, total double, first_year int, last_year int"
    ),
}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_id, line_no, line) of text files; ``file_id`` is the file's address.

    Large files are read in blocks by several tasks.  Lines are counted
    within a block, and the blocks before it say where that count starts.
    """
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file_id", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    shifts = blocks.select("file_id", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return raw.join(shifts, ["file_id", "block"]).select("file_id", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_imported(spark: SparkSession, target: str, table: str) -> DataFrame:
    """``rows``, ``quarantine`` or ``files`` of all complete runs."""
    runs = [path.rpartition("/")[0] for path in complete_tables(spark, f"{target}/*/files")]
    if not runs:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*(f"{run}/{table}" for run in runs))


def import_new_files(spark: SparkSession, folder: str, target: str, tracked: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """Import the files under ``folder`` that are new; return one row for every file imported so far.

    Columns: file_id, n_lines (data lines that aren't blank), n_rows,
    n_quarantined, n_kept (rows of a tracked category and a real zone), total
    (their quantity), first_year and last_year.  Each file's own header decides
    its columns; without all four used ones its lines are quarantined.
    """
    known = {r["file_id"] for r in read_imported(spark, target, "files").select("file_id").collect()}
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("_metadata.file_path")
    new = sorted({r["file_path"] for r in listed.collect()} - known)
    if new:
        run = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
        parsed, bad = parse_lines(read_lines(spark, list(map(unquote, new))), need_all=True)
        rows = write_table(parsed, "rows", f"{run}/rows")
        bad = write_table(bad, "quarantine", f"{run}/quarantine")
        kept = clean.clean_incidents(rows.withColumnRenamed("file_id", "record_id"), tracked, excluded)
        per_file = [
            rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows")),
            bad.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_quarantined")),
            kept.groupBy(F.col("record_id").alias("file_id")).agg(
                F.count(F.lit(1)).alias("n_kept"), F.sum("quantity").alias("total"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year"),
            ),
        ]
        files = spark.createDataFrame([(path,) for path in new], "file_id string")
        for figures in per_file:
            files = files.join(figures, "file_id", "left")
        files = files.fillna(0, ["n_rows", "n_quarantined", "n_kept", "total"])
        columns = ["file_id", "n_lines", "n_rows", "n_quarantined", "n_kept", "total", "first_year", "last_year"]
        write_table(files.withColumn("n_lines", F.col("n_rows") + F.col("n_quarantined")).select(*columns), "files", f"{run}/files")
    return read_imported(spark, target, "files")
