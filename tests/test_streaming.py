"""Incremental totals: batch boundaries, restarts and late rows never change the result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from zonalytics.operators import clean
from zonalytics.sources.tables import read_table
from zonalytics.streaming.current_records import read_current_records
from zonalytics.streaming.incremental import TOTALS_SCHEMA, start_incremental_totals, totals_table


def test_stream_equals_batch_after_restart(spark, data_root):
    root = os.path.join(data_root, "odd")
    incidents = read_table(spark, root, "incident_records")
    catalog = read_table(spark, root, "offence_catalog")
    exclusions = read_table(spark, root, "zone_exclusions")
    tracked = clean.tracked_categories(catalog)
    excluded = clean.excluded_zones(exclusions)

    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    output = os.path.join(work, "totals")
    checkpoint = os.path.join(work, "checkpoint")
    # Four export drops in loaded_at order; the last holds the latest loads.
    cuts = incidents.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.25, 0.5, 0.75], 1000).alias("q")).collect()[0]["q"]
    bounds = [None, *cuts, None]
    for i in range(4):
        part = incidents
        if bounds[i] is not None:
            part = part.where(F.unix_micros("loaded_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("loaded_at") <= bounds[i + 1])
        part.coalesce(1).write.parquet(os.path.join(work, f"drop{i}"))

    def publish(i):
        src = os.path.join(work, f"drop{i}")
        os.makedirs(source, exist_ok=True)
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(source, f"drop{i}-{name}"))

    publish(0)
    publish(1)
    start_incremental_totals(spark, source, output, checkpoint, tracked, excluded, max_files_per_trigger=1).awaitTermination()
    # Stopped; two more drops arrive; the same checkpoint resumes.
    publish(2)
    publish(3)
    start_incremental_totals(spark, source, output, checkpoint, tracked, excluded, max_files_per_trigger=1).awaitTermination()

    table = totals_table(spark, output)
    got = table.read().select("year", "zone", "category", "total", "n_rows")
    want = (
        clean.kept_totals(incidents, tracked, excluded)
        .where(F.col("year").isNotNull())
        .select(F.col("year").cast("int").alias("year"), "zone", "category", "total", F.col("n_rows").cast("bigint").alias("n_rows"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    table.compact()
    (version,) = [name for name in os.listdir(output) if name.startswith("version")]
    stored = spark.read.parquet(os.path.join(output, version))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, want.collect()))  # one row for each key


def test_versions_and_repeated_batches(spark, tmp_path):
    root = str(tmp_path / "totals")
    table = totals_table(spark, root)
    assert table.read().count() == 0
    table.compact()
    table.most_batches = 3

    def add(batch_id, n):
        table.add(spark.createDataFrame([(2020, "A", "X", float(n), n)], TOTALS_SCHEMA), batch_id)

    for batch_id, n in ((0, 1), (1, 10), (1, 10), (2, 100), (2, 100), (3, 1000)):  # a batch may come again, even once merged
        add(batch_id, n)
    broken = tmp_path / "totals" / "version-000000000009-ab"
    broken.mkdir()  # a version whose writer was lost
    assert [tuple(r) for r in table.read().collect()] == [(2020, "A", "X", 1111.0, 1111)]
    assert len([name for name in os.listdir(root) if name.startswith("version")]) == 2


def test_current_records_before_the_first_batch(spark, tmp_path):
    assert read_current_records(spark, str(tmp_path / "none")).count() == 0
