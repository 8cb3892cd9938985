"""Session helpers: shared scratch locations and lineage cuts.

Stages cut their lineage with ``DataFrame.checkpoint()``.  Iterative jobs
(connected components, Ward rounds) write a table each round, under the shared
folder named by ``spark.checkpoint.dir``.  That folder is read
from the session; only a local-mode session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for checkpoints and written tables"
        )
    own = tempfile.mkdtemp(prefix="zonalytics-ckpt-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir() or own


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one written table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/zonalytics-tables/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (never a local one) so lost executors cost little."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder (or ``path``) and read it back.

    Loops use this rather than ``cut_lineage``: a checkpoint keeps the size that
    Spark estimated for its plan, and joins multiply the estimates every round.
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_tables(**tables: DataFrame) -> DataFrame:
    """Write named tables side by side in one fresh folder; return the first, read back.

    ``inputFiles()`` of the result tells the folder, where a job's reports lie beside its result.
    """
    first, *_ = tables
    folder = fresh_path(tables[first].sparkSession, first)
    written = {name: write_table(df, name, f"{folder}/{name}") for name, df in tables.items()}
    return written[first]


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Addresses of the tables whose folder fits ``pattern`` and that were written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])
