"""Helpers shared by the corpus operators: row keys, saved tables, words."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.components import dense_index
from zonalytics.session import write_table

#: Settings of every saved step.
STEP_SETTINGS = {
    # a query's shuffle files go when it ends, so that the steps of a job don't add up on disk
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # long texts make large batches, which executors hold outside their heap
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written table, so a lost executor costs at
    most the step that was running.
    """
    conf = df.sparkSession.conf
    before = {setting: conf.get(setting) for setting in STEP_SETTINGS}
    for setting, value in STEP_SETTINGS.items():
        conf.set(setting, value)
    try:
        return write_table(df, name)
    finally:
        for setting, value in before.items():
            conf.set(setting, value)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """Add ``key``, a bigint that is unique and follows the order of ``id_col``.

    Unique whole-number ids are taken as they are.  If some are null or
    repeated, rows are numbered by id (null first), then text, so that
    each row counts as a document of its own.
    """
    if dict(df.dtypes)[id_col] in ("bigint", "int", "smallint", "tinyint"):
        ids = df.select(F.col(id_col).alias("i")).groupBy("i").agg(F.count(F.lit(1)).alias("n"))
        if ids.where("n > 1 or i is null").isEmpty():
            return df.withColumn(key, F.col(id_col).cast("bigint"))
    return dense_index(df, [id_col, text_col], key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


class Known:
    """What was worked out for words, in ``values``; it starts anew once it takes about ``most_bytes``."""

    def __init__(self, most_bytes: int = 128 << 20):
        self.values: dict[str, Any] = {}
        self.most_bytes, self.size = most_bytes, 0

    def missing(self, texts: Iterable[list[str]]) -> list[str]:
        """The distinct words of ``texts`` without a value yet; the caller sets them all."""
        if self.size > self.most_bytes:
            self.values.clear()
            self.size = 0
        new = list(set().union(*texts).difference(self.values))
        self.size += sum(map(len, new)) * 4 + len(new) * 250  # characters, and objects around them
        return new


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """The object that ``make`` returned when a Python worker first asked for ``name``.

    Functions reach the workers by value, with fresh globals for each task;
    what should outlive a task, such as a loaded vocabulary, is kept here.
    """
    kept = sys.modules.setdefault("zonalytics_kept", ModuleType("zonalytics_kept")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches in small parts, so that a worker holds few texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is empty.

    ``bytes.split`` and ``bytes.lower`` then treat ASCII only: words are
    what lies between spaces and the characters 9 to 13.
    """
    return [t or b"" for t in column.cast("binary").to_pylist()]
