"""A table with one row for each key, kept current by the batches of a stream.

Each batch adds a small table of what it changes.  Now and then these are
merged into the next version of the whole table.  Readers take the newest
complete version and merge the later batches into it, so they never see half a
version, and a batch costs what its own rows cost.

A stream's checkpoint fixes each batch's rows, so one that runs again after
a restart adds the same table as another attempt.  Of each batch one complete
attempt counts, and none if a version already holds that batch: nothing is
lost or counted twice, and no file is changed or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonalytics.session import complete_tables

_NAME = re.compile(r"(batch|version)-(\d+)-[0-9a-f]+$")


class KeyedTable:
    """The table under ``root``; ``merge`` turns rows of several batches or versions into one for each key."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], most_batches: int = 16):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        self.most_batches = most_batches

    def _parts(self) -> tuple[str | None, dict[int, str]]:
        """Address of the newest version, and of one attempt of each later batch."""
        found: dict[str, dict[int, str]] = {"batch": {}, "version": {}}
        for path in complete_tables(self.spark, f"{self.root}/*"):
            kind, number = _NAME.search(path).groups()
            found[kind][int(number)] = path
        newest = max(found["version"], default=-1)
        return found["version"].get(newest), {n: path for n, path in found["batch"].items() if n > newest}

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.root}/{kind}-{number:012d}-{uuid.uuid4().hex}")

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add what one batch changes, and make a new version if many batches wait."""
        self._write(changes, "batch", batch_id)
        if len(self._parts()[1]) >= self.most_batches:
            self.compact()

    def compact(self) -> None:
        """Merge all batches into a new version."""
        _, batches = self._parts()
        if batches:
            self._write(self.read(), "version", max(batches))

    def holds(self, batch_id: int) -> bool:
        """Whether a complete attempt of the batch is in the table."""
        version, batches = self._parts()
        return batch_id in batches or (version is not None and int(_NAME.search(version)[2]) >= batch_id)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """One row for each key, or for those in ``keys`` alone; all complete batches included."""
        version, batches = self._parts()
        paths = [*([version] if version else []), *batches.values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return self.merge(rows) if batches else rows
