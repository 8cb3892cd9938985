"""The input tables of an analysis, read from one folder of Parquet files.

Each table lives at ``<root>/<name>.parquet``.  Reads are lazy, so column
pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INCIDENTS = "incident_records"
CSV_LINES = "incident_csv_lines"
SHAPES = "zone_shapes"
POPULATION = "zone_population"
CATALOG = "offence_catalog"
EXCLUSIONS = "zone_exclusions"
NAMES = (INCIDENTS, CSV_LINES, SHAPES, POPULATION, CATALOG, EXCLUSIONS)
#: Yearly population figures, which a folder may lack; only rate trends need them.
FIGURES = "population_figures"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one input table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TableSet:
    """Lazy handles on the input tables of one analysis.

    A table's files are listed when it is first asked for, and all later
    uses see those files alone.
    """

    spark: SparkSession
    root: str
    _tables: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def list_files(self) -> None:
        """List the files of all tables now."""
        for name in NAMES:
            self.table(name)
        with suppress(AnalysisException):
            self.table(FIGURES)

    def version(self) -> int:
        """A number that changes with the names, sizes or times of the tables' files; no file is read."""
        paths = [f"{self.root.rstrip('/')}/{name}.parquet" for name in NAMES]
        paths[-1] = f"{self.root.rstrip('/')}/{{{EXCLUSIONS},{FIGURES}}}.parquet"  # fits with or without the figures
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        mark = F.xxhash64("path", "length", "modificationTime")
        return files.agg(F.coalesce(F.bit_xor(mark), F.lit(0))).first()[0]

    @property
    def incidents(self) -> DataFrame:
        return self.table(INCIDENTS)

    @property
    def csv_lines(self) -> DataFrame:
        return self.table(CSV_LINES)

    @property
    def shapes(self) -> DataFrame:
        return self.table(SHAPES)

    @property
    def population(self) -> DataFrame:
        return self.table(POPULATION)

    @property
    def figures(self) -> DataFrame:
        return self.table(FIGURES)

    @property
    def catalog(self) -> DataFrame:
        return self.table(CATALOG)

    @property
    def exclusions(self) -> DataFrame:
        return self.table(EXCLUSIONS)
