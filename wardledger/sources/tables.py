"""Raw input stored as Parquet tables: `<folder>/<table>.parquet`, each a file or a directory."""

import posixpath
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.forms import Folder
from wardledger.functions.sql import text_literal
from wardledger.schemas import INPUT_SCHEMAS
from wardledger.sources.filesystem import Directory

NUMERIC = "numeric"
ALPHA = "alpha"
CELL_SOURCES = (NUMERIC, ALPHA)
CORRUPT_RECORD_COLUMN = "bad_line"


@dataclass(frozen=True)
class Filings:
    """Raw reports: one header row per report, plus sparse numeric and text cells.

    For CSV input, `as_read` holds the same tables before corrupt records were filtered out.
    """

    headers: DataFrame
    numeric_cells: DataFrame
    alpha_cells: DataFrame
    as_read: "Filings | None" = None

    def with_bad_lines(self) -> "Filings":
        """Return the tables with `CORRUPT_RECORD_COLUMN`, including any corrupt records."""
        null_string = F.lit(None).cast("string")
        tables = (self.headers, self.numeric_cells, self.alpha_cells)
        return self.as_read or Filings(
            *(df.withColumn(CORRUPT_RECORD_COLUMN, null_string) for df in tables)
        )

    def cells(self, source: str) -> DataFrame:
        """Return the cell table for a variable map's cell source, 'numeric' or 'alpha'."""
        return {NUMERIC: self.numeric_cells, ALPHA: self.alpha_cells}[source]

    def within(self, folders: Collection[Folder]) -> "Filings":
        """Filter the filings to the given year folders."""
        predicate = folder_predicate(folders)
        return self.transform(lambda df: df.filter(predicate))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Filings":
        """Return new filings with `func` applied to each table."""
        tables = map(func, (self.headers, self.numeric_cells, self.alpha_cells))
        return Filings(*tables, self.as_read and self.as_read.transform(func))


def folder_predicate(folders: Iterable[Folder]) -> Column:
    """Build a predicate for rows in the given folders that can be pushed down to Parquet scans."""
    year_ranges = []
    for version, year in sorted(set(map(tuple, folders))):
        if (
            year_ranges
            and year_ranges[-1][0] == version
            and year_ranges[-1][2] == year - 1
        ):
            year_ranges[-1][2] = year
        else:
            year_ranges.append([version, year, year])
    conditions = [
        f"(form_version = {text_literal(version)} AND folder_year BETWEEN {first:d} AND {last:d})"
        for version, first, last in year_ranges
    ]
    return F.expr(" OR ".join(conditions) or "false")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        posixpath.join(folder, f"{table_name}.parquet")
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    relative_path = f"{table_name}.parquet"
    if Directory(spark, folder).contains_file(relative_path):
        # The file source requires a plain path to be a directory, so use a glob for a single file.
        relative_path = f"{{{relative_path}}}"
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.schema(INPUT_SCHEMAS[table_name]).parquet(
        posixpath.join(folder, relative_path)
    )
