"""Readers for an input location containing either Parquet tables or year folders of CSV files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardledger.forms import ALPHA_KIND, FORMS, HEADER_KIND, NUMERIC_KIND, Form
from wardledger.sources.filesystem import Directory
from wardledger.sources.tables import Filings, read_table
from wardledger.sources.variable_map import MAX_MAP_ENTRIES, STANDARD_MAP, VariableMap
from wardledger.sources.year_folders import good_lines, scan_files, scan_year_folders

# Maps each raw table to the kind of file that stores it in a year folder.
_RAW_TABLE_KINDS = {
    "report_headers": HEADER_KIND,
    "numeric_cells": NUMERIC_KIND,
    "alpha_cells": ALPHA_KIND,
}
_COMPRESSED_PART_GLOB = "*.{gz,bz2,deflate,lz4,snappy,zst}"


def _uses_year_folders(
    spark: SparkSession, path: str, table_name: str, forms: Sequence[Form] = FORMS
) -> bool:
    directory = Directory(spark, path)
    if directory.contains(f"{table_name}.parquet"):
        return False
    if any(directory.contains(form.root) for form in forms):
        return True
    raise FileNotFoundError(
        f"{path} holds neither {table_name}.parquet nor year folders"
    )


def read_raw_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the headers, numeric cells or alpha cells under `path` for all years."""
    if _uses_year_folders(spark, path, table_name):
        return good_lines(scan_files(spark, path, _RAW_TABLE_KINDS[table_name]))
    return read_table(spark, path, table_name)


def read_filings(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> Filings:
    """Read the header and cell tables under `path` for all years. `forms` sets the file layout."""
    if any(_uses_year_folders(spark, path, name, forms) for name in _RAW_TABLE_KINDS):
        return scan_year_folders(spark, path, forms)
    return Filings(*(read_table(spark, path, name) for name in _RAW_TABLE_KINDS))


def read_variable_map(
    spark: SparkSession, path: str, max_entries: int = MAX_MAP_ENTRIES
) -> VariableMap:
    """Read `variable_map.parquet` under `path`, falling back to the standard map if absent."""
    if not Directory(spark, path).contains("variable_map.parquet"):
        return STANDARD_MAP
    return VariableMap.from_frame(read_table(spark, path, "variable_map"), max_entries)


def open_input(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> tuple[Filings, VariableMap]:
    """Return the filings under `path` and the variable map to use for extraction."""
    return read_filings(spark, path, forms), read_variable_map(spark, path)


def get_input_bytes(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> tuple[int, int]:
    """Return the size in bytes of the filings under `path` as (Parquet tables, year folders)."""
    directory = Directory(spark, path)
    return (
        sum(directory.size_of(f"{name}.parquet") for name in _RAW_TABLE_KINDS),
        sum(directory.size_of(form.root) for form in forms),
    )


def has_compressed_parts(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> bool:
    """Return whether any year folder under `path` has a directory of compressed part files."""
    directory = Directory(spark, path)
    return any(
        directory.has_match(f"{form.root}/*/*/{_COMPRESSED_PART_GLOB}")
        for form in forms
    )


def compute_input_fingerprint(
    spark: SparkSession, path: str, forms: Sequence[Form] = FORMS
) -> int | None:
    """Hash the filing files' paths, sizes and modification times without reading their content."""
    directory = Directory(spark, path)
    candidates = (
        *(f"{name}.parquet" for name in _RAW_TABLE_KINDS),
        *(form.root for form in forms),
    )
    input_paths = [
        posixpath.join(path, name) for name in candidates if directory.contains(name)
    ]
    files_df = spark.read.load(input_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
