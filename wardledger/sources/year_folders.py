"""Raw input in its published layout: a folder of three headerless CSV files per form and year."""

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.forms import FILE_KINDS, FOLDER_PREFIX, FORMS, HEADER_KIND, Form
from wardledger.schemas import CELL_FILE_SCHEMA, HEADER_FILE_SCHEMA
from wardledger.sources.filesystem import Directory
from wardledger.sources.tables import CORRUPT_RECORD_COLUMN, Filings

_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # With column pruning enabled, the parser would not detect records with extra fields.
    "columnPruning": False,
}
# Set the line separator explicitly, as auto-detection also rewrites line endings within values.
# Trailing carriage returns are stripped after parsing instead.
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def folder_year(path: Column | str, folder_prefix: str = FOLDER_PREFIX) -> Column:
    """Extract the folder year from a column of file paths."""
    return F.substring(F.substring_index(path, folder_prefix, -1), 1, 4).try_cast("int")


def _extract_folder_year(directory: Directory, path_prefix: str) -> Column:
    """Extract the year that follows the relative `path_prefix` in each row's source file URI.

    This is evaluated several times per row, and decoding a URI costs more than parsing the row.
    The year is therefore read at a fixed offset, unless the file system formats the URI differently.
    """
    uri = F.col("_metadata.file_path")
    uri_prefix = directory.uri_of(path_prefix)
    year_at_offset = F.substring(
        uri.cast("binary"), len(uri_prefix.encode()) + 1, 4
    ).cast("string")
    decoded_year = folder_year(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), f"/{path_prefix}"
    )
    return F.coalesce(
        F.when(uri.startswith(uri_prefix), year_at_offset.try_cast("int")), decoded_year
    )


def scan_files(
    spark: SparkSession, root: str, kind: str, forms: Sequence[Form] = FORMS
) -> DataFrame:
    """Read one kind of file from all year folders, adding `form_version` and `folder_year`.

    Filtering on those columns prunes the files of other folders. Codes remain strings, and there
    is no schema inference. A file may also be a directory of part files. A record that does not
    match the schema is captured in `CORRUPT_RECORD_COLUMN`, which is null for valid records.

    Files that may contain quoted line breaks are not splittable, so each is read by one task. Unless
    the form overrides it, this applies only to text cells; header and numeric cell files are split.
    """
    file_schema = HEADER_FILE_SCHEMA if kind == HEADER_KIND else CELL_FILE_SCHEMA
    read_schema = StructType(list(file_schema)).add(CORRUPT_RECORD_COLUMN, "string")
    directory = Directory(spark, root)

    def scan_form(form: Form) -> DataFrame:
        path_prefix = f"{form.root}/{form.folder_prefix}"
        years = [int(name[-4:]) for name in directory.names(path_prefix + "[0-9]" * 4)]
        files = filter(
            directory.contains, (form.file_path(year, kind) for year in years)
        )
        is_multiline = kind in form.multiline_kinds
        reader = spark.read.options(
            **_CSV_OPTIONS, **(_MULTILINE_OPTIONS if is_multiline else {})
        )
        form_df = reader.csv(
            [posixpath.join(root, file) for file in files], read_schema
        )
        year = _extract_folder_year(directory, path_prefix)
        columns = {"form_version": F.lit(form.version), "folder_year": year}
        if is_multiline:
            last_column = file_schema.names[-1]
            trimmed = F.when(
                F.col(last_column).endswith("\r"),
                F.regexp_replace(last_column, r"\r\z", ""),
            )
            columns[last_column] = F.nullif(
                trimmed.otherwise(F.col(last_column)), F.lit("")
            )
        return form_df.withColumns(columns)

    df = reduce(DataFrame.unionByName, map(scan_form, forms))
    null_key_record = F.when(
        F.isnull("rpt_rec_num"), F.to_csv(F.struct(*file_schema.names))
    )
    return df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.rtrim(F.coalesce(CORRUPT_RECORD_COLUMN, null_key_record), F.lit("\r\n")),
    )


def good_lines(scanned_df: DataFrame) -> DataFrame:
    """Drop corrupt records and the corrupt record column from the output of `scan_files`."""
    return scanned_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )


def scan_year_folders(
    spark: SparkSession, root: str, forms: Sequence[Form] = FORMS
) -> Filings:
    """Read all three file kinds under `root`. Corrupt records stay in `as_read` for quarantine."""
    scanned_dfs = [scan_files(spark, root, kind, forms) for kind in FILE_KINDS]
    return Filings(*map(good_lines, scanned_dfs), as_read=Filings(*scanned_dfs))
