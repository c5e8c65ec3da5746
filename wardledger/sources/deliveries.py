"""Parsing of incremental deliveries: raw CSV lines with their file path and delivery date.

Spark's CSV reader is permissive: it pads short lines and tolerates malformed quotes. Because a
delivery overwrites saved reports, each line here must match its file's schema exactly or be
quarantined. The parsing functions are stateless and also work on streaming DataFrames.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.forms import ALPHA_KIND, FILE_KINDS, FORMS, HEADER_KIND, NUMERIC_KIND
from wardledger.functions.parsing import to_measure
from wardledger.functions.sql import named_columns, text_literal
from wardledger.schemas import (
    CELL_ADDRESS,
    CELL_FILE_SCHEMA,
    FOLDER_KEY,
    HEADER_FILE_SCHEMA,
)
from wardledger.sources.tables import Filings
from wardledger.sources.year_folders import folder_year

REJECTED = "rejected"

# Possessive quantifiers keep matching linear and avoid stack overflows on long free-text fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_NON_EMPTY_FIELD_PATTERN = rf'(?!,|"",){_FIELD_PATTERN}'
_REPORT_NUMBER_PATTERN = r'(?:[0-9]{1,18}|"[0-9]{1,18}")'


def _build_line_pattern(*fields: str) -> str:
    return r"\A" + ",".join(fields) + r"\z"


_WELL_QUOTED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_VALID_HEADER_PATTERN = _build_line_pattern(
    _REPORT_NUMBER_PATTERN, *[_FIELD_PATTERN] * (len(HEADER_FILE_SCHEMA) - 1)
)
_VALID_CELL_PATTERN = _build_line_pattern(
    _REPORT_NUMBER_PATTERN,
    *[_NON_EMPTY_FIELD_PATTERN] * len(CELL_ADDRESS),
    _FIELD_PATTERN,
)

_SPLIT_FIELDS_SQL = f"""
    if(contains(line_text, '"'),
       transform(
           regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),'),
           field -> if(startswith(field, '"'),
                       replace(substring(field, 2, length(field) - 2), '""', '"'),
                       field)),
       split(line_text, ','))
"""


def read_delivery(
    spark: SparkSession, root: str, delivered_on: datetime.date
) -> DataFrame:
    """Read the lines of all files in the year folders under `root`, including unexpected files."""
    lines = spark.read.text(root, recursiveFileLookup=True)
    return lines.select(
        F.lit(delivered_on).alias("delivered_on"),
        F.substring_index("_metadata.file_path", "/", -3).alias("file_path"),
        F.col("value").alias("line_text"),
    )


def _folder_columns() -> dict[str, Column]:
    return {
        "form_version": F.substring_index("file_path", "/", 1),
        "folder_year": folder_year("file_path"),
    }


def _is_file_kind(kinds: Sequence[str]) -> Column:
    paths = [
        form.file_path(year, kind)
        for form in FORMS
        for year in form.years
        for kind in kinds
    ]
    return F.expr(f"file_path IN ({', '.join(map(text_literal, paths))})")


def _scan(
    lines: DataFrame, kind: str, line_pattern: str, schema: StructType
) -> DataFrame:
    passthrough_columns = [
        name for name in lines.columns if name not in ("file_path", "line_text")
    ]
    return (
        lines.filter(_is_file_kind([kind]) & F.col("line_text").rlike(line_pattern))
        .withColumns({**_folder_columns(), "fields": F.expr(_SPLIT_FIELDS_SQL)})
        .select(
            *passthrough_columns,
            *FOLDER_KEY,
            *named_columns(**_build_field_exprs(schema)),
        )
    )


def _build_field_exprs(schema: StructType) -> dict[str, str]:
    """Build the SQL expression that extracts each schema column from the `fields` array."""
    string_exprs = {
        name: f"nullif(get(fields, {index}), '')"
        for index, name in enumerate(schema.names)
    }
    return string_exprs | {schema.names[0]: "try_cast(get(fields, 0) AS BIGINT)"}


def scan_reports(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of report files into typed headers. Empty fields become null."""
    return _scan(lines, HEADER_KIND, _VALID_HEADER_PATTERN, HEADER_FILE_SCHEMA)


def scan_alpha_cells(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of text cell files, preserving values exactly as filed."""
    return _scan(lines, ALPHA_KIND, _VALID_CELL_PATTERN, CELL_FILE_SCHEMA)


def scan_numeric_cells(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of numeric cell files. Non-numeric values become null."""
    cells = _scan(lines, NUMERIC_KIND, _VALID_CELL_PATTERN, CELL_FILE_SCHEMA)
    return cells.withColumn("itm_val_num", to_measure("itm_val_num"))


def parse_delivered_filings(lines: DataFrame) -> Filings:
    """Parse all valid lines into the raw table schemas, retaining `delivered_on`."""
    return Filings(
        headers=scan_reports(lines),
        numeric_cells=_scan(lines, NUMERIC_KIND, _VALID_CELL_PATTERN, CELL_FILE_SCHEMA),
        alpha_cells=scan_alpha_cells(lines),
    )


def _rejection_reason() -> Column:
    """Return the first validation failure for each line, or null if the line is valid."""
    text = F.col("line_text")
    is_header = F.col("file_path").endswith(f"_{HEADER_KIND}.CSV")

    def matches(header_pattern: str, cell_pattern: str) -> Column:
        return F.when(is_header, text.rlike(header_pattern)).otherwise(
            text.rlike(cell_pattern)
        )

    has_expected_field_count = matches(
        _build_line_pattern(*[_FIELD_PATTERN] * len(HEADER_FILE_SCHEMA)),
        _build_line_pattern(*[_FIELD_PATTERN] * len(CELL_FILE_SCHEMA)),
    )
    return (
        F.when(~_is_file_kind(FILE_KINDS), "path")
        .when(text.isNull() | (text == ""), "blank")
        .when(matches(_VALID_HEADER_PATTERN, _VALID_CELL_PATTERN), None)
        .when(~text.rlike(_WELL_QUOTED_LINE_PATTERN), "quoting")
        .when(~has_expected_field_count, "field_count")
        .otherwise("key")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that no `scan_*` function accepts, with the first applicable `reason`."""
    return lines.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse each line once, setting its `destination` to a file kind or REJECTED.

    Each row populates the columns of its destination's schema and leaves the others null. Numeric
    cell values are stored in `number`.
    """
    kind = F.substring_index(F.substring_index("file_path", "_", -1), ".", 1)
    is_valid = F.col("reason").isNull()
    destination = F.col("destination")
    routing_columns = {
        "destination": F.when(is_valid, kind).otherwise(REJECTED),
        "fields": F.when(is_valid, F.expr(_SPLIT_FIELDS_SQL)),
        "line_text": F.when(~is_valid, F.col("line_text")),
    }
    parsed = lines.withColumn("reason", _rejection_reason()).withColumns(
        _folder_columns() | routing_columns
    )
    header_exprs = _build_field_exprs(HEADER_FILE_SCHEMA)
    cell_exprs = _build_field_exprs(CELL_FILE_SCHEMA)
    is_header = f"destination = '{HEADER_KIND}'"
    field_exprs = {
        name: f"if({is_header}, {header_exprs.get(name, 'NULL')}, {cell_exprs.get(name, 'NULL')})"
        for name in header_exprs | cell_exprs
    }
    value_columns = {
        "number": F.when(destination == NUMERIC_KIND, to_measure("itm_val_num")),
        "itm_val_num": F.when(destination == ALPHA_KIND, F.col("itm_val_num")),
    }
    return (
        parsed.select("*", *named_columns(**field_exprs))
        .withColumns(value_columns)
        .drop("fields")
    )


def build_folder_manifest(lines: DataFrame) -> DataFrame:
    """Count each delivered year folder's lines per file, valid or not, and check it has all three files."""
    file_counts = (
        lines.filter(_is_file_kind(FILE_KINDS))
        .groupBy("delivered_on", "file_path")
        .count()
    )
    line_counts = {
        f"{kind.lower()}_lines": f"sum(if(endswith(file_path, '_{kind}.CSV'), count, 0))"
        for kind in FILE_KINDS
    }
    return (
        file_counts.withColumns(_folder_columns())
        .groupBy("delivered_on", *FOLDER_KEY)
        .agg(*named_columns(**line_counts))
        .withColumn("complete", F.least(*line_counts) > 0)
    )
