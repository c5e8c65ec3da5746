"""Builders for small raw tables. All hospitals and figures in the tests are synthetic."""

import datetime
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.forms import FORMS
from wardledger.schemas import (
    CELL_ADDRESS,
    CELL_FILE_SCHEMA,
    HEADER_FILE_SCHEMA,
    INPUT_SCHEMAS,
)
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import STANDARD_MAP

_FILE_KINDS = {"report_headers": "RPT", "numeric_cells": "NMRC", "alpha_cells": "ALPHA"}


def header(
    number: int,
    provider: str | None = "010001",
    start: str | None = "01/01/2012",
    end: str | None = "12/31/2012",
    form: str = "v2010",
    folder: int = 2012,
    **fields: str | None,
) -> dict:
    """Build a raw report header row."""
    return {
        "table": "report_headers",
        "form_version": form,
        "folder_year": folder,
        "rpt_rec_num": number,
        "prvdr_num": provider,
        "fy_bgn_dt": start,
        "fy_end_dt": end,
        "proc_dt": "06/30/2013",
        "fi_creat_dt": "06/01/2013",
        **fields,
    }


def make_cell(
    number: int,
    variable: str,
    text: str | None,
    form: str = "v2010",
    folder: int = 2012,
    **overrides: str,
) -> dict:
    """Build a raw cell row at a variable's standard address; `overrides` replaces address fields."""
    entry = STANDARD_MAP.for_form(form).only([variable]).entries[0]
    return {
        "table": f"{entry.cell_source}_cells",
        "form_version": form,
        "folder_year": folder,
        "rpt_rec_num": number,
        **{column: getattr(entry, column) for column in CELL_ADDRESS},
        "itm_val_num": text,
        **overrides,
    }


def file_path(row: dict) -> str:
    """Return the relative path of the source file for a raw row."""
    form = next(form for form in FORMS if form.version == row["form_version"])
    return form.file_path(row["folder_year"], _FILE_KINDS[row["table"]])


def to_csv_line(row: dict) -> str:
    """Serialize a raw row as a CSV line using its file's schema."""
    schema = (
        HEADER_FILE_SCHEMA if row["table"] == "report_headers" else CELL_FILE_SCHEMA
    )
    fields = ["" if row.get(name) is None else str(row[name]) for name in schema.names]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",\n') else field
        for field in fields
    )


def make_delivery_line(
    line_id: int, delivery_date: str, path: str, text: str | None
) -> dict:
    """Build a `delivery_lines` row."""
    return {
        "table": "delivery_lines",
        "line_id": line_id,
        "delivered_on": datetime.date.fromisoformat(delivery_date),
        "file_path": path,
        "line_text": text,
    }


def make_delivery(delivery_date: str, rows: Iterable[dict]) -> list[dict]:
    """Convert raw rows to the `delivery_lines` rows of a single delivery."""
    first_id = int(delivery_date.replace("-", "")) * 100_000
    return [
        make_delivery_line(
            first_id + n, delivery_date, file_path(row), to_csv_line(row)
        )
        for n, row in enumerate(rows)
    ]


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    if table_name == "variable_map":
        table_rows = [entry._asdict() for entry in STANDARD_MAP.entries]
    else:
        table_rows = [row for row in rows if row["table"] == table_name]
    return pa.Table.from_pylist(table_rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from the rows that belong to the given input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_filings(spark: SparkSession, rows: list[dict]) -> Filings:
    """Split raw rows into the header and cell DataFrames of a `Filings`."""
    return Filings(
        *(make_input_df(spark, table_name, rows) for table_name in _FILE_KINDS)
    )


def write_tables(
    folder: Path, rows: list[dict], table_names: Iterable[str] = INPUT_SCHEMAS
) -> str:
    """Append one Parquet file to each named input table in `folder`."""
    for table_name in table_names:
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_year_folders(root: Path, rows: Iterable[dict]) -> str:
    """Append raw rows to their headerless CSV files."""
    for row in rows:
        path = root / file_path(row)
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(to_csv_line(row) + "\n")
    return str(root)
