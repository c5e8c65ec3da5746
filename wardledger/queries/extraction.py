"""Queries that pivot raw cells into wide tables of reports."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.forms import FORM_1996, FORM_2010, Form, study_folders
from wardledger.functions.sql import named_columns, quoted, text_literal
from wardledger.operators.extraction import (
    attach_cell_copies,
    extract_wide,
    to_form_table,
    select_report_header,
)
from wardledger.plans.extraction import run_extraction
from wardledger.queries.loading import (
    create_scratch_store,
    load_study_filings,
    study_reports,
)
from wardledger.schemas import REPORT_KEY
from wardledger.sources.inputs import open_input, read_filings, read_variable_map
from wardledger.sources.scratch import new_scratch_path
from wardledger.sources.stage_csv import read_csv, write_csv
from wardledger.sources.tables import NUMERIC
from wardledger.sources.variable_map import MappedCell, VariableMap

# The first ten lines of the balance sheet, from the general fund column.
BALANCE_SHEET_MAP = VariableMap(
    MappedCell(
        form.version, f"line_{line:02d}", NUMERIC, "G000000", f"{line:03d}00", column
    )
    for line in range(1, 11)
    for form, column in ((FORM_1996, "0100"), (FORM_2010, "00100"))
)


def _extract_and_save(spark: SparkSession, folder: str, form: Form) -> DataFrame:
    filings, variable_map = open_input(spark, folder)
    return run_extraction(filings, variable_map, [form], create_scratch_store(spark))[0]


def extract_v1996(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the 1996 form's wide table: one row per report header, with 17 variables."""
    return _extract_and_save(spark, folder, FORM_1996)


def extract_v2010(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the 2010 form's wide table, which adds the two penalty payment variables."""
    return _extract_and_save(spark, folder, FORM_2010)


def extract_with_custom_map(
    spark: SparkSession, folder: str, variable_map: VariableMap = BALANCE_SHEET_MAP
) -> DataFrame:
    """Extract all reports using a custom variable map, by default ten balance sheet lines."""
    wide_df = extract_wide(load_study_filings(spark, folder), variable_map)
    return wide_df.selectExpr(
        *REPORT_KEY, "provider_number", *map(quoted, variable_map.names())
    )


def attach_variable(
    spark: SparkSession, folder: str, name: str = "tot_charges"
) -> DataFrame:
    """Join each report to one variable's source cells, including duplicates, to trace its value."""
    filings = load_study_filings(spark, folder)
    reports = select_report_header(filings.headers).select(
        *REPORT_KEY, "provider_number"
    )
    return attach_cell_copies(reports, filings, read_variable_map(spark, folder), name)


def harmonize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Combine both forms' reports, with parsed dates, positive deductions and a fiscal year."""
    return study_reports(spark, folder)


def _write_stage_file(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    filings = read_filings(spark, folder).within(study_folders([FORM_2010]))
    variable_map = read_variable_map(spark, folder).for_form(FORM_2010.version)
    wide_df = to_form_table(extract_wide(filings, variable_map), FORM_2010)
    path = new_scratch_path(spark, "stage-csv")
    write_csv(wide_df, path)
    return wide_df, path


def stage_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2010 form's wide table to a staging CSV and read it back losslessly."""
    wide_df, path = _write_stage_file(spark, folder)
    return read_csv(spark, path, wide_df.schema)


def infer_stage_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type of each column in the 2010 form's staging CSV.

    Each row also includes the declared type and the non-null count under the inferred schema.
    """
    wide_df, path = _write_stage_file(spark, folder)
    inferred_df = read_csv(spark, path)
    declared_types = dict(wide_df.dtypes)
    struct_exprs = [
        f"struct({position} AS position, {text_literal(name)} AS column_name,"
        f" '{data_type}' AS inferred_type, '{declared_types[name]}' AS declared_type,"
        f" count({quoted(name)}) AS filled, count(*) AS row_count)"
        for position, (name, data_type) in enumerate(inferred_df.dtypes, start=1)
    ]
    return inferred_df.agg(
        *named_columns(columns=f"array({', '.join(struct_exprs)})")
    ).selectExpr("inline(columns)")
