"""Profiling and data quality queries over the raw filings."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators import cell_profiles, input_audits, sketches
from wardledger.operators.extraction import extract_with_quarantine
from wardledger.queries.loading import load_study_filings, load_study_headers
from wardledger.sources.inputs import read_filings, read_raw_table, read_variable_map
from wardledger.sources.sizing import create_sized_session


def variable_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each variable's fill rate per folder; a drop signals a wrong address or new form."""
    filings = load_study_filings(spark, folder)
    variable_map = read_variable_map(spark, folder)
    return cell_profiles.variable_coverage(filings, variable_map)


def cell_address_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List numeric cell addresses with their usage and value range, to help pick new variables."""
    spark = create_sized_session(spark, folder)
    cells = read_raw_table(spark, folder, "numeric_cells")
    return cell_profiles.address_catalog(cells, read_variable_map(spark, folder))


def cell_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nationwide total of every numeric cell, mapped or not, per fiscal year."""
    spark = create_sized_session(spark, folder)
    cells = load_study_filings(spark, folder).numeric_cells
    return cell_profiles.cell_totals(cells, load_study_headers(spark, folder))


def report_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size of each report to identify empty and oversized filings."""
    return cell_profiles.report_sizes(
        read_filings(create_sized_session(spark, folder), folder)
    )


def approx_worksheet_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate filer counts and value percentiles per worksheet in a single pass over all cells."""
    return sketches.approx_worksheet_profile(
        read_raw_table(spark, folder, "numeric_cells")
    )


def orphan_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that have cells but no header, which extraction drops."""
    return input_audits.find_orphan_cells(read_filings(spark, folder))


def repeated_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate cells within a report, distinguishing exact duplicates from conflicts."""
    return input_audits.find_duplicate_cells(
        read_filings(create_sized_session(spark, folder), folder)
    )


def invalid_measure_audit(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Find numeric cells without a valid number. With `strict`, raise if any of them is mapped."""
    cells = read_raw_table(spark, folder, "numeric_cells")
    return input_audits.find_invalid_measures(
        cells, read_variable_map(spark, folder), strict=strict
    )


def invalid_date_audit(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Find missing, unparseable and reversed dates. With `strict`, raise on unparseable ones."""
    headers = read_raw_table(spark, folder, "report_headers")
    return input_audits.find_invalid_dates(headers, strict=strict)


def quarantined_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return mapped cells quarantined for non-numeric values or conflicting duplicates."""
    filings = load_study_filings(spark, folder)
    variable_map = read_variable_map(spark, folder)
    return extract_with_quarantine(filings, variable_map).quarantine
