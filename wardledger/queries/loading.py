"""Shared upstream stages for queries, each computed from the input table directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardledger.forms import study_folders
from wardledger.functions.parsing import normalize_state
from wardledger.operators.extraction import extract_wide
from wardledger.operators.harmonization import parse_study_headers, harmonize
from wardledger.operators.panel import (
    STRICT_RULES,
    PanelRules,
    classify_filings,
    resolve_reports,
)
from wardledger.operators.prices import (
    PRICE_INPUTS,
    SAMPLE_YEAR,
    STUDY_YEARS,
    analysis_sample,
    filter_valid_prices,
)
from wardledger.plans.analysis import STRICT_STUDY, Variant
from wardledger.schemas import VARIABLE_COLUMNS
from wardledger.sources.inputs import read_filings, read_raw_table, read_variable_map
from wardledger.sources.scratch import materialize, new_scratch_path
from wardledger.sources.store import Store
from wardledger.sources.tables import Filings


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty table store for the outputs of a single query."""
    return Store(spark, new_scratch_path(spark, "wardledger"))


def load_study_filings(spark: SparkSession, folder: str) -> Filings:
    """Load the raw filings from the year folders included in the study."""
    return read_filings(spark, folder).within(study_folders())


def load_study_headers(
    spark: SparkSession, folder: str, years: range | None = None
) -> DataFrame:
    """Load the study's report headers (no variables), optionally filtered by fiscal year."""
    return parse_study_headers(read_raw_table(spark, folder, "report_headers"), years)


def study_reports(
    spark: SparkSession, folder: str, variables: Sequence[str] = VARIABLE_COLUMNS
) -> DataFrame:
    """Return the study's harmonized reports with the given variables."""
    variable_map = read_variable_map(spark, folder).only(variables)
    return harmonize(extract_wide(load_study_filings(spark, folder), variable_map))


def study_panel(
    spark: SparkSession,
    folder: str,
    variables: Sequence[str],
    years: range | None = STUDY_YEARS,
    rules: PanelRules = STRICT_RULES,
) -> DataFrame:
    """Build the panel with its reporting periods and the given variables.

    Pass `years=None` for all fiscal years. The result is materialized for downstream reuse.
    """
    variable_map = read_variable_map(spark, folder).only(variables)
    classified = classify_filings(
        read_filings(spark, folder), variable_map, rules, years
    )
    return materialize(
        resolve_reports(classified.drop("date_processed", "date_created"), rules)
    )


def study_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel rows in the study years that have a valid price."""
    return filter_valid_prices(study_panel(spark, folder, PRICE_INPUTS))


def study_sample(
    spark: SparkSession,
    folder: str,
    variant: Variant = STRICT_STUDY,
    year: int = SAMPLE_YEAR,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build the cross-sectional analysis sample, retaining the extra panel columns in `keep`."""
    panel = study_panel(
        spark, folder, (*PRICE_INPUTS, *keep), range(year, year + 1), variant.rules
    )
    return analysis_sample(panel, year, drop_largest=variant.drop_largest, keep=keep)


def study_sample_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analysis sample with a normalized `state` column."""
    sample = study_sample(spark, folder, keep=("state",))
    return sample.withColumn("state", normalize_state("state"))
