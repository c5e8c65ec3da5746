"""Queries that build and audit the hospital-year panel."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators import panel, panel_audits
from wardledger.operators.panel import LENIENT_RULES, STRICT_RULES, PanelRules
from wardledger.operators.prices import STUDY_YEARS
from wardledger.plans.panel import load_snapshot, run_panel_build, save_snapshot
from wardledger.queries.loading import (
    create_scratch_store,
    load_study_headers,
    study_panel,
    study_reports,
)
from wardledger.schemas import HOSPITAL_YEAR_KEY, REPORT_KEY
from wardledger.session import run_concurrently
from wardledger.sources.inputs import open_input, read_filings, read_variable_map
from wardledger.sources.scratch import materialize
from wardledger.sources.store import CSV


def build_panel(
    spark: SparkSession, folder: str, rules: PanelRules = STRICT_RULES
) -> DataFrame:
    """Build and save the panel from both forms, resolving each hospital-year by the four rules."""
    filings, variable_map = open_input(spark, folder)
    return run_panel_build(filings, variable_map, create_scratch_store(spark), rules)


def build_panel_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel with the lenient rules, which skip nulls, using CSV staging files."""
    filings, variable_map = open_input(spark, folder)
    return run_panel_build(
        filings, variable_map, create_scratch_store(spark), LENIENT_RULES, CSV
    )


def _classify_input_filings(spark: SparkSession, folder: str) -> DataFrame:
    return panel.classify_filings(*open_input(spark, folder))


def panel_snapshot_years(
    spark: SparkSession, folder: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Save a snapshot of the full panel partitioned by year, then load the given years."""
    store = create_scratch_store(spark)
    save_snapshot(panel.resolve_reports(_classify_input_filings(spark, folder)), store)
    return load_snapshot(store, years)


def classify_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's panel rule, with the report and day counts that determined it."""
    rule_columns = (
        "total_reports",
        "days",
        "total_days",
        "max_days",
        "max_date",
        "rule",
        "weight",
    )
    classified = panel.classify_reports(load_study_headers(spark, folder))
    numbered = panel.with_report_number(
        classified.select(*HOSPITAL_YEAR_KEY, *REPORT_KEY, "fy_end", *rule_columns)
    )
    return numbered.select(
        *HOSPITAL_YEAR_KEY, "report_number", *REPORT_KEY, *rule_columns
    )


def _filter_by_rule(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    return _classify_input_filings(spark, folder).filter(F.col("rule") == rule)


def resolve_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel rows for rule 1: hospital-years with a single report."""
    return panel.select_passthrough_reports(
        _filter_by_rule(spark, folder, panel.UNIQUE)
    )


def resolve_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel rows for rule 2: partial-year reports, summed."""
    return panel.merge_reports(_filter_by_rule(spark, folder, panel.TOTAL))


def resolve_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel rows for rule 3: the full-year primary report among several."""
    return panel.select_passthrough_reports(
        _filter_by_rule(spark, folder, panel.PRIMARY)
    )


def resolve_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel rows for rule 4: day-weighted averages where the fiscal year changed."""
    return panel.merge_reports(_filter_by_rule(spark, folder, panel.WEIGHTED))


def _get_averaged_reports(
    spark: SparkSession, folder: str, rules: PanelRules
) -> DataFrame:
    classified = panel.classify_reports(load_study_headers(spark, folder), rules)
    averaged = classified.filter(F.col("rule") == panel.WEIGHTED)
    return averaged.select(
        *HOSPITAL_YEAR_KEY, *REPORT_KEY, "days", "total_days", "weight"
    )


def groups_without_primary(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that the strict rules average, because their year has no primary report."""
    return _get_averaged_reports(spark, folder, STRICT_RULES)


def rows_not_primary(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that the lenient rules average, which include a primary report's siblings."""
    return _get_averaged_reports(spark, folder, LENIENT_RULES)


def panel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile input report counts and charges against the panel, by year and rule."""
    charges_map = read_variable_map(spark, folder).only(["tot_charges"])
    classified = materialize(
        panel.classify_filings(read_filings(spark, folder), charges_map)
    )
    return panel_audits.reconcile(classified, panel.resolve_reports(classified))


def panel_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The hospital-years that the panel holds several times, because primary reports tied."""
    return panel_audits.find_duplicate_keys(
        study_panel(spark, folder, ["tot_charges"], years=None)
    )


def panel_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospital-years where the strict and lenient panels differ in rows or nulls."""
    reports = materialize(study_reports(spark, folder))
    builds = [
        partial(panel.build_panel, reports, rules)
        for rules in (STRICT_RULES, LENIENT_RULES)
    ]
    return panel_audits.find_rule_differences(*run_concurrently(spark, *builds))


def cross_form_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospital-years filed on both forms, where a union may double-count a period."""
    return panel_audits.find_cross_form_filings(load_study_headers(spark, folder))


def fiscal_period_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps, overlaps and fiscal year changes that lead to multiple reports."""
    return panel_audits.find_fiscal_period_breaks(load_study_headers(spark, folder))
