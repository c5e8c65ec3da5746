"""Queries that run the study end to end."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.errors import DataQualityError
from wardledger.estimators.fixed_effects import two_way_fixed_effects
from wardledger.operators.faults import INVALID_DATE, INVALID_NUMBER
from wardledger.plans import study
from wardledger.plans.analysis import LENIENT_STUDY, STRICT_STUDY, Variant, run_analysis
from wardledger.plans.gate import FAULTS_TABLE, OnFault, apply_quality_gate
from wardledger.plans.panel import get_panel_table, run_panel_build
from wardledger.plans.vintages import run_vintages
from wardledger.queries.loading import (
    create_scratch_store,
    load_study_filings,
    study_prices,
)
from wardledger.sources.inline import create_inline_table
from wardledger.sources.inputs import open_input, read_variable_map
from wardledger.sources.tables import Filings, read_table

_QUALITY_GATE_SCHEMA = (
    "run STRING, outcome STRING, header_rows BIGINT, bad_dates BIGINT, bad_numbers BIGINT,"
    " panel_rows BIGINT, control_total DOUBLE"
)


def _build_and_analyze(spark: SparkSession, folder: str, variant: Variant) -> DataFrame:
    filings, variable_map = open_input(spark, folder)
    store = create_scratch_store(spark)
    run_panel_build(filings, variable_map, store, variant.rules, variant.file_format)
    return run_analysis(store, variant)


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all statistics in the study report, read back from the saved result tables."""
    return _build_and_analyze(spark, folder, STRICT_STUDY)


def analysis_report_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report for the lenient variant, which uses CSV staging and robust standard errors."""
    return _build_and_analyze(spark, folder, LENIENT_STUDY)


def run_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and control total of each stage, from raw filings to the ATE table."""
    return study.run_study(spark, folder, create_scratch_store(spark).root)


def study_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved ATE table before any delivery and after each one, to show revisions."""
    lines = read_table(spark, folder, "delivery_lines")
    return run_vintages(*open_input(spark, folder), lines, create_scratch_store(spark))


def ate_fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ATE over all study years with hospital and year fixed effects."""
    prices = study_prices(spark, folder)
    effect = two_way_fixed_effects(
        prices, "price", "penalty", "provider_number", "year"
    )
    return effect.withColumnRenamed("n_units", "n_hospitals")


def panel_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run two fail-fast panel builds in one store: on screened filings, then on raw filings.

    Each row shows whether the build saved a panel, and the state of the store afterwards.
    """
    filings = load_study_filings(spark, folder)
    variable_map = read_variable_map(spark, folder)
    store = create_scratch_store(spark)

    def run_build(run_name: str, input_filings: Filings) -> tuple:
        try:
            run_panel_build(input_filings, variable_map, store, on_fault=OnFault.STOP)
            outcome = "saved"
        except DataQualityError:
            outcome = "stopped"
        count_exprs = [
            f"count_if(kind = '{kind}')" for kind in (INVALID_DATE, INVALID_NUMBER)
        ]
        fault_counts = store.table(FAULTS_TABLE).read().selectExpr(*count_exprs).first()
        panel_totals = (
            get_panel_table(store)
            .read()
            .selectExpr("count(*)", "sum(tot_charges)")
            .first()
        )
        return (
            run_name,
            outcome,
            input_filings.headers.count(),
            *fault_counts,
            *panel_totals,
        )

    screened = apply_quality_gate(filings, variable_map, store, OnFault.SCREEN)
    runs = [run_build("screened", screened), run_build("as_filed", filings)]
    return create_inline_table(spark, runs, _QUALITY_GATE_SCHEMA)
