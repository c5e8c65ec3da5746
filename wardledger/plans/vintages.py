"""Vintages job: compute point-in-time effect tables before and after each delivery."""

from pyspark.sql import DataFrame

from wardledger.estimators import strata
from wardledger.functions.sql import named_columns
from wardledger.operators.extraction import attach_variables, pivot_cells
from wardledger.operators.harmonization import parse_study_headers, normalize_signs
from wardledger.operators.panel import (
    STRICT_RULES,
    PanelRules,
    build_panel,
    panel_row_counts,
)
from wardledger.operators.prices import (
    PRICE_INPUTS,
    QUARTILES,
    SAMPLE_YEAR,
    filter_valid_prices,
    with_bed_quartile,
)
from wardledger.operators.restatement import delivered_reports
from wardledger.operators.vintages import (
    VALIDITY_COLUMNS,
    split_hospital_year_intervals,
    explode_vintages,
    build_report_intervals,
)
from wardledger.plans.analysis import STRICT_STUDY, quartile_moments
from wardledger.schemas import FOLDER_KEY, HOSPITAL_YEAR_KEY, REPORT_KEY
from wardledger.session import run_concurrently
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import materialize
from wardledger.sources.store import Store
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

VINTAGES_TABLE = "ate_table_vintages"


def run_vintages(
    filings: Filings,
    variable_map: VariableMap,
    lines: DataFrame,
    store: Store,
    rules: PanelRules = STRICT_RULES,
    sample_year: int = SAMPLE_YEAR,
) -> DataFrame:
    """Save and return the effect table for every vintage, overwriting any previous results.

    There is one vintage per delivery date in `lines`, even if that date has no valid lines, plus
    a baseline vintage with a null `as_of`. Each has its own quartile cut points and includes its
    panel and sample sizes. All vintages are computed in a single plan that scans the cells once.
    """
    spark = store.spark
    price_map = variable_map.only(PRICE_INPUTS)
    delivery_dates, initial_df, delivered_df = run_concurrently(
        spark,
        lambda: sorted(
            day for (day,) in lines.select("delivered_on").distinct().collect()
        ),
        lambda: _extract_initial_reports(filings, price_map, sample_year),
        lambda: materialize(delivered_reports(lines, price_map)),
    )
    reports = split_hospital_year_intervals(
        materialize(build_report_intervals(initial_df, delivered_df, delivery_dates))
    )

    sum_panel_rows = named_columns(panel_rows="sum(panel_rows)")
    panel_sizes = explode_vintages(
        panel_row_counts(reports, rules, VALIDITY_COLUMNS)
        .groupBy(*VALIDITY_COLUMNS)
        .agg(*sum_panel_rows)
    )
    count_columns = ["panel_rows", "n", "n_treated"]
    vintages = (
        create_inline_table(
            spark, enumerate([None, *delivery_dates]), "vintage INT, as_of DATE"
        )
        .join(panel_sizes.groupBy("vintage").agg(*sum_panel_rows), "vintage", "left")
        .join(
            _estimate_effects(reports.filter(f"fyear = {sample_year:d}"), rules),
            "vintage",
            "left",
        )
        .fillna(0, count_columns)
    )
    effects = strata.effect_table(
        vintages, STRICT_STUDY.standard_errors, keep=["as_of", *count_columns]
    )
    effects = effects.select("as_of", "estimator", *count_columns, "ate", "se")
    return STRICT_STUDY.result_table(store, VINTAGES_TABLE).save(effects)


def _extract_initial_reports(
    filings: Filings, variable_map: VariableMap, year: int
) -> DataFrame:
    """Extract reports for all years, reading cells only from folders with a report for `year`."""
    year_headers = parse_study_headers(filings.headers, range(year, year + 1))
    folders = year_headers.select(*FOLDER_KEY).distinct().collect()
    headers = parse_study_headers(filings.headers)
    reports = headers.select(*REPORT_KEY, *HOSPITAL_YEAR_KEY, "fy_start", "fy_end")
    variables = pivot_cells(filings.within(folders), variable_map)
    return normalize_signs(attach_variables(reports, variables))


def _estimate_effects(reports: DataFrame, rules: PanelRules) -> DataFrame:
    prices = filter_valid_prices(build_panel(reports, rules, VALIDITY_COLUMNS))
    observations = explode_vintages(
        materialize(prices.select(*VALIDITY_COLUMNS, "beds", "price", "penalty"))
    )
    moments = quartile_moments(with_bed_quartile(observations, ["vintage"]), "vintage")
    return strata.stratified_effects(moments, len(QUARTILES), ["vintage"])
