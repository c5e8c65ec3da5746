"""Analysis job: read the saved wide tables and panel, and write all of the study's result tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from wardledger.estimators import strata
from wardledger.estimators.design import Design
from wardledger.functions.formatting import format_amount
from wardledger.functions.periods import in_years
from wardledger.functions.sql import named_columns, text_literal
from wardledger.operators import counts, prices
from wardledger.operators.distributions import summarize, trim_charges
from wardledger.operators.harmonization import harmonize
from wardledger.operators.panel import LENIENT_RULES, STRICT_RULES, PanelRules
from wardledger.operators.prices import QUARTILES, SAMPLE_YEAR, STUDY_YEARS
from wardledger.plans.panel import get_panel_table, read_wide_tables
from wardledger.schemas import PANEL_KEY
from wardledger.session import run_concurrently
from wardledger.sources.scratch import materialize
from wardledger.sources.store import CSV, PARQUET, VersionedTable, Store

logger = logging.getLogger(__name__)

PENALTY_PRICE_DESIGN = Design(outcome="price", treatment="penalty")

# Key column of each result table; None for single-row tables.
RESULT_KEYS = {
    "version_overlap": "year",
    "duplicate_reports_per_year": "fyear",
    "duplicate_hospitals_per_year": "fyear",
    "distinct_providers": None,
    "hospitals_per_year": "year",
    "charge_distribution": "year",
    "price_distribution": "year",
    "penalty_share_by_year": "year",
    "mean_price_by_penalty": "penalty",
    "price_pivot": "bed_quart",
    "ate_ipw": None,
    "ate_table": "estimator",
    "ate_table_robust": "estimator",
}
_COMMON_RESULTS = (
    "version_overlap",
    "distinct_providers",
    "hospitals_per_year",
    "charge_distribution",
    "price_distribution",
    "mean_price_by_penalty",
    "price_pivot",
)


@dataclass(frozen=True)
class Variant:
    """Configuration for the strict or lenient study, including its panel rules and standard errors."""

    name: str
    rules: PanelRules
    file_format: str
    drop_largest: bool
    effect_table: str
    standard_errors: Mapping[str, str]
    own_results: tuple[str, ...]

    @property
    def results(self) -> list[str]:
        """The names of the result tables that this variant produces."""
        return [*_COMMON_RESULTS, *self.own_results, self.effect_table]

    def result_table(self, store: Store, result_name: str) -> VersionedTable:
        """Return the table that stores the given result for this variant."""
        return store.table(f"results_{self.name}/{result_name}")


STRICT_STUDY = Variant(
    name="strict",
    rules=STRICT_RULES,
    file_format=PARQUET,
    drop_largest=False,
    effect_table="ate_table",
    standard_errors=strata.CLASSICAL_ERRORS,
    own_results=("duplicate_reports_per_year", "penalty_share_by_year", "ate_ipw"),
)
LENIENT_STUDY = Variant(
    name="lenient",
    rules=LENIENT_RULES,
    file_format=CSV,
    drop_largest=True,
    effect_table="ate_table_robust",
    standard_errors=strata.ROBUST_ERRORS,
    own_results=("duplicate_hospitals_per_year",),
)


def quartile_moments(sample: DataFrame, *by: str) -> DataFrame:
    """Compute price moments per treatment arm and bed quartile, the input to all quartile estimators."""
    return strata.stratum_moments(sample, PENALTY_PRICE_DESIGN, "bed_quart", by)


def weighted_means(sample: DataFrame) -> DataFrame:
    """Return each arm's mean price, inverse-propensity weighted by bed quartile, and their difference."""
    effects = strata.stratified_effects(quartile_moments(sample), len(QUARTILES))
    return effects.select("mean_control", "mean_treated", "ate")


def effect_table(sample: DataFrame, variant: Variant = STRICT_STUDY) -> DataFrame:
    """Estimate the penalty's effect on price with four estimators. Warn for each quartile missing an arm."""
    moments = materialize(quartile_moments(sample))
    for stratum in strata.stratum_overlap(moments, "bed_quart", QUARTILES).take(
        len(QUARTILES)
    ):
        if not stratum.has_both:
            logger.warning(
                "No effect can be estimated: bed quartile %d has %d penalised and %d other rows",
                stratum.bed_quart,
                stratum.n_treated,
                stratum.n_control,
            )
    effects = strata.stratified_effects(moments, len(QUARTILES))
    return strata.effect_table(effects, variant.standard_errors)


def save_effect_table(
    sample: DataFrame, store: Store, variant: Variant = STRICT_STUDY
) -> DataFrame:
    """Save the effect table with the variant's other results, and return the saved table."""
    return variant.result_table(store, variant.effect_table).save(
        effect_table(sample, variant)
    )


def format_effect_table(table: DataFrame, digits: int = 2) -> DataFrame:
    """Format the effect table for publication, with rows 'ATE' and 'SE' and a string column per estimator."""
    estimators = list(strata.CLASSICAL_ERRORS)
    unpivoted = table.selectExpr(
        "estimator", "stack(2, 'ATE', ate, 'SE', se) AS (statistic, value)"
    )
    columns = {
        name: f"max(value) FILTER (WHERE estimator = '{name}')" for name in estimators
    }
    return (
        unpivoted.groupBy("statistic")
        .agg(*named_columns(**columns))
        .select(
            "statistic",
            *[format_amount(name, digits).alias(name.lower()) for name in columns],
        )
    )


def run_analysis(
    store: Store,
    variant: Variant = STRICT_STUDY,
    years: range = STUDY_YEARS,
    sample_year: int = SAMPLE_YEAR,
) -> DataFrame:
    """Compute and save each of the variant's result tables, and return the output of `read_results`.

    Rerunning overwrites all results.
    """
    reports = harmonize(read_wide_tables(store, variant.file_format))
    full_panel = get_panel_table(store, variant.rules).read()
    if variant.file_format == CSV:
        # CSV is fully parsed on every read, so materialize the required columns to parse it only once.
        full_panel = materialize(full_panel.select(*PANEL_KEY, *prices.PRICE_INPUTS))
    study_reports = reports.filter(in_years("fyear", years))
    panel = full_panel.filter(in_years("year", years))
    sample = prices.analysis_sample(
        full_panel, sample_year, drop_largest=variant.drop_largest
    )

    builders = {
        "version_overlap": lambda: counts.version_overlap(reports),
        "duplicate_reports_per_year": lambda: counts.duplicate_reports_per_year(
            study_reports
        ),
        "duplicate_hospitals_per_year": lambda: counts.duplicate_hospitals_per_year(
            study_reports
        ),
        "distinct_providers": lambda: counts.distinct_providers(panel),
        "hospitals_per_year": lambda: counts.hospitals_per_year(panel),
        "charge_distribution": lambda: summarize(trim_charges(panel), "log_charge"),
        "price_distribution": lambda: summarize(
            prices.filter_valid_prices(panel), "price"
        ),
        "penalty_share_by_year": lambda: prices.penalty_share_by_year(
            prices.filter_valid_prices(panel)
        ),
        "mean_price_by_penalty": lambda: prices.mean_price(sample, "penalty"),
        "price_pivot": lambda: prices.price_pivot(sample),
        "ate_ipw": lambda: weighted_means(sample),
        variant.effect_table: lambda: effect_table(sample, variant),
    }

    def save_result(result_name: str) -> None:
        variant.result_table(store, result_name).save(builders[result_name]())

    run_concurrently(
        store.spark,
        *[partial(save_result, result_name) for result_name in variant.results],
    )
    return read_results(store, variant)


def read_results(store: Store, variant: Variant = STRICT_STUDY) -> DataFrame:
    """Read all saved results into one long-format table of `result`, `row_key`, `measure` and `value`."""

    def unpivot_result(result_name: str) -> DataFrame:
        table = variant.result_table(store, result_name).read()
        key_column = RESULT_KEYS[result_name]
        measures = [
            f"'{name}', double({name})" for name in table.columns if name != key_column
        ]
        return table.selectExpr(
            f"{text_literal(result_name)} AS result",
            f"string({key_column}) AS row_key" if key_column else "'all' AS row_key",
            f"stack({len(measures)}, {', '.join(measures)}) AS (measure, value)",
        )

    return reduce(DataFrame.unionByName, map(unpivot_result, variant.results))
