"""Resolving a hospital's several reports for one fiscal year into the hospital-year panel.

The first of four rules that applies decides, and becomes the panel row's `source`:

1. 'unique reports': a lone report passes unchanged.
2. 'total for year': reports that together cover about a year are parts of it, and are summed.
3. 'primary report': a full-year report that is both the longest and the last to end stands for
   the year. Tied reports all stay, so a hospital-year can repeat in the panel.
4. 'weighted_average': otherwise the hospital changed its fiscal year, and its reports are
   averaged by the days that each covers.

The rules need only the headers. The panel gets whichever of the study's variables are present.
With columns `by`, each of their values has a panel of its own, and all are resolved in one plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.forms import study_folders
from wardledger.functions.periods import period_days
from wardledger.functions.sql import named_columns
from wardledger.operators.extraction import attach_variables, pivot_cells
from wardledger.operators.harmonization import parse_study_headers, normalize_signs
from wardledger.operators.joins import lookup_join
from wardledger.operators.ordering import sort_rows, with_row_number
from wardledger.schemas import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    FOLDER_KEY,
    HOSPITAL_YEAR_KEY,
    PANEL_KEY,
    PAYMENT_COLUMNS,
    REPORT_KEY,
    VARIABLE_COLUMNS,
)
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import Filings
from wardledger.sources.variable_map import VariableMap

UNIQUE = "unique reports"
TOTAL = "total for year"
PRIMARY = "primary report"
WEIGHTED = "weighted_average"
# Under the strict rules, reports of these two kinds reach no panel row.
SUPERSEDED = "superseded"
UNDATED = "undated"

# A merged row takes these extremes. It sums the flows, and takes the first report's address.
_MIN_MAX_AGGREGATES = {
    "fy_start": "min",
    "fy_end": "max",
    "date_processed": "max",
    "date_created": "min",
    "beds": "max",
}
_FILING_ORDER_SQL = f"struct({', '.join(REPORT_KEY)})"


@dataclass(frozen=True)
class PanelRules:
    """The limits of the four rules, and how they treat missing values.

    Strict rules let a null spread: one null input makes the merged value null, and one unknown
    period makes the whole hospital-year vanish. Lenient rules skip nulls, drop reports without a
    provider or a year, and merge the siblings of a primary report into a second row.
    """

    lenient: bool = False
    max_total_days: int = 370
    full_year_days: int = 360

    def guard(self, aggregate: str, column: str) -> str:
        """SQL for an aggregate of `column`, which under strict rules is null if any input is."""
        return (
            aggregate
            if self.lenient
            else f"if(count({column}) = count(*), {aggregate}, NULL)"
        )


STRICT_RULES = PanelRules()
LENIENT_RULES = PanelRules(lenient=True)


def _longest_period_value_sql(column: str) -> str:
    """SQL for a column's value in the group's longest period, or in the last to end of those."""
    # Ordering by one number, not by a struct, keeps this a hash aggregate.
    return f"max_by({column}, days * 10000000L + unix_date(fy_end))"


def with_group_stats(
    reports: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Add each report's `days`, and the counts and extremes of its hospital-year.

    These are `total_reports`, `total_days`, `max_days`, the latest end `max_date`, and whether
    the `longest_ends_last`. Null providers and years form groups too.
    """
    reports = reports.withColumn("days", period_days())
    stats = reports.groupBy(*HOSPITAL_YEAR_KEY, *by).agg(
        *named_columns(
            total_reports="count(*)",
            total_days=rules.guard("coalesce(sum(days), 0)", "days"),
            max_days=rules.guard("max(days)", "days"),
            max_date="max(fy_end)",
            longest_ends_last=f"{_longest_period_value_sql('fy_end')} = max(fy_end)",
        )
    )
    return lookup_join(reports, stats, [*HOSPITAL_YEAR_KEY, *by])


def with_report_number(reports: DataFrame) -> DataFrame:
    """Number the reports of each hospital-year 1, 2, ... in filing order; they need `days`."""
    return with_row_number(
        reports, HOSPITAL_YEAR_KEY, [*REPORT_KEY, "fy_end", "days"], "report_number"
    )


def classify_reports(
    reports: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group statistics, the `rule` that takes each report, and its `weight` if averaged."""
    if rules.lenient:
        reports = reports.dropna(subset=list(HOSPITAL_YEAR_KEY))
    has_primary = f"longest_ends_last AND max_days > {rules.full_year_days:d}"
    rule = f"""
        CASE WHEN total_reports = 1 THEN '{UNIQUE}'
             WHEN total_days IS NULL THEN '{UNDATED}'
             WHEN total_days < {rules.max_total_days:d} THEN '{TOTAL}'
             WHEN {has_primary} AND days = max_days AND fy_end = max_date THEN '{PRIMARY}'
             WHEN {has_primary} THEN '{WEIGHTED if rules.lenient else SUPERSEDED}'
             ELSE '{WEIGHTED}' END
    """
    weight = f"if(rule = '{WEIGHTED}', try_divide(days, total_days), NULL)"
    classified = with_group_stats(reports, rules, by).withColumn("rule", F.expr(rule))
    return classified.withColumn("weight", F.expr(weight))


def classify_filings(
    filings: Filings,
    variable_map: VariableMap,
    rules: PanelRules = STRICT_RULES,
    years: range | None = None,
) -> DataFrame:
    """Classified reports straight from raw filings, with the map's variables.

    The narrow headers are classified before they get their variables. With `years`, only reports
    of those fiscal years are returned, and cells are read only from the folders that hold one.
    """
    headers = parse_study_headers(filings.headers, years)
    folders = study_folders()
    if years is not None:
        folders = headers.select(*FOLDER_KEY).distinct().take(len(folders))
    variables = pivot_cells(filings.within(folders), variable_map)
    return normalize_signs(
        attach_variables(classify_reports(headers, rules), variables)
    )


def _value_columns(reports: DataFrame) -> list[str]:
    present = set(reports.columns)
    return [
        column for column in (*DATE_COLUMNS, *VARIABLE_COLUMNS) if column in present
    ]


def select_passthrough_reports(
    classified: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The panel rows of lone and primary reports, which keep their values as filed."""
    return classified.filter(f"rule IN ('{UNIQUE}', '{PRIMARY}')").selectExpr(
        "provider_number",
        "fyear AS year",
        *_value_columns(classified),
        "rule AS source",
        *by,
    )


def merge_reports(
    classified: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """The panel rows that sum or average several reports."""
    columns = _value_columns(classified)
    return (
        classified.filter(f"rule IN ('{TOTAL}', '{WEIGHTED}')")
        .selectExpr(
            "*",
            f"if(rule = '{WEIGHTED}', days, 1) AS multiplier",
            f"if(rule = '{WEIGHTED}', total_days, 1) AS divisor",
        )
        .groupBy(*HOSPITAL_YEAR_KEY, *by, "rule", "divisor")
        .agg(*named_columns(**{column: _merged(column, rules) for column in columns}))
        .selectExpr("provider_number", "fyear AS year", *columns, "rule AS source", *by)
    )


def _merged(column: str, rules: PanelRules) -> str:
    if column in _MIN_MAX_AGGREGATES:
        return rules.guard(f"{_MIN_MAX_AGGREGATES[column]}({column})", column)
    if column in ADDRESS_COLUMNS:
        order = (
            f"if({column} IS NULL, NULL, {_FILING_ORDER_SQL})"
            if rules.lenient
            else _FILING_ORDER_SQL
        )
        return f"min_by({column}, {order})"
    # Dividing once, after the sum, keeps whole numbers exact in any order of summation.
    flow = f"try_divide(coalesce(sum({column} * multiplier), 0D), divisor)"
    return flow if column in PAYMENT_COLUMNS else rules.guard(flow, column)


def resolve_reports(
    classified: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """The panel rows of classified reports. Only those that are merged are shuffled again.

    The reports are read once for passing and once for merging. For those of `classify_filings`,
    both reads share one scan and shuffle of the cells, unless a later filter tells them apart.
    """
    return select_passthrough_reports(classified, by).unionByName(
        merge_reports(classified, rules, by)
    )


def build_panel(
    reports: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """The hospital-year panel of harmonized reports, in no particular order.

    The reports are read twice, so they should be saved or materialized. From raw filings, resolve
    the result of `classify_filings` instead.
    """
    decision = (*HOSPITAL_YEAR_KEY, *by, *REPORT_KEY, "rule", "days", "total_days")
    used = classify_reports(reports, rules, by).filter(
        f"rule NOT IN ('{SUPERSEDED}', '{UNDATED}')"
    )
    used = materialize(used.selectExpr(*decision, *_value_columns(used)))
    return resolve_reports(used, rules, by)


def panel_row_counts(
    reports: DataFrame, rules: PanelRules = STRICT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """`provider_number, year, panel_rows` of the panel that `build_panel` would give.

    Counting needs no join: reports of one period fare alike, and all primary ones have one period.
    """
    if rules.lenient:
        reports = reports.dropna(subset=list(HOSPITAL_YEAR_KEY))
    periods = reports.groupBy(
        *HOSPITAL_YEAR_KEY, *by, "fy_end", period_days().alias("days")
    ).count()
    years = periods.groupBy(*HOSPITAL_YEAR_KEY, *by).agg(
        *named_columns(
            filed="sum(count)",
            undated="false" if rules.lenient else "bool_or(days IS NULL)",
            total_days="coalesce(sum(days * count), 0)",
            has_primary=f"{_longest_period_value_sql('fy_end')} = max(fy_end)"
            f" AND max(days) > {rules.full_year_days:d}",
            tied=_longest_period_value_sql("count"),
        )
    )
    siblings = "int(filed > tied)" if rules.lenient else "0"
    rows = f"if(total_days >= {rules.max_total_days:d} AND has_primary, tied + {siblings}, 1)"
    kept = years.filter("filed = 1 OR NOT undated")
    return kept.selectExpr(
        "provider_number", "fyear AS year", f"{rows} AS panel_rows", *by
    )


def sort_panel(panel: DataFrame) -> DataFrame:
    """Order by provider and year, nulls last. Only a saved panel needs this."""
    return sort_rows(panel, PANEL_KEY)
