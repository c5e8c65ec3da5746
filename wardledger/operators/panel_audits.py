"""Panel audits: reconcile reports with panel rows, and explain hospital-years with multiple reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.forms import FORM_1996, FORM_2010
from wardledger.functions.sql import named_columns
from wardledger.schemas import HOSPITAL_YEAR_KEY, PANEL_KEY, VARIABLE_COLUMNS


def _union_with_side(**dfs_by_side: DataFrame) -> DataFrame:
    """Union two DataFrames, tagging each row with its source in a `side` column.

    Aggregating the union compares them in one shuffle, whereas an outer join would need three.
    """
    first, second = (
        df.withColumn("side", F.lit(side)) for side, df in dfs_by_side.items()
    )
    return first.unionByName(second)


def reconcile(classified: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare row counts and total charges between reports and the panel, per fiscal year and rule."""
    combined = _union_with_side(
        reports=classified.select("fyear", "rule", "tot_charges"),
        panel=panel.selectExpr("year AS fyear", "source AS rule", "tot_charges"),
    )
    return combined.groupBy("fyear", "rule").agg(
        *named_columns(
            reports="count_if(side = 'reports')",
            panel_rows="count_if(side = 'panel')",
            report_charges="sum(tot_charges) FILTER (WHERE side = 'reports')",
            panel_charges="sum(tot_charges) FILTER (WHERE side = 'panel')",
        )
    )


def find_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return the hospital-years with multiple panel rows, and their min and max total charges."""
    aggregates = named_columns(
        panel_rows="count(*)",
        min_charges="min(tot_charges)",
        max_charges="max(tot_charges)",
    )
    return panel.groupBy(*PANEL_KEY).agg(*aggregates).filter("panel_rows > 1")


def find_rule_differences(strict: DataFrame, lenient: DataFrame) -> DataFrame:
    """Return the hospital-years whose row count or null count differs between the two panels."""
    null_count_sql = " + ".join(
        f"int({name} IS NULL)" for name in VARIABLE_COLUMNS if name in strict.columns
    )
    combined = _union_with_side(
        strict=strict.selectExpr(*PANEL_KEY, f"{null_count_sql} AS nulls"),
        lenient=lenient.selectExpr(*PANEL_KEY, f"{null_count_sql} AS nulls"),
    )
    counts = combined.groupBy(*PANEL_KEY).agg(
        *named_columns(
            strict_rows="count_if(side = 'strict')",
            lenient_rows="count_if(side = 'lenient')",
            strict_nulls="sum(if(side = 'strict', nulls, 0))",
            lenient_nulls="sum(if(side = 'lenient', nulls, 0))",
        )
    )
    return counts.filter("strict_rows <> lenient_rows OR strict_nulls <> lenient_nulls")


def find_restatements(
    before: DataFrame, after: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Return the hospital-years that were 'added', 'removed' or 'restated' between two panels.

    A year is restated if its row count changed, or its charges changed by more than `tolerance`.
    """
    combined = _union_with_side(
        before=before.select(*PANEL_KEY, "tot_charges"),
        after=after.select(*PANEL_KEY, "tot_charges"),
    )
    measures = {
        "rows_before": "count_if(side = 'before')",
        "rows_after": "count_if(side = 'after')",
        "charges_before": "sum(tot_charges) FILTER (WHERE side = 'before')",
        "charges_after": "sum(tot_charges) FILTER (WHERE side = 'after')",
    }
    change_type_sql = f"""
        CASE WHEN rows_before = 0 THEN 'added'
             WHEN rows_after = 0 THEN 'removed'
             WHEN rows_before <> rows_after
               OR isnull(charges_before) <> isnull(charges_after)
               OR abs(charges_before - charges_after) > {float(tolerance)} THEN 'restated' END
    """
    return (
        combined.groupBy(*PANEL_KEY)
        .agg(*named_columns(**measures))
        .selectExpr(*PANEL_KEY, f"{change_type_sql} AS change", *measures)
        .filter("change IS NOT NULL")
    )


def find_cross_form_filings(reports: DataFrame) -> DataFrame:
    """Return the hospital-years filed on both form versions, with the number of shared periods."""
    period_counts = (
        reports.dropna(subset=list(HOSPITAL_YEAR_KEY))
        .groupBy(*HOSPITAL_YEAR_KEY, "fy_start", "fy_end")
        .agg(
            *named_columns(
                on_1996=f"count_if(form_version = '{FORM_1996.version}')",
                on_2010=f"count_if(form_version = '{FORM_2010.version}')",
            )
        )
    )
    year_counts = period_counts.groupBy(*HOSPITAL_YEAR_KEY).agg(
        *named_columns(
            reports_1996="sum(on_1996)",
            reports_2010="sum(on_2010)",
            shared_periods="count_if(fy_start IS NOT NULL AND on_1996 > 0 AND on_2010 > 0)",
        )
    )
    return year_counts.filter("reports_1996 > 0 AND reports_2010 > 0")


def find_fiscal_period_breaks(reports: DataFrame) -> DataFrame:
    """Return the periods with a gap, overlap or change of end month from the hospital's previous one.

    Each hospital's distinct periods are ordered by end date, then by start date. Collecting the
    start dates per end date first bounds every array and window partition to one entry per
    calendar day, regardless of how many reports the hospital files.
    """
    provider_window = Window.partitionBy("provider_number").orderBy("fy_end")
    starts_by_end_date = (
        reports.filter("provider_number IS NOT NULL AND fy_start <= fy_end")
        .groupBy("provider_number", "fy_end")
        .agg(F.sort_array(F.collect_set("fy_start")).alias("starts"))
        .withColumn("earlier_end", F.lag("fy_end").over(provider_window))
    )
    periods = starts_by_end_date.selectExpr(
        "provider_number",
        "fy_end",
        "earlier_end",
        "posexplode(starts) AS (place, fy_start)",
    ).selectExpr(
        "provider_number",
        "fy_start",
        "fy_end",
        "if(place = 0, earlier_end, fy_end) AS previous_end",
    )
    return periods.selectExpr(
        "*",
        "datediff(fy_start, previous_end) - 1 AS gap_days",
        "month(fy_end) <> month(previous_end) AS end_month_changed",
    ).filter("gap_days <> 0 OR end_month_changed")
