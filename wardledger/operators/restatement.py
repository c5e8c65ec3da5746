"""Compute upserts for restated and late-arriving reports, and find the affected hospital-years.

A delivery is usually small relative to the saved reports. In that case its keys are broadcast, and
the saved table is scanned but not shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.sql import named_columns
from wardledger.operators.extraction import extract_wide
from wardledger.operators.harmonization import harmonize
from wardledger.operators.joins import broadcast_if_small, lookup_join, semi_join
from wardledger.operators.panel import STRICT_RULES, PanelRules, build_panel
from wardledger.schemas import HOSPITAL_YEAR_KEY, REPORT_KEY
from wardledger.session import run_concurrently
from wardledger.sources.deliveries import parse_delivered_filings
from wardledger.sources.scratch import materialize
from wardledger.sources.variable_map import VariableMap

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"

_DELIVERED_REPORT_KEY = ("delivered_on", *REPORT_KEY)


def delivered_reports(lines: DataFrame, variable_map: VariableMap) -> DataFrame:
    """Parse delivered lines into harmonized reports. Cells join only to headers of the same delivery."""
    reports = harmonize(
        extract_wide(
            parse_delivered_filings(lines), variable_map, _DELIVERED_REPORT_KEY
        )
    )
    return reports.select("delivered_on", *reports.drop("delivered_on").columns)


def to_initial_state(reports: DataFrame) -> DataFrame:
    """Convert harmonized reports to the initial state of a report table, before any delivery."""
    return reports.selectExpr("*", "date(NULL) AS delivered_on", f"'{KEPT}' AS action")


def get_report_upserts(saved: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return all rows of each report's latest delivery, if it is newer than the saved version.

    `action` is 'replaced' if the report existed before any delivery, and 'inserted' otherwise. It
    does not depend on the order in which deliveries are applied.
    """
    latest_deliveries = delivered.groupBy(*REPORT_KEY).agg(
        F.max("delivered_on").alias("latest")
    )
    saved_versions = (
        semi_join(saved, delivered, REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(
            *named_columns(
                held="max(delivered_on)", first_filed=f"bool_or(action <> '{INSERTED}')"
            )
        )
    )
    upsert_keys = (
        latest_deliveries.join(saved_versions, list(REPORT_KEY), "left")
        .filter("held IS NULL OR latest > held")
        .selectExpr(
            *REPORT_KEY,
            "latest AS delivered_on",
            f"if(first_filed, '{REPLACED}', '{INSERTED}') AS action",
        )
    )
    return lookup_join(delivered, upsert_keys, _DELIVERED_REPORT_KEY, "inner")


def get_changes_between(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the rows upserted by deliveries between two snapshots of a report table."""
    existing_keys = (
        earlier.filter("delivered_on IS NOT NULL")
        .select(*_DELIVERED_REPORT_KEY)
        .distinct()
    )
    return lookup_join(
        later.filter("delivered_on IS NOT NULL"),
        existing_keys,
        _DELIVERED_REPORT_KEY,
        "anti",
    )


def get_affected_hospital_years(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new hospital-years of changed reports, since a restatement may change the key."""
    old_keys = semi_join(saved, changes, REPORT_KEY).select(*HOSPITAL_YEAR_KEY)
    return broadcast_if_small(
        old_keys.unionByName(changes.select(*HOSPITAL_YEAR_KEY)).distinct()
    )


def resolve_affected_years(
    reports: DataFrame, affected_keys: DataFrame, rules: PanelRules = STRICT_RULES
) -> DataFrame:
    """Build the panel rows for the affected hospital-years only, scanning the reports once."""
    return build_panel(
        materialize(lookup_join(reports, affected_keys, HOSPITAL_YEAR_KEY, "semi")),
        rules,
    )


def build_affected_panels(
    reports: DataFrame, delivered: DataFrame, rules: PanelRules = STRICT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the panel rows of the affected hospital-years before and after applying the deliveries."""
    spark = reports.sparkSession
    saved, delivered = run_concurrently(
        spark,
        partial(materialize, to_initial_state(reports)),
        partial(materialize, delivered),
    )
    changes = materialize(get_report_upserts(saved, delivered))
    affected = materialize(
        lookup_join(
            saved,
            get_affected_hospital_years(saved, changes),
            HOSPITAL_YEAR_KEY,
            "semi",
        )
    )
    unchanged = lookup_join(
        affected, changes.select(*REPORT_KEY).distinct(), REPORT_KEY, "anti"
    )
    before, after = run_concurrently(
        spark,
        partial(build_panel, affected, rules),
        partial(build_panel, unchanged.unionByName(changes), rules),
    )
    return before, after
