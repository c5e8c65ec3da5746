"""Track report history across deliveries using validity intervals instead of full snapshots.

Vintage 0 is the original filings, and vintage n is the state after the n-th delivery date. Each row
is valid from vintage `since` (inclusive) to `until` (exclusive). A hospital-year unaffected by any
delivery has a single interval, so the panel rules resolve it once for all vintages.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.sql import named_columns
from wardledger.operators.joins import lookup_join
from wardledger.schemas import HOSPITAL_YEAR_KEY, REPORT_KEY

VALIDITY_COLUMNS = ("since", "until")


def build_report_intervals(
    original: DataFrame, delivered: DataFrame, delivery_dates: Sequence[datetime.date]
) -> DataFrame:
    """Union the original and delivered reports, marking each row valid until its report's next delivery.

    `delivery_dates` must be in ascending order. `delivered` is read twice.
    """
    vintage = F.array_position(
        F.lit(list(delivery_dates)).cast("array<date>"), F.col("delivered_on")
    )
    updates = delivered.select(*original.columns, vintage.cast("int").alias("since"))
    update_vintages = updates.groupBy(*REPORT_KEY).agg(
        *named_columns(sent="collect_set(since)")
    )
    history = lookup_join(
        original.withColumn("since", F.lit(0)).unionByName(updates),
        update_vintages,
        REPORT_KEY,
    )
    until_sql = f"coalesce(array_min(filter(sent, vintage -> vintage > since)), {len(delivery_dates) + 1})"
    return history.withColumn("until", F.expr(until_sql)).drop("sent")


def split_hospital_year_intervals(reports: DataFrame) -> DataFrame:
    """Split validity intervals at every vintage where the hospital-year's set of reports changes.

    Grouping by hospital-year and interval then gives exactly the reports valid throughout that interval.
    `reports` is read twice.
    """
    aggregates = named_columns(
        cuts="array_sort(array_union(collect_set(since), collect_set(until)))"
    )
    boundaries = reports.groupBy(*HOSPITAL_YEAR_KEY).agg(*aggregates)
    row_boundaries = F.expr("filter(cuts, cut -> cut BETWEEN since AND until)")
    intervals_sql = (
        "transform(slice(cuts, 2, size(cuts)), (cut, at) -> struct(cuts[at], cut))"
    )
    joined = (
        lookup_join(reports, boundaries, HOSPITAL_YEAR_KEY)
        .withColumn("cuts", row_boundaries)
        .drop(*VALIDITY_COLUMNS)
    )
    return joined.select(
        "*", F.inline(F.expr(intervals_sql)).alias(*VALIDITY_COLUMNS)
    ).drop("cuts")


def explode_vintages(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `vintage` in its validity interval."""
    return df.selectExpr("*", "explode(sequence(since, until - 1)) AS vintage").drop(
        *VALIDITY_COLUMNS
    )
