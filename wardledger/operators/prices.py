"""Derive hospital prices, penalty flags and bed-size quartiles, and build the analysis sample."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.sql import double_literal, named_columns
from wardledger.operators.features import one_hot
from wardledger.operators.percentiles import with_group_percentiles

STUDY_YEARS = range(2008, 2016)
# The first year with penalties.
SAMPLE_YEAR = 2012

PRICE_INPUTS = (
    "beds",
    "tot_charges",
    "tot_discounts",
    "ip_charges",
    "icu_charges",
    "ancillary_charges",
    "tot_discharges",
    "mcare_discharges",
    "tot_mcare_payment",
    "hvbp_payment",
    "hrrp_payment",
)

QUARTILES = (1, 2, 3, 4)
QUARTILE_CUTS = {"beds_q1": 0.25, "beds_q2": 0.5, "beds_q3": 0.75, "beds_q4": 1.0}
QUARTILE_DUMMIES = tuple(f"bed_size{quartile}" for quartile in QUARTILES)
SAMPLE_COLUMNS = ("provider_number", "beds", "mcare_discharges", "price", "penalty")

# Averaged discharges have floating-point error, which must not push a row over the threshold.
_DISCHARGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PriceLimits:
    """Exclusive thresholds for a valid price: minimum discharges, maximum price and minimum beds."""

    min_discharges: float = 100
    max_price: float = 100_000
    min_beds: float = 30

    def filters(self) -> dict[str, str]:
        """Return the SQL predicates that a valid row must satisfy, keyed by rejection reason."""
        discharge_threshold = self.min_discharges + _DISCHARGE_TOLERANCE
        return {
            "few_discharges": f"price_denom > {double_literal(discharge_threshold)}",
            "no_revenue": "price_num > 0",
            "high_price": f"price < {double_literal(self.max_price)}",
            "few_beds": f"beds > {double_literal(self.min_beds)}",
        }


STUDY_LIMITS = PriceLimits()


def estimate_price(panel: DataFrame) -> DataFrame:
    """Add `price`, the revenue per non-Medicare discharge, and its intermediate columns.

    Revenue is inpatient list charges after the hospital's overall discount, minus Medicare
    payments. The price is null if any input is null or a divisor is zero.
    """
    discount_factor = "(1 - try_divide(tot_discounts, tot_charges))"
    inpatient_charges = "(ip_charges + icu_charges + ancillary_charges)"
    with_components = panel.selectExpr(
        "*",
        f"{discount_factor} AS discount_factor",
        f"{inpatient_charges} * {discount_factor} - tot_mcare_payment AS price_num",
        "tot_discharges - mcare_discharges AS price_denom",
    )
    return with_components.selectExpr(
        "*", "try_divide(price_num, price_denom) AS price"
    )


def with_penalty_flags(panel: DataFrame) -> DataFrame:
    """Add `hrrp_penalty` for any readmission penalty, and `penalty` for a net loss across HVBP and HRRP."""
    hrrp_reduction = "abs(coalesce(hrrp_payment, 0))"
    return panel.selectExpr(
        "*",
        f"int({hrrp_reduction} > 0) AS hrrp_penalty",
        f"int(coalesce(hvbp_payment, 0) - {hrrp_reduction} < 0) AS penalty",
    )


def filter_valid_prices(
    panel: DataFrame, limits: PriceLimits = STUDY_LIMITS
) -> DataFrame:
    """Return the panel rows with a valid price, adding the price and penalty flag columns."""
    return with_penalty_flags(
        estimate_price(panel).filter(" AND ".join(limits.filters().values()))
    )


def filter_attrition(panel: DataFrame, limits: PriceLimits = STUDY_LIMITS) -> DataFrame:
    """Return the count and share of panel rows removed by each price filter, per year."""
    when_clauses = [
        f"WHEN NOT {predicate} THEN '{reason}'"
        for reason, predicate in limits.filters().items()
    ]
    outcome_sql = f"""
        CASE WHEN price_num IS NULL OR price_denom IS NULL OR beds IS NULL THEN 'missing'
             {" ".join(when_clauses)}
             ELSE 'kept' END
    """
    outcomes = estimate_price(panel).withColumn("outcome", F.expr(outcome_sql))
    counts = outcomes.groupBy("year", "outcome").agg(*named_columns(n="count(*)"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("year"))
    )


def penalty_share_by_year(prices: DataFrame) -> DataFrame:
    """Return the shares of hospitals with a net penalty and with a readmission penalty, per year."""
    shares = named_columns(
        n="count(*)", penalty_share="avg(penalty)", hrrp_share="avg(hrrp_penalty)"
    )
    return prices.groupBy("year").agg(*shares)


def with_bed_quartile(
    prices: DataFrame, by: Sequence[str] = ("year",), *, drop_largest: bool = False
) -> DataFrame:
    """Add the group's quartile cut points and `bed_quart`, which is null for unassigned rows.

    The study defines the top quartile as strictly above the third cut point, so a hospital exactly
    on it is unassigned. With `drop_largest`, the group's largest hospitals are also unassigned.
    """
    upper_bound_sql = "beds < beds_q4" if drop_largest else "true"
    quartile_sql = f"""
        CASE WHEN beds < beds_q1 THEN 1
             WHEN beds < beds_q2 THEN 2
             WHEN beds < beds_q3 THEN 3
             WHEN beds > beds_q3 AND {upper_bound_sql} THEN 4 END
    """
    with_cut_points = with_group_percentiles(prices, "beds", QUARTILE_CUTS, by)
    return with_cut_points.withColumn("bed_quart", F.expr(quartile_sql))


def quartile_cuts(prices: DataFrame) -> DataFrame:
    """Return the bed-size cut points and the number of hospitals exactly on the third, per year."""
    counts = named_columns(n="count(*)", rows_at_q3="count_if(beds = beds_q3)")
    year_stats = with_bed_quartile(prices).groupBy("year", *QUARTILE_CUTS).agg(*counts)
    return year_stats.select("year", "n", *QUARTILE_CUTS, "rows_at_q3")


def analysis_sample(
    panel: DataFrame,
    year: int = SAMPLE_YEAR,
    *,
    drop_largest: bool = False,
    limits: PriceLimits = STUDY_LIMITS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build the input to all estimators: one year's hospitals with price, penalty and bed quartile.

    Quartiles are computed over that year's rows with a valid price. `keep` lists extra panel columns
    to include. The sample is a filter on the panel, so the panel should be saved or materialized.
    """
    prices = filter_valid_prices(panel.filter(F.col("year") == year), limits).select(
        *SAMPLE_COLUMNS, *keep
    )
    with_quartiles = with_bed_quartile(prices, by=(), drop_largest=drop_largest)
    sample = with_quartiles.filter("bed_quart IS NOT NULL").drop(*QUARTILE_CUTS)
    return one_hot(
        sample, "bed_quart", dict(zip(QUARTILE_DUMMIES, QUARTILES, strict=True))
    )


def mean_price(sample: DataFrame, *by: str) -> DataFrame:
    """Return the hospital count and unweighted mean price per group."""
    return sample.groupBy(*by).agg(
        *named_columns(n="count(*)", mean_price="avg(price)")
    )


def price_pivot(sample: DataFrame) -> DataFrame:
    """Return the mean price per bed quartile, pivoted by penalty status. An empty arm gives null."""
    means = {
        f"price_{arm}": f"avg(price) FILTER (WHERE penalty = {arm})" for arm in (0, 1)
    }
    return sample.groupBy("bed_quart").agg(*named_columns(**means))
