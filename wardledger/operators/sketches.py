"""Single-pass approximations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.parsing import to_measure
from wardledger.functions.sql import named_columns, quoted
from wardledger.schemas import HOSPITAL_YEAR_KEY

# 2^14 registers give distinct counts a standard error under 1%, in at most 16 KB per group.
_HLL_LG_CONFIG_K = 14
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def _hll_sketch_sql(*columns: str) -> str:
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_HLL_LG_CONFIG_K})"


def _approx_percentiles_sql(column: str, accuracy: int) -> dict[str, str]:
    fractions = ", ".join(f"{fraction}D" for fraction in _PERCENTILES.values())
    percentiles_sql = (
        f"percentile_approx({quoted(column)}, array({fractions}), {accuracy:d})"
    )
    return {
        name: f"{percentiles_sql}[{index}]" for index, name in enumerate(_PERCENTILES)
    }


def approx_distinct_providers(reports: DataFrame) -> DataFrame:
    """Return each fiscal year's exact report count and approximate yearly and cumulative provider counts."""
    yearly_sketches = (
        reports.dropna(subset=list(HOSPITAL_YEAR_KEY))
        .groupBy("fyear")
        .agg(
            *named_columns(
                reports="count(*)", sketch=_hll_sketch_sql("provider_number")
            )
        )
    )
    # The unpartitioned window is safe because its input is one sketch per year, not the report rows.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("fyear"))
    return yearly_sketches.select(
        "fyear",
        "reports",
        F.hll_sketch_estimate("sketch").alias("providers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("providers_to_date"),
    )


def approx_percentiles(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Return each group's count `n`, and `p01`, `p50` and `p99` with rank error at most n / accuracy."""
    aggregates = named_columns(
        n="count(*)", **_approx_percentiles_sql(column, accuracy)
    )
    return df.dropna(subset=column).groupBy(*by).agg(*aggregates)


def approx_worksheet_profile(
    numeric_cells: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Return the valid value count and approximate report count and percentiles per form and worksheet."""
    values = numeric_cells.withColumn("value", to_measure("itm_val_num"))
    report_sketch_sql = f"{_hll_sketch_sql('folder_year', 'rpt_rec_num')} FILTER (WHERE value IS NOT NULL)"
    worksheet_stats = values.groupBy("form_version", "wksht_cd").agg(
        *named_columns(
            n="count(value)",
            reports=f"hll_sketch_estimate({report_sketch_sql})",
            **_approx_percentiles_sql("value", accuracy),
        )
    )
    return worksheet_stats.filter("n > 0")
