import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from wardledger.estimators.fixed_effects import two_way_fixed_effects
from wardledger.queries.statements import load_sql
from wardledger.queries.study import ate_fixed_effects
from wardledger.sources.inline import create_inline_table

SCHEMA = "sales DOUBLE, advertised INT, shop STRING, week INT"


def estimate(spark, rows, **options):
    df = create_inline_table(spark, rows, SCHEMA)
    return two_way_fixed_effects(df, *df.columns, **options)


def fit_with_dummies(rows: list[tuple]) -> tuple:
    """Fit the reference model using a dummy variable for every unit and period."""
    y, treated, unit, period = map(np.array, zip(*rows))
    unit_dummies, period_dummies = (
        (values[:, None] == np.unique(values)) * 1.0 for values in (unit, period)
    )
    dummies = np.hstack([unit_dummies, period_dummies])
    design_matrix = np.column_stack([treated, dummies])
    coefs = np.linalg.lstsq(design_matrix, y)[0]
    treated_resid = treated - dummies @ np.linalg.lstsq(dummies, treated)[0]
    se = np.linalg.norm(
        (treated_resid * (y - design_matrix @ coefs)) @ unit_dummies
    ) / (treated_resid @ treated_resid)
    n_switchers = (
        (treated @ unit_dummies > 0) & ((1 - treated) @ unit_dummies > 0)
    ).sum()
    return (
        len(rows),
        unit_dummies.shape[1],
        int(n_switchers),
        float(coefs[0]),
        float(se),
    )


def test_matches_dummy_regression_with_gaps_duplicates_and_disconnected_periods(spark):
    rng = random.Random(1)
    rows = [(5.0, 1, "alone", 99)]
    for shop in range(60):
        weeks = rng.choices(
            range(1, 6) if shop % 3 else range(10, 13), k=rng.randint(1, 7)
        )
        rows += [
            (rng.gauss(shop + week, 3), rng.randrange(2), str(shop), week)
            for week in weeks
        ]
    rows += rows[:30]
    rows_with_nulls = [
        (None, 1, "1", 1),
        (1.0, None, "1", 1),
        (1.0, 1, None, 1),
        (1.0, 1, "1", None),
    ]
    assert_same_rows(estimate(spark, rows + rows_with_nulls), [fit_with_dummies(rows)])


def test_ate_is_null_when_fixed_effects_absorb_treatment_at_scale(spark):
    df = spark.range(2_000_000).selectExpr(
        "id",
        "double(id % 977) AS sales",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 5000)) AS shop",
        "pmod(xxhash64(id, 1), 7) AS week",
    )
    for treatment, is_identified in [
        ("week > 3", False),
        ("(week > 3) <> (id = 1)", True),
    ]:
        panel_df = df.selectExpr("*", f"{treatment} AS advertised")
        fit = two_way_fixed_effects(
            panel_df, "sales", "advertised", "shop", "week"
        ).first()
        assert fit.n_switchers == 5000
        assert (fit.ate is not None) == (fit.se is not None) == is_identified


def test_empty_input_single_period_and_max_periods_limit(spark):
    assert_same_rows(estimate(spark, []), [(0, 0, 0, None, None)])
    rows = [(1.0, 0, "a", 1), (2.0, 1, "b", 1)]
    assert_same_rows(estimate(spark, rows), [(2, 2, 0, None, None)])
    with pytest.raises(ValueError, match="more than 1"):
        estimate(spark, [*rows, (3.0, 0, "a", 2)], max_periods=1)


def test_query_fits_prices_of_non_null_providers(spark, small_tables):
    prices = connect_duckdb(small_tables).sql(load_sql("estimated_prices"))
    provider_prices = prices.filter("provider_number IS NOT NULL")
    rows = provider_prices.select("price, penalty, provider_number, year").fetchall()
    assert_same_rows(ate_fixed_effects(spark, small_tables), [fit_with_dummies(rows)])
