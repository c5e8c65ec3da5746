"""Test model, approximation and sampling queries against NumPy, using inputs computed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.brute_force import Units
from tests.comparing import assert_same_rows, connect_duckdb
from wardledger.queries import audits, descriptive, quartile_effects, size_effects
from wardledger.queries.statements import load_sql

pytestmark = pytest.mark.usefixtures("shared_panels")


@pytest.fixture(scope="module")
def select(small_tables):
    """Return a function that selects columns from a named SQL query in DuckDB."""
    connection = connect_duckdb(small_tables)
    return lambda columns, query_name, clauses="": connection.sql(
        f"SELECT {columns} FROM ({load_sql(query_name)}) {clauses}"
    ).fetchall()


@pytest.fixture
def run(spark, small_tables):
    return lambda query, **options: query(spark, small_tables, **options).collect()


def load_units(select, covariates: str, query_name: str = "analysis_sample") -> Units:
    rows = np.array(select(f"price, penalty, {covariates}", query_name))
    return Units(rows[:, 0], rows[:, 1], rows[:, 2:])


@pytest.fixture(scope="module")
def units(select) -> Units:
    return load_units(select, "beds, mcare_discharges")


def test_ols_with_quartile_indicators(run, select):
    fit = brute_force.fit_interacted_regression(
        load_units(select, "bed_size1, bed_size2, bed_size3")
    )
    rows = run(quartile_effects.ate_ols)
    assert [row.term for row in rows][:3] == ["intercept", "penalty", "bed_size1"]
    assert np.array([row[1:] for row in rows]) == approx(np.column_stack(fit))


def test_ols_with_continuous_covariates(run, units):
    effect = [values[1] for values in brute_force.fit_interacted_regression(units)]
    assert run(size_effects.ate_ols_continuous) == [approx((len(units.y), *effect))]


def test_propensity_model(run, units):
    estimates, std_errors, _ = brute_force.fit_logit(units)
    terms = ["intercept", "beds", "mcare_discharges"]
    assert_same_rows(
        run(size_effects.propensity_model),
        zip(terms, estimates, std_errors, strict=True),
    )


def test_score_later_years(run, select, units):
    estimates = brute_force.fit_logit(units)[0]
    columns = "provider_number, year, beds, mcare_discharges, penalty"
    scoring_rows = select(columns, "estimated_prices", "WHERE year > 2012")
    expected = [
        (*row, 1 / (1 + math.exp(-estimates @ [1, *row[2:4]]))) for row in scoring_rows
    ]
    assert_same_rows(run(size_effects.score_later_years), expected)


def test_weighted_regressions(run, units):
    weights = brute_force.inverse_propensity_weights(
        units, brute_force.fit_logit(units)[2]
    )
    coefs, classical_se, _ = brute_force.fit_least_squares(
        units.y, units.d, np.sqrt(weights)
    )
    assert run(size_effects.ate_ipw_regression) == [
        approx((len(weights), coefs[1], classical_se[1]))
    ]
    coefs, _, robust_se = brute_force.fit_least_squares(
        units.y, np.column_stack([units.d, units.x]), weights
    )
    assert run(size_effects.ate_doubly_robust) == [
        approx((len(weights), coefs[1], robust_se[1]))
    ]


def test_bias_adjusted_matching(run, units):
    metrics = {
        "inverse_variance": brute_force.inverse_variances(units),
        "mahalanobis": brute_force.inverse_arm_covariance(units),
    }
    expected = []
    for name, metric_weights in metrics.items():
        match_weights = brute_force.match_shares(
            brute_force.squared_distances(units, metric_weights)
        )
        expected.append(
            (name, *brute_force.bias_adjusted_estimate(units, match_weights))
        )
    assert_same_rows(run(size_effects.ate_match_bias_adjusted), expected)


def test_approx_nearest_neighbors_are_within_tolerance(run, select):
    distance_by_price = dict(select("price, distance", "nearest_neighbors"))
    sample = select("penalty, beds, mcare_discharges, price", "analysis_sample")
    rows = run(size_effects.approx_nearest_neighbors)
    assert_same_rows([row[1:5] for row in rows], sample)
    for row in rows:
        price_key = min(
            distance_by_price, key=lambda price, row=row: abs(price - row.price)
        )
        assert row.distance <= 1.09 * distance_by_price[price_key] + 0.009
        assert (
            np.isclose(sample, (1 - row.penalty, *row[5:8]), rtol=1e-12)
            .all(axis=1)
            .any()
        )


def test_bootstrap_se_is_close_to_analytic_se(run, select):
    formula = (
        "sqrt(sum(pow(weight * (price - own_mean), 2) + pow(quartile_effect - tau, 2)))"
    )
    [(n, ate, root_sum_squares)] = select(
        f"count(*), avg(effect), {formula}", "quartile_matches"
    )
    assert run(quartile_effects.ate_bootstrap) == [
        (n, approx(ate), approx(root_sum_squares / n, rel=0.2))
    ]


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_percentiles_are_close(row, values: list[float], rank_error: float) -> None:
    values, n = sorted(values), len(values)
    assert row.n == n
    for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
        min_rank = max(math.floor((quantile - rank_error) * n), 1)
        max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_charge_percentiles(run, select):
    not_null_filter = "WHERE tot_charges IS NOT NULL"
    charges_by_year = group_rows(
        select("year, tot_charges", "panel_snapshot_years", not_null_filter)
    )
    for row in run(descriptive.approx_charge_percentiles):
        assert_percentiles_are_close(row, charges_by_year.pop((row.year,)), 0.001)
    assert not charges_by_year


def test_approx_worksheet_profile(run, select):
    columns = "form_version, wksht_cd, (folder_year, rpt_rec_num, amount)"
    cells_by_worksheet = group_rows(
        select(columns, "numeric_values", "WHERE amount IS NOT NULL")
    )
    for row in run(audits.approx_worksheet_profile):
        cells = cells_by_worksheet.pop(row[:2])
        assert_percentiles_are_close(row, [cell[2] for cell in cells], 0.005)
        assert row.reports == approx(len({cell[:2] for cell in cells}), rel=0.05)
    assert not cells_by_worksheet


def test_approx_distinct_providers(run, select):
    not_null_filter = "WHERE fyear IS NOT NULL AND provider_number IS NOT NULL"
    providers_by_year = group_rows(
        select("fyear, provider_number", "harmonize_reports", not_null_filter)
    )
    cumulative_providers = set()
    for row in sorted(run(descriptive.approx_distinct_providers)):
        providers = providers_by_year.pop((row.fyear,))
        cumulative_providers.update(providers)
        assert row.reports == len(providers)
        assert row[2:] == approx(
            (len(set(providers)), len(cumulative_providers)), rel=0.05
        )
    assert not providers_by_year


def test_sample_plot_points_preserves_yearly_price_distribution(run, select):
    prices_by_year = group_rows(select("year, price", "estimated_prices"))
    points = run(descriptive.sample_plot_points, size=300)
    sample_sizes = Counter((row.year,) for row in points)
    assert sample_sizes == {
        year: min(len(values), 300) for year, values in prices_by_year.items()
    }
    for year, sampled_prices in group_rows(
        (row.year, row.price) for row in points
    ).items():
        ecdfs = [
            np.searchsorted(sorted(v), prices_by_year[year]) / len(v)
            for v in (sampled_prices, prices_by_year[year])
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.08


def test_quarantined_cells_match_audit_findings_for_mapped_cells(run, select):
    mapped_in_study = """
        JOIN variable_map USING (form_version, wksht_cd, line_num, clmn_num{})
        WHERE folder_year BETWEEN if(form_version = 'v1996', 1998, 2010)
                              AND if(form_version = 'v1996', 2011, 2017) AND {}
    """
    distinct_keys = "DISTINCT form_version, folder_year, report, variable_name"
    invalid_cells = select(
        f"{distinct_keys}, 'junk'",
        "invalid_measure_audit",
        mapped_in_study.format("", "mapped"),
    )
    conflicts = select(
        f"{distinct_keys}, 'conflict'",
        "repeated_cell_audit",
        mapped_in_study.format(", cell_source", "conflict"),
    )
    assert {(*row[:4], row.reason) for row in run(audits.quarantined_cells)} == {
        *invalid_cells,
        *conflicts,
    }
