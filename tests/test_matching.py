import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.brute_force import Units
from tests.comparing import assert_same_rows
from wardledger.estimators.design import CovariateMoments, Design
from wardledger.estimators.matching import Matching, Metric
from wardledger.estimators.neighbor_join import (
    SearchTolerance,
    find_neighbor_candidates,
)
from wardledger.sources.inline import create_inline_table

WEIGHTS = {
    Metric.INVERSE_VARIANCE: brute_force.inverse_variances,
    Metric.MAHALANOBIS: brute_force.inverse_covariance,
    Metric.MAHALANOBIS_WITHIN_ARMS: brute_force.inverse_arm_covariance,
}


def make_adversarial_units(scenario: str, size: int = 400) -> Units:
    """Generate units for the given nearest-neighbor search edge case."""
    rng = np.random.default_rng(7)
    d = rng.integers(0, 2, size)
    x = rng.normal(size=(size, 2)) @ [[1, 30], [0, 20]]
    if scenario == "lattice":
        x = rng.integers(0, 25, (size, 2)) * [0.1, 7] + [1000, 0]
    elif scenario == "one hot point":
        x[: size // 3] = x[0]
    elif scenario == "outliers":
        x = np.exp(4 * rng.normal(size=(size, 2)))
    elif scenario == "arms apart":
        x[:, 0] += 50 * d
    elif scenario == "rare arm":
        d = (np.arange(size) < 2).astype(int)
    elif scenario == "constant covariate":
        x[:, 0] = 0.1
    elif scenario == "one covariate":
        x = rng.integers(0, 300, (size, 1)).astype(float)
    elif scenario == "five covariates":
        x = rng.normal(size=(size, 5))
    return Units(rng.normal(100, 20, size) + 5 * d + x[:, -1] / x[:, -1].std(), d, x)


def make_units_df_and_design(spark, units: Units, blocks=None):
    covariates = [f"x{index}" for index in range(units.x.shape[1])]
    blocks = blocks or [None] * len(units.y)
    rows = zip(range(len(blocks)), blocks, units.y, units.d, *units.x.T, strict=True)
    schema = "id INT, block STRING, y DOUBLE, arm INT, " + ", ".join(
        f"{x} DOUBLE" for x in covariates
    )
    return create_inline_table(spark, rows, schema), Design(
        "y", "arm", tuple(covariates)
    )


def assert_matches_brute_force(
    matching: Matching, units: Units, sq_distances, neighbors=1
):
    match_weights = brute_force.match_shares(sq_distances, neighbors)
    columns = {
        "id": np.arange(len(match_weights)),
        "matches": (match_weights > 0).sum(axis=1),
        "distance": np.sqrt(sq_distances.min(axis=1)),
        "effect": brute_force.compute_unit_effects(units, match_weights),
        "use_count": match_weights.sum(axis=0),
    }
    rows = zip(*(values.tolist() for values in columns.values()), strict=True)
    assert_same_rows(
        matching.units().select(*columns), [row for row in rows if row[1] > 0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "lattice",
        "one hot point",
        "outliers",
        "arms apart",
        "rare arm",
        "constant covariate",
        "one covariate",
        "five covariates",
    ],
)
def test_matches_and_ties_agree_with_brute_force(spark, name):
    units = make_adversarial_units(name)
    sq_distances = brute_force.squared_distances(
        units, brute_force.inverse_variances(units)
    )
    assert_matches_brute_force(
        Matching(*make_units_df_and_design(spark, units)), units, sq_distances
    )


@pytest.mark.parametrize("name", ["lattice", "rare arm"])
def test_k_nearest_neighbors_agree_with_brute_force(spark, name):
    units = make_adversarial_units(name)
    sq_distances = brute_force.squared_distances(
        units, brute_force.inverse_variances(units)
    )
    assert_matches_brute_force(
        Matching(*make_units_df_and_design(spark, units), neighbors=3),
        units,
        sq_distances,
        3,
    )


def test_matches_only_within_block(spark):
    units = make_adversarial_units("lattice")
    blocks = [
        ("a", "b", None, f"only {arm}")[index % 4] for index, arm in enumerate(units.d)
    ]
    sq_distances = brute_force.squared_distances(
        units, brute_force.inverse_variances(units), blocks
    )
    matching = Matching(
        *make_units_df_and_design(spark, units, blocks), within=["block"]
    )
    assert_matches_brute_force(matching, units, sq_distances)
    assert matching.estimate().first()[:2] == (200, 200)


@pytest.mark.parametrize("metric", Metric)
def test_estimates_agree_with_brute_force(spark, metric):
    units = make_adversarial_units("lattice")
    match_weights = brute_force.match_shares(
        brute_force.squared_distances(units, WEIGHTS[metric](units))
    )
    matching = Matching(*make_units_df_and_design(spark, units), metric)
    assert matching.estimate().first()[2:] == approx(
        brute_force.matching_estimate(units, match_weights)
    )
    expected_adjusted = brute_force.bias_adjusted_estimate(units, match_weights)
    assert matching.conservative_estimate().first() == approx(expected_adjusted)


def test_no_matches_with_single_arm_or_singular_covariance(spark):
    df, design = make_units_df_and_design(spark, make_adversarial_units("lattice", 30))
    single_arm = Matching(df.filter("arm = 1"), design)
    collinear = Matching(df.withColumn("x1", df.x0 * 3 + 1), design, Metric.MAHALANOBIS)
    assert single_arm.units().collect() == []
    assert single_arm.conservative_estimate().first() == (None, None)
    assert collinear.estimate().first() == (0, 30, None, None)


def test_constant_covariate_is_singular_despite_rounding_error_in_mean(spark):
    df, design = make_units_df_and_design(
        spark, make_adversarial_units("constant covariate")
    )
    for num_partitions in (3, 7, 11):
        repartitioned_df = df.repartition(num_partitions)
        moments = CovariateMoments.of(repartitioned_df, design)
        assert Metric.MAHALANOBIS.scaling(repartitioned_df, design, moments) is None
        assert (
            Metric.MAHALANOBIS_WITHIN_ARMS.scaling(repartitioned_df, design, moments)
            is None
        )


def test_bias_adjustment_requires_enough_distinct_matches(spark):
    matching = Matching(
        *make_units_df_and_design(spark, make_adversarial_units("rare arm", 30))
    )
    assert matching.conservative_estimate().first() == (None, None)
    assert matching.conservative_estimate(adjust_bias=False).first().se > 0


@pytest.mark.parametrize("name", ["outliers", "arms apart"])
def test_approximate_matches_are_input_units_within_tolerance(spark, name):
    units = make_adversarial_units(name)
    sq_distances = brute_force.squared_distances(
        units, brute_force.inverse_variances(units)
    )
    matches = (
        Matching(*make_units_df_and_design(spark, units))
        .approximate_matches(SearchTolerance(0.5, 0.05))
        .collect()
    )
    assert sorted(row.id for row in matches) == list(range(400))
    for row in matches:
        match_id = units.y.tolist().index(row.match_y)
        assert (row.match_x0, row.match_x1) == tuple(units.x[match_id])
        assert row.distance == approx(np.sqrt(sq_distances[row.id, match_id]))
        assert row.distance <= 1.5 * np.sqrt(sq_distances[row.id].min()) + 0.05


@pytest.mark.parametrize("name", ["spread", "arms apart"])
def test_low_fan_out_search_has_full_recall_and_few_false_positives(
    spark, settings, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    units = make_adversarial_units(name, 2000)
    points_df = make_units_df_and_design(spark, units)[0].selectExpr(
        "arm", "x0", "x1", "id AS point"
    )
    pairs_df = find_neighbor_candidates(points_df, ["x0", "x1"], max_fan_out=5).select(
        "point", "match"
    )
    candidate_pairs = set(map(tuple, pairs_df.collect()))
    nearest_ids = brute_force.squared_distances(units, np.identity(2)).argmin(axis=1)
    assert candidate_pairs >= set(enumerate(nearest_ids.tolist()))
    assert len(candidate_pairs) < 2100
