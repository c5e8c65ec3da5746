import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from wardledger.operators.distributions import kernel_density, sample_per_group
from wardledger.operators.joins import join_group_stats, broadcast_if_small
from wardledger.operators.ordering import sort_rows, with_global_index, with_row_number
from wardledger.operators.percentiles import group_percentiles, trim_outliers
from wardledger.sources.inline import create_inline_table

FRACTIONS = {
    "least": 0,
    "p01": 0.01,
    "p25": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "most": 1,
}
PARAMETRIZE_METHODS = pytest.mark.parametrize(
    "limit", [10**6, 0], ids=["one task", "distributed sort"]
)


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE partition coalescing so that groups span multiple tasks even on small inputs."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_grouped_df(spark, groups: dict):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_inline_table(spark, rows, "name STRING, value DOUBLE")


@PARAMETRIZE_METHODS
def test_percentiles_match_numpy(spark, limit):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(18, 2, 2001).tolist(),
        "ties": [7.0] * 900 + rng.integers(-3, 9, 101).astype(float).tolist(),
        "pair": [-1.0, 4.0],
        None: [3.0],
    }
    df = make_grouped_df(spark, {**groups, "empty": [None], "pair": [-1.0, None, 4.0]})
    expected = [
        (name, len(values), *np.quantile(values, list(FRACTIONS.values())).tolist())
        for name, values in groups.items()
    ]
    actual_df = group_percentiles(
        df, "value", FRACTIONS, ["name"], max_distinct_per_task=limit
    )
    assert_same_rows(actual_df, expected, tolerance=1e-13)


@PARAMETRIZE_METHODS
def test_percentiles_without_grouping_keys(spark, limit):
    df = make_grouped_df(spark, {"a": [1.0, 2.0], "b": [4.0, 8.0]})
    actual_df = group_percentiles(
        df, "value", {"median": 0.5}, max_distinct_per_task=limit
    )
    assert_same_rows(actual_df, [(4, 3.0)])


def test_trim_outliers_uses_exclusive_bounds_and_drops_constant_groups(spark):
    groups = {
        "few": [10, 20, 30, 40, None],
        "constant": [5] * 9,
        "on the cut": list(range(101)),
    }
    trimmed_df = trim_outliers(make_grouped_df(spark, groups), "value", ["name"])
    expected = [("few", value, 10.3, 39.7) for value in (20.0, 30.0)]
    expected += [("on the cut", float(value), 1.0, 99.0) for value in range(2, 99)]
    assert_same_rows(trimmed_df, expected)


def test_kernel_density_matches_gaussian_kde_formula(spark):
    values = np.array([0.0] * 300 + [1.0, 2.5, 1000.0])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    expected = []
    for grid_index, x in enumerate(np.linspace(0, 1000, 21).tolist()):
        kernels = np.exp(-(((x - values) / bandwidth) ** 2) / 2) / math.sqrt(
            2 * math.pi
        )
        density = float(kernels.mean() / bandwidth)
        expected.append(("a", grid_index, x, density if density >= 1e-30 else 0.0))
    df = make_grouped_df(
        spark, {"a": [*values, None], "constant": [0.1] * 7, "single": [1.0]}
    )
    assert_same_rows(kernel_density(df, "value", ["name"], points=21), expected)


@pytest.mark.parametrize("limit", [100, 1], ids=["broadcast", "shuffle"])
def test_join_group_stats_supports_broadcast_and_shuffle_joins(spark, limit):
    df = make_grouped_df(spark, {"a": [1, 3], None: [5]})
    counts_df = df.groupBy("name").count()
    joined_df = join_group_stats(df, counts_df, ["name"], max_broadcast_rows=limit)
    assert_same_rows(joined_df, [("a", 1.0, 2), ("a", 3.0, 2), (None, 5.0, 1)])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, settings, capsys, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(10).join(
        broadcast_if_small(spark.range(3), limit), "id", "semi"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 3


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    groups = {
        "hot": [1.0] * 700 + list(map(float, range(300))) + [None],
        None: [2.0, 1.0],
    }
    expected = [
        (name, value, row_number)
        for name, values in groups.items()
        for row_number, value in enumerate(
            sorted(values, key=lambda v: (v is None, v)), start=1
        )
    ]
    assert_same_rows(
        with_row_number(make_grouped_df(spark, groups), ["name"], ["value"], "n"),
        expected,
    )


def test_global_index_handles_empty_dataframe(spark):
    indexed_df, row_count = with_global_index(
        make_grouped_df(spark, {}), ["value"], "position"
    )
    assert (indexed_df.collect(), row_count) == ([], 0)


def test_sort_rows_spreads_equal_keys_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=16).selectExpr("'same' AS key")
    partition_ids = sort_rows(df, ["key"]).selectExpr("spark_partition_id()").collect()
    assert max(Counter(partition_ids).values()) <= 2000


def test_sampling_is_deterministic_and_unbiased_for_duplicate_rows(spark):
    df = make_grouped_df(
        spark, {"large": [0.0] * 3000 + list(map(float, range(1, 3001))), "few": [1, 1]}
    )
    sample_counts = Counter(sample_per_group(df, ["name"], [], size=500).collect())
    resampled_df = sample_per_group(df.repartition(3), ["name"], [], size=500)
    assert Counter(resampled_df.collect()) == sample_counts
    assert sample_counts.total() == 502
    assert sample_counts["few", 1.0] == 2
    assert 200 < sample_counts["large", 0.0] < 300
    assert sample_counts <= Counter(df.collect())


def test_single_task_and_distributed_percentiles_match_exactly(spark):
    rng = np.random.default_rng(2)
    df = make_grouped_df(
        spark, {str(n): rng.lognormal(9, 3, n).tolist() * 2 for n in range(1, 200, 7)}
    )
    fractions = {f"p{percent}": percent / 100 for percent in range(0, 101, 9)}
    single_task_rows, distributed_rows = (
        sorted(
            group_percentiles(
                df, "value", fractions, ["name"], max_distinct_per_task=n
            ).collect()
        )
        for n in (10**6, 0)
    )
    assert single_task_rows == distributed_rows
