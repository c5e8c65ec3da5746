"""Treatment effects by nearest-neighbour matching on numeric covariates, with replacement and ties.

Units in the same arm with identical covariates form a covariate pattern and share the same matches.
Matching runs on these deduplicated patterns, so duplicate units add no cost to the search.
"""

from collections.abc import Sequence
from enum import Enum
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.estimators.design import (
    ARMS,
    CONTROL,
    TREATED,
    CovariateMoments,
    Design,
)
from wardledger.estimators.linalg import orthonormalize
from wardledger.estimators.neighbor_join import (
    EXACT_SEARCH,
    SearchTolerance,
    find_neighbor_candidates,
)
from wardledger.functions.sql import (
    double_literal,
    linear_combination,
    named_columns,
    quoted,
)
from wardledger.operators.joins import lookup_join
from wardledger.sources.inline import create_inline_table
from wardledger.sources.scratch import materialize

# Relative tolerance within which squared distances are treated as ties.
TIE_TOLERANCE = 1e-9


class Metric(Enum):
    """Distance metric that determines how covariate differences are weighted."""

    INVERSE_VARIANCE = (
        "each over its sample variance; a constant covariate adds nothing"
    )
    MAHALANOBIS = "by the inverse of the whole sample's covariance matrix"
    MAHALANOBIS_WITHIN_ARMS = (
        "by the inverse of the mean of the two arms' covariance matrices"
    )

    def scaling(
        self, units_df: DataFrame, design: Design, moments: CovariateMoments
    ) -> np.ndarray | None:
        """Return the linear transform that makes this metric Euclidean, or None if singular."""
        if self is Metric.INVERSE_VARIANCE:
            stddev = np.sqrt(np.diag(moments.covariance))
            return np.diag(
                np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
            )
        if self is Metric.MAHALANOBIS:
            intercepts = ["1D"]
            weight = double_literal(1 / max(moments.n - 1, 1))
        else:
            intercepts = [f"double({design.arm} = {arm})" for arm in ARMS]
            weight = linear_combination(0.5 / moments.counts.clip(min=1), intercepts)
        # The covariate block of the inverse Gram matrix is the inverse covariance matrix.
        fit = orthonormalize(units_df, [*intercepts, *design.xs], weight)
        return fit and np.linalg.qr(fit[0].transform[:, len(intercepts) :], mode="r")


class Matching:
    """Match each unit to its nearest neighbours in the opposite arm and estimate treatment effects.

    Each unit gets at least `neighbors` matches if the opposite arm has that many, plus any ties
    with the farthest match. `within` lists columns that must match exactly. A unit is unmatched if
    one of those columns is null, if the opposite arm has no candidates, or if the metric is singular.

    `df` is scanned several times, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        design: Design,
        metric: Metric = Metric.INVERSE_VARIANCE,
        *,
        neighbors: int = 1,
        within: Sequence[str] = (),
    ):
        if not design.covariates:
            raise ValueError("Matching needs at least one covariate")
        self._design = design
        self._neighbors = neighbors
        self._units = design.complete_cases(df)
        self._moments = CovariateMoments.of(self._units, design)
        self._scaling = metric.scaling(self._units, design, self._moments)
        self._blocks = {
            f"block{index}": quoted(name) for index, name in enumerate(within)
        }
        self._xs = {f"x{index}": sql for index, sql in enumerate(design.xs)}
        self._pattern_key = {**self._blocks, "arm": design.arm, **self._xs}

    def _candidates(self, tolerance: SearchTolerance = EXACT_SEARCH) -> DataFrame:
        """Return candidate pattern pairs (`point`, `match`) with their squared distance."""
        scaling, eligible_df = self._scaling, self._units
        if scaling is None:
            scaling, eligible_df = np.identity(len(self._xs)), self._units.filter(
                "false"
            )
        patterns_df = (
            eligible_df.select(*named_columns(**self._pattern_key, y=self._design.y))
            .dropna()
            .groupBy(*self._pattern_key)
            .agg(
                *named_columns(
                    units="count(*)",
                    y_mean="avg(y)",
                    y_var="var_pop(y)",
                    y_min="min(y)",
                )
            )
        )
        centered = self._moments.centered(list(self._xs))
        coords = {
            f"z{index}": linear_combination(row, centered)
            for index, row in enumerate(scaling)
        }
        points_df = patterns_df.select(
            *self._blocks, "arm", *named_columns(**coords, point="struct(*)")
        )
        pairs_df = find_neighbor_candidates(
            points_df,
            list(coords),
            list(self._blocks),
            neighbors=self._neighbors,
            slack=tolerance,
        )
        # Scale the raw differences rather than the points, so rounding does not break ties.
        diffs = [f"point.{x} - match.{x}" for x in self._xs]
        squared_distance = " + ".join(
            f"pow({linear_combination(row, diffs)}, 2)" for row in scaling
        )
        return pairs_df.selectExpr("*", f"{squared_distance} AS squared")

    def _pairs(self) -> DataFrame:
        """Filter candidates to the nearest ones and add `matches`, the unit count per query."""
        query_window = Window.partitionBy("query")
        cumulative_units = F.sum("match.units").over(query_window.orderBy("squared"))
        cutoff = F.min(
            F.when(F.col("reached") >= self._neighbors, F.col("squared"))
        ).over(query_window)
        return (
            self._candidates()
            .withColumn("reached", cumulative_units)
            .withColumn("cutoff", cutoff)
            .filter(
                f"cutoff IS NULL OR squared <= cutoff * {double_literal(1 + TIE_TOLERANCE)}"
            )
            .withColumn("matches", F.sum("match.units").over(query_window))
        )

    @cached_property
    def _patterns(self) -> DataFrame:
        """One row per matched pattern, summarising its matches and its reuse as a match."""

        def mean_over_matches(value: str) -> str:
            return f"sum(match.units / matches * ({value})) FILTER (WHERE seeking)"

        def sum_over_queries(value: str) -> str:
            return (
                f"coalesce(sum(point.units * {value}) FILTER (WHERE NOT seeking), 0D)"
            )

        agg_exprs = {
            "distance": "sqrt(min(squared) FILTER (WHERE seeking))",
            "matches": "max(matches) FILTER (WHERE seeking)",
            "matched_y": mean_over_matches("match.y_mean"),
            "squared_y_gap": mean_over_matches(
                "match.y_var + pow(point.y_mean - match.y_mean, 2)"
            ),
            **{
                f"{x}_gap": mean_over_matches(f"point.{x} - match.{x}")
                for x in self._xs
            },
            "times_used": sum_over_queries("1D"),
            "use_count": sum_over_queries("1D / matches"),
            "squared_shares": sum_over_queries("1D / matches / matches"),
        }
        # Explode each pair into a query row and a match row, so one aggregation covers both sides.
        exploded_df = self._pairs().selectExpr(
            "*", "explode(array(true, false)) AS seeking"
        )
        pattern = F.expr("if(seeking, point, match)").alias("pattern")
        return (
            exploded_df.groupBy(pattern)
            .agg(*named_columns(**agg_exprs))
            .select("pattern.*", *agg_exprs)
        )

    def _onto_units(self, patterns_df: DataFrame, columns: dict[str, str]) -> DataFrame:
        """Evaluate the `columns` SQL expressions per pattern and join them to the matched units."""
        join_keys = {f"_{name}": sql for name, sql in self._pattern_key.items()}
        lookup_keys = {f"_{name}": name for name in self._pattern_key}
        lookup_df = patterns_df.select(*named_columns(**lookup_keys, **columns))
        return lookup_join(
            self._units.select("*", *named_columns(**join_keys)),
            lookup_df,
            list(join_keys),
            "inner",
        ).drop(*join_keys)

    def units(self) -> DataFrame:
        """Return matched units with `distance`, `matches`, `matched_<outcome>`, `use_count`, `effect`.

        `effect` is the treated minus the control outcome, with the counterfactual imputed as the
        mean over matches. `use_count` is the unit's total weight as a match, and averages 1.
        """
        matched_col = f"matched_{self._design.outcome}"
        columns = {
            "distance": "distance",
            "matches": "matches",
            matched_col: "matched_y",
        }
        units_df = self._onto_units(
            self._patterns, {**columns, "use_count": "use_count"}
        )
        observed = self._design.y
        imputed = quoted(matched_col)
        effect = f"if({self._design.arm} = {TREATED}, {observed} - {imputed}, {imputed} - {observed})"
        return units_df.withColumn("effect", F.expr(effect))

    def estimate(self) -> DataFrame:
        """Return one row with `n_matched`, `n_unmatched`, the `ate` over matched units, and `se`.

        The standard error follows Abadie and Imbens (2006) and assumes homoskedastic outcomes.
        """
        patterns_df = self._patterns.selectExpr(
            "*", "(2 * arm - 1) * (y_mean - matched_y) AS effect"
        )
        means_df = patterns_df.agg(
            *named_columns(
                n="coalesce(sum(units), 0)",
                ate=_unit_mean_sql("effect"),
                unit_square=_unit_mean_sql("y_var + effect * effect"),
                pair_square=_unit_mean_sql("y_var + squared_y_gap"),
                reuse=_unit_mean_sql(
                    "use_count * use_count + 2 * use_count - squared_shares"
                ),
            )
        )
        variance = "(unit_square - ate * ate) + reuse * (pair_square - ate * ate) / 2"
        return means_df.selectExpr(
            "n AS n_matched",
            f"{self._moments.n}L - n AS n_unmatched",
            "ate",
            f"if(n > 0, sqrt(greatest({variance}, 0D) / n), NULL) AS se",
        )

    def conservative_estimate(self, *, adjust_bias: bool = True) -> DataFrame:
        """Return one row with `ate` and a conservative `se` based on each arm's effect variance.

        With `adjust_bias`, each effect is corrected for covariate differences from its matches by
        a regression on the units used as matches (Abadie and Imbens, 2011). Both values are null
        if no unit is matched or that regression is singular.
        """
        patterns_df, correction = self._patterns, "0D"
        if adjust_bias:
            patterns_df = materialize(patterns_df)
            slopes = self._outcome_slopes(patterns_df)
            if slopes is None:
                return create_inline_table(
                    patterns_df.sparkSession, [(None, None)], "ate DOUBLE, se DOUBLE"
                )
            diff_cols = [f"{x}_gap" for x in self._xs]
            control_model_bias, treated_model_bias = (
                linear_combination(slopes[arm], diff_cols) for arm in ARMS
            )
            correction = (
                f"if(arm = {CONTROL}, {treated_model_bias}, {control_model_bias})"
            )
        effect = f"(2 * arm - 1) * (y_mean - matched_y - {correction})"
        arm_stats_df = (
            patterns_df.selectExpr("*", f"{effect} AS effect")
            .groupBy("arm")
            .agg(
                *named_columns(
                    n="sum(units)",
                    effect=_unit_mean_sql("effect"),
                    square=_unit_mean_sql("y_var + effect * effect"),
                    squared_weights="sum(units * pow(1 + use_count, 2))",
                )
            )
        )
        variance = "sum(squared_weights * greatest(square - effect * effect, 0D))"
        return arm_stats_df.agg(
            *named_columns(
                ate="sum(n * effect) / sum(n)", se=f"sqrt({variance}) / sum(n)"
            )
        )

    def _outcome_slopes(self, patterns_df: DataFrame) -> dict[int, np.ndarray] | None:
        """Return each arm's outcome regression slopes, weighting units by times used as a match."""
        slopes = {}
        for arm in ARMS:
            arm_df = patterns_df.filter(F.col("arm") == arm)
            fit = orthonormalize(
                arm_df, ["1D", *self._xs], "(units * times_used)", "y_mean"
            )
            if fit is None:
                return None
            basis, coefficients = fit
            slopes[arm] = (coefficients @ basis.transform)[1:]
        return slopes

    def approximate_matches(self, tolerance: SearchTolerance) -> DataFrame:
        """Return the matched units, each paired with a single approximate nearest neighbour.

        Adds the neighbour's covariates and outcome as `match_<name>`, and the exact `distance` to
        it. The search skips ties and candidates that improve on a match by at most `tolerance`.
        """
        nearest = "min(struct(squared, match))"
        nearest_df = (
            self._candidates(tolerance)
            .groupBy("query", "point")
            .agg(
                *named_columns(
                    match=f"{nearest}.match", distance=f"sqrt({nearest}.squared)"
                )
            )
            .select("point.*", "match", "distance")
        )
        source_fields = dict(zip(self._design.covariates, self._xs, strict=True))
        source_fields[self._design.outcome] = "y_min"
        columns = {
            f"match_{name}": f"match.{field}" for name, field in source_fields.items()
        }
        return self._onto_units(nearest_df, {**columns, "distance": "distance"})


def _unit_mean_sql(value: str) -> str:
    """Return SQL for the mean of a per-pattern value, weighted by each pattern's unit count."""
    return f"sum(units * ({value})) / sum(units)"
