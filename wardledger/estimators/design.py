"""Estimator specification (outcome, treatment and covariates) and covariate summary statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.sql import double_literal, named_columns, quoted

CONTROL, TREATED = ARMS = (0, 1)

# Variation below this fraction of the mean is treated as floating-point error from averaging a constant.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Design:
    """Outcome, treatment and covariate column names for a table with one row per unit.

    The treatment column must be 0/1 or boolean.
    """

    outcome: str
    treatment: str
    covariates: tuple[str, ...] = ()

    @property
    def y(self) -> str:
        """SQL expression for the outcome."""
        return f"double({quoted(self.outcome)})"

    @property
    def arm(self) -> str:
        """SQL expression for the treatment as 0 or 1."""
        return f"int({quoted(self.treatment)})"

    @property
    def xs(self) -> list[str]:
        """SQL expressions for the covariates."""
        return [f"double({quoted(name)})" for name in self.covariates]

    def complete_cases(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a 0/1 treatment and finite outcome and covariate values."""
        finite_checks = [f"abs({expr}) < double('inf')" for expr in (self.y, *self.xs)]
        return df.filter(
            " AND ".join(
                [f"double({quoted(self.treatment)}) IN (0, 1)", *finite_checks]
            )
        )


@dataclass(frozen=True)
class CovariateMoments:
    """Unit counts, covariate means and population covariance matrices for each treatment arm."""

    counts: np.ndarray
    arm_means: np.ndarray
    arm_covariances: np.ndarray

    @classmethod
    def of(cls, units_df: DataFrame, design: Design) -> "CovariateMoments":
        """Compute the moments of complete cases in one aggregation that collects a row per arm."""
        num_covariates = len(design.covariates)
        covariance_sql = ", ".join(
            f"covar_pop({a}, {b})" for a in design.xs for b in design.xs
        )
        arm_stats_df = units_df.groupBy(F.expr(design.arm).alias("arm")).agg(
            *named_columns(
                n="count(*)",
                means=f"array({', '.join(f'avg({x})' for x in design.xs)})",
                covariances=f"array({covariance_sql})",
            )
        )
        moments = cls(
            np.zeros(2),
            np.zeros((2, num_covariates)),
            np.zeros((2, num_covariates, num_covariates)),
        )
        for row in arm_stats_df.collect():
            covariances = np.reshape(row.covariances, (num_covariates, num_covariates))
            has_variance = np.diag(covariances) > np.square(
                _ROUNDING_TOLERANCE * np.array(row.means)
            )
            moments.counts[row.arm] = row.n
            moments.arm_means[row.arm] = row.means
            moments.arm_covariances[row.arm] = covariances * np.outer(
                has_variance, has_variance
            )
        return moments

    @property
    def n(self) -> int:
        """Total number of units across both arms."""
        return int(self.counts.sum())

    @property
    def has_both_arms(self) -> bool:
        """Whether the control and treated arms are both non-empty."""
        return bool(self.counts.all())

    @property
    def mean(self) -> np.ndarray:
        """Covariate means across both arms."""
        return self.counts @ self.arm_means / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        """Sample covariance matrix of the covariates across both arms."""
        mean_diff = self.arm_means[TREATED] - self.arm_means[CONTROL]
        mean_diff[np.abs(mean_diff) <= _ROUNDING_TOLERANCE * np.abs(self.mean)] = 0
        within_scatter = np.tensordot(self.counts, self.arm_covariances, axes=1)
        between_scatter = (
            np.outer(mean_diff, mean_diff) * self.counts.prod() / max(self.n, 1)
        )
        return (within_scatter + between_scatter) / max(self.n - 1, 1)

    def centered(self, columns: list[str]) -> list[str]:
        """Return SQL for the mean-centered covariates, which keep cross-products well conditioned."""
        return [
            f"({x} - {double_literal(m)})"
            for x, m in zip(columns, self.mean, strict=True)
        ]
