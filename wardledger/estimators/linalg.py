"""Orthonormalization of regressors from their aggregated Gram matrix.

The rounding error of a sum grows with the row count, so a small eigenvalue of the Gram matrix does
not prove collinearity. The rows are therefore projected onto that direction and aggregated again,
which measures it to full relative precision (as in Cholesky QR with reorthogonalization).
Regressors are treated as collinear only if a direction falls below the floating-point precision of
the individual row values, a criterion that is independent of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from wardledger.functions.sql import linear_combination, named_columns

# For a Gram matrix scaled to a unit diagonal, this eigenvalue is far above any summation error.
MIN_STABLE_EIGENVALUE = 1e-3
# A linear combination that cancels to this fraction of its terms keeps about four significant digits.
COLLINEARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class Basis:
    """A basis with axes `transform @ terms`, orthonormal under the row weights once `settled` is true."""

    terms: tuple[str, ...]
    transform: np.ndarray
    settled: bool = False

    @classmethod
    def of(cls, terms: Sequence[str]) -> "Basis":
        """Create the identity basis for the given SQL terms."""
        return cls(tuple(terms), np.identity(len(terms)))

    @property
    def axes(self) -> list[str]:
        """Names of the columns that `project` adds."""
        return [f"_axis{index}" for index in range(len(self.terms))]

    def project(self, df: DataFrame) -> DataFrame:
        """Add one column per axis with each row's coordinate in this basis."""
        axis_exprs = (
            linear_combination(coefficients, self.terms)
            for coefficients in self.transform
        )
        return df.select(
            "*", *named_columns(**dict(zip(self.axes, axis_exprs, strict=True)))
        )

    def sums(self, weight: str) -> dict[str, str]:
        """Return the SQL aggregates over projected rows that `refined` requires."""
        squared_terms = [f"({term}) * ({term})" for term in self.terms]
        return {
            "gram": sum_outer_products(self.axes, weight),
            "norms": sum_terms(squared_terms, weight),
        }

    def refined(
        self, aggregates: Row, vector: np.ndarray, ridge: np.ndarray | float = 0.0
    ) -> tuple["Basis", np.ndarray] | None:
        """Run one reorthogonalization step and return the new basis with `vector` transformed into it.

        `vector` holds sums along the current axes. `ridge` is added to each term's sum of squares.
        Returns None if the terms are collinear.
        """
        gram = (
            symmetric_from_upper_triangle(aggregates.gram, len(self.terms))
            + self.transform * ridge @ self.transform.T
        )
        if not np.isfinite(gram).all() or (np.diag(gram) <= 0).any():
            return None
        scale = np.sqrt(np.diag(gram))
        eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
        whitening = (
            eigenvectors / np.sqrt(eigenvalues.clip(min=MIN_STABLE_EIGENVALUE))
        ).T / scale
        transform = whitening @ self.transform
        if (
            np.abs(transform) @ np.sqrt(np.add(aggregates.norms, ridge))
        ).max() * COLLINEARITY_THRESHOLD > 1:
            return None
        return (
            Basis(self.terms, transform, eigenvalues.min() >= MIN_STABLE_EIGENVALUE),
            whitening @ vector,
        )


def orthonormalize(
    df: DataFrame, terms: Sequence[str], weight: str = "1D", outcome: str = "0D"
) -> tuple[Basis, np.ndarray] | None:
    """Return an orthonormal basis for `terms` and the outcome's least-squares coefficients on it.

    Returns None if the terms are collinear. Takes one pass over `df`, plus one or two more if the
    terms are nearly collinear.
    """
    result = Basis.of(terms), None
    while result and not result[0].settled:
        basis = result[0]
        aggregates = named_columns(
            **basis.sums(weight), along=sum_terms(basis.axes, f"{weight} * {outcome}")
        )
        aggregates = basis.project(df).agg(*aggregates).first()
        result = basis.refined(aggregates, np.array(aggregates.along, dtype=float))
    return result


def sum_outer_products(terms: list[str], weight: str) -> str:
    """Build SQL for the weighted Gram matrix, sum(weight * t * t'), as a flattened upper triangle."""
    index_pairs = zip(*np.triu_indices(len(terms)), strict=True)
    return f"array({', '.join(f'sum({weight} * {terms[i]} * {terms[j]})' for i, j in index_pairs)})"


def sum_terms(terms: list[str], weight: str) -> str:
    """Build SQL for an array with the weighted sum of each term."""
    return f"array({', '.join(f'sum({weight} * {term})' for term in terms)})"


def symmetric_from_upper_triangle(
    upper_triangle: list[float | None], size: int
) -> np.ndarray:
    """Rebuild a symmetric matrix from the flattened upper triangle produced by `sum_outer_products`."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = np.array(upper_triangle, dtype=float)
    return matrix + np.triu(matrix, 1).T
