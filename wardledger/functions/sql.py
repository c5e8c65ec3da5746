"""Helpers for building SQL expression strings.

Formulas are more readable as SQL, and a long list of generated aggregates needs one JVM call
per expression instead of one per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return a full-precision SQL double literal. A bare number would be parsed as DECIMAL."""
    return f"double('{float(value)!r}')"


def linear_combination(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build the SQL expression for a weighted sum of the terms."""
    products = [
        f"{double_literal(weight)} * ({term})"
        for weight, term in zip(weights, terms, strict=True)
        if weight != 0
    ]
    return f"({' + '.join(products)})" if products else "0D"


def named_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
