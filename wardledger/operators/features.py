"""Regression features: one-hot indicators, mean-centered columns and treatment interactions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import join_group_stats


def one_hot(df: DataFrame, column: str, levels: Mapping[str, Any]) -> DataFrame:
    """Add a 0/1 column for each named level. Omit a level to make it the reference category."""
    value = F.col(column)
    return df.withColumns(
        {name: (value == level).cast("int") for name, level in levels.items()}
    )


def center_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add mean-centered columns; `columns` maps each output name to its source column."""
    means = df.agg(*[F.avg(source).alias(name) for name, source in columns.items()])
    return join_group_stats(df, means).withColumns(
        {name: F.col(source) - F.col(name) for name, source in columns.items()}
    )


def add_treatment_interactions(
    df: DataFrame, treatment_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add interaction terms equal to the source column for treated rows and 0 otherwise.

    `columns` maps each output name to its source column. With centered sources, the regression
    coefficient on the treatment itself is the average treatment effect.
    """
    is_untreated = F.col(treatment_col) == 0
    return df.withColumns(
        {
            name: F.when(is_untreated, 0.0).otherwise(
                F.col(treatment_col) * F.col(source)
            )
            for name, source in columns.items()
        }
    )
