"""Exact quantiles of low-cardinality values, such as day counts, computed from a histogram instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total non-null counts for :func:`quantile`. Expects one row per group and value."""
    group_window = Window.partitionBy(*keys)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col(count_col)))
    return histogram.withColumns(
        {
            "_up_to": non_null_count.over(group_window.orderBy(value_col)),
            "_of": non_null_count.over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative count reaches ``percent`` percent of the group."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_of") * percent, F.col(value_col))
    )
