"""Date spines and gap filling for multiple daily time series.

Every window here runs over at most one row per series and day, so partition size is bounded by the date range
regardless of how many source rows a series has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_spine(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per series and day, from the series' first observation to its last."""
    date_ranges = df.groupBy(*keys).agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("_days")
    )
    return date_ranges.select(*keys, F.explode("_days").alias(date_col))


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Forward-fill the last known value for every day in each series' date range.

    Null and NaN values count as missing. If a day has several values, the maximum is used. ``is_filled`` flags
    days with no observed value.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    observed_df = df.groupBy(*keys, date_col).agg(
        F.max(F.when(~F.isnan(value_col), F.col(value_col))).alias("_own")
    )
    date_ranges = observed_df.filter(F.isnotnull(date_col)).withColumns(
        {
            value_col: F.last("_own", ignorenulls=True).over(window),
            "_days": _days_until_next(date_col, window),
        }
    )
    daily_df = date_ranges.withColumn("_day", F.explode("_days"))
    is_filled = F.isnull("_own") | (F.col("_day") > F.col(date_col))
    return daily_df.select(
        F.col("_day").alias(date_col), *keys, value_col, is_filled.alias("is_filled")
    )


def compute_daily_running_totals(
    deltas: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Accumulate dated deltas into running totals for every day from a series' first delta to its last.

    Each column other than the keys and the date holds the deltas of one metric. An interval needs only two deltas
    regardless of its length, and daily rows are generated only after the deltas are summed.
    """
    metric_cols = [
        name for name in deltas.columns if name != date_col and name not in keys
    ]
    window = Window.partitionBy(*keys).orderBy(date_col)
    net_deltas = deltas.groupBy(*keys, date_col).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    date_ranges = net_deltas.select(
        *keys,
        _days_until_next(date_col, window).alias("_days"),
        *[F.sum(name).over(window).alias(name) for name in metric_cols]
    )
    return date_ranges.select(*keys, F.explode("_days").alias(date_col), *metric_cols)


def _days_until_next(date_col: str, window: WindowSpec) -> Column:
    return F.sequence(
        date_col, F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), date_col)
    )
