"""Collapse consecutive equal values into runs (gaps and islands), for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.operators.ordering import SLICE_COLUMN, assign_range_slices
from waybill.sources.scratch import materialize

MAX_WINDOW_ROWS = 10_000


def collapse_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
    slices: int | None = None,
) -> DataFrame:
    """Return one row per run of consecutive equal ``value_col`` values within a key, treating nulls as equal.

    Duplicate rows count once, and ``order_by`` must have no other ties within a key. The result contains the key, the
    1-based ``run`` number, the value, the ``run_rows`` count, and the first ordering column's value at the start of
    this run (``run_start``) and of the key's next run (``next_start``).

    Most keys fit in one window partition. A key with more than ``max_window_rows`` rows is split into ordered slices
    that are collapsed in parallel and then merged.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_window_rows)
        .select(key)
    )
    hot_keys = materialize(hot_keys, "long-keys")
    if hot_keys.isEmpty():
        return _collapse_small_groups(df, key, order_by, value_col)
    small_group_runs = _collapse_small_groups(
        null_safe_join(df, hot_keys, [key], "left_anti"), key, order_by, value_col
    )
    sliced_df = assign_range_slices(
        null_safe_join(df, hot_keys, [key], "left_semi").distinct(),
        [key, *order_by],
        slices,
    )
    return small_group_runs.unionByName(
        _merge_runs_across_slices(
            _collapse_within_partition(
                sliced_df, [key, SLICE_COLUMN], order_by, value_col
            ),
            key,
            value_col,
        )
    )


def _collapse_small_groups(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate and collapse runs, using a single shuffle by key for both steps."""
    return _collapse_within_partition(
        df.repartition(key).distinct(), [key], order_by, value_col
    )


def _collapse_within_partition(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    is_run_start = ~_same_as_previous(value_col, value_col, window)
    runs = (
        df.withColumn(
            "run",
            F.count_if(is_run_start).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_by, "run", value_col)
        .agg(F.count("*").alias("run_rows"), F.min(order_by[0]).alias("run_start"))
    )
    return runs.withColumn(
        "next_start",
        F.lead("run_start").over(Window.partitionBy(*partition_by).orderBy("run")),
    )


def _merge_runs_across_slices(runs: DataFrame, key: str, value_col: str) -> DataFrame:
    """Renumber per-slice runs within each key, and merge runs that span a slice boundary."""
    slice_stats = runs.groupBy(key, SLICE_COLUMN).agg(
        F.count("*").alias("_runs"),
        F.min_by(value_col, "run").alias("_first"),
        F.max_by(value_col, "run").alias("_last"),
        F.min("run_start").alias("_start"),
    )
    window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    new_run_count = F.col("_runs") - _same_as_previous("_first", "_last", window).cast(
        "int"
    )
    offsets = slice_stats.select(
        key,
        SLICE_COLUMN,
        (F.sum(new_run_count).over(window) - F.col("_runs")).alias("_shift"),
        F.lead("_start").over(window).alias("_next_piece"),
    )
    return (
        null_safe_join(runs, offsets, [key, SLICE_COLUMN])
        .groupBy(key, (F.col("run") + F.col("_shift")).alias("run"), value_col)
        .agg(
            F.sum("run_rows").alias("run_rows"),
            F.min("run_start").alias("run_start"),
            F.max_by(F.coalesce("next_start", "_next_piece"), SLICE_COLUMN).alias(
                "next_start"
            ),
        )
    )


def _same_as_previous(
    current_col: str, previous_col: str, window: WindowSpec
) -> Column:
    return (F.row_number().over(window) > 1) & F.col(current_col).eqNullSafe(
        F.lag(previous_col).over(window)
    )
