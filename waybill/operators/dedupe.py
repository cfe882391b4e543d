"""Deterministic deduplication by key, independent of input row order.

Rows are selected with an aggregate instead of a window function. Map-side partial aggregation means that even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import materialize


def first_row(columns: Sequence[str]) -> Column:
    """Return an aggregate that selects the first row as a struct, ordered by ``columns`` ascending with nulls last."""
    null_flags = {name: f"_{name}_is_null" for name in columns}
    sort_key = [
        expr
        for name, flag_name in null_flags.items()
        for expr in (F.isnull(name).alias(flag_name), name)
    ]
    return F.min(F.struct(*sort_key)).dropFields(*null_flags.values())


def latest_row(columns: Sequence[str], version_cols: Sequence[str]) -> Column:
    """Return an aggregate that selects the latest row by ``version_cols`` as a struct. Other columns break ties."""
    return F.max(F.struct(*version_cols, *_columns_except(columns, version_cols)))


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted by the non-key columns in schema order. Null keys compare equal."""
    return _select_row_per_key(df, keys, first_row(_columns_except(df.columns, keys)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``version_cols`` values per key. Null keys compare equal."""
    return _select_row_per_key(
        df, keys, latest_row(_columns_except(df.columns, keys), version_cols)
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all but one row for each duplicate key. Null keys compare equal.

    Exact duplicates can only be distinguished by a generated row id. The ids are materialized before use so that a
    task retry cannot assign different ones.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )
    duplicates = null_safe_join(df, duplicate_keys, keys, "left_semi")
    row_id = F.struct(
        F.xxhash64(*df.columns).alias("content"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows_with_ids = materialize(
        duplicates.withColumn("_identity", row_id), "repeated-rows"
    )
    min_row_ids = rows_with_ids.groupBy(*keys).agg(F.min("_identity").alias("_kept"))
    return (
        null_safe_join(rows_with_ids, min_row_ids, keys)
        .filter("_identity != _kept")
        .select(*df.columns)
    )


def _columns_except(columns: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in excluded]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
