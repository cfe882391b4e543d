"""Data profiling for raw exports: cast failures, duplicate keys, heavy hitters and column statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import distinct_sketch
from waybill.model.fields import Field
from waybill.operators.joins import lookup
from waybill.operators.stacking import explode_records


def profile_cast_failures(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the source null count, cast failure count and most frequent invalid value for each parsed column."""
    cast_fields = [field for field in fields if field.can_reject]
    cells = raw.select(
        explode_records(
            {
                "column_name": field.source,
                "is_null": F.isnull(field.source),
                "lost": F.when(field.value().isNull(), F.col(field.source)),
            }
            for field in cast_fields
        )
    )
    outcome_counts = cells.groupBy("column_name", "is_null", "lost").agg(
        F.count("*").alias("rows")
    )
    # Placeholder rows ensure every parsed column is reported even when the table is empty.
    placeholders = raw.sparkSession.range(1).select(
        explode_records({"column_name": field.source} for field in cast_fields)
    )
    row_count = F.col("rows")
    is_invalid = F.isnotnull("lost")
    column_stats = (
        outcome_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(F.col("is_null"), row_count)).alias("null_rows"),
            F.sum(F.when(is_invalid, row_count)).alias("invalid_rows"),
            F.min(F.when(is_invalid, F.struct(-row_count, "lost")))["lost"].alias(
                "top_invalid_value"
            ),
            F.max(F.when(is_invalid, row_count)).alias("top_invalid_rows"),
        )
    )
    return column_stats.fillna(0)


def profile_duplicate_keys(raw: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicated non-null key.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """
    value_columns = [column for column in raw.columns if column != key]
    duplicate_keys = (
        raw.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key)
    )
    versions = (
        lookup(raw, duplicate_keys, key, "left_semi")
        .groupBy(raw.columns)
        .agg(F.count("*").alias("_copies"))
    )
    # Wrap values in a struct so that min and max don't skip nulls, and a null differs from any string.
    diff_columns = [
        F.when(F.min(F.struct(column)) != F.max(F.struct(column)), column)
        for column in value_columns
    ]
    return versions.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("copies"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *diff_columns).alias("differing_columns"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile string columns in one pass: exact null count and max length, and distinct count to about 1 percent."""
    statistics = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.max(F.length(column)).alias("max_length"),
            F.least(
                F.hll_sketch_estimate(distinct_sketch(column)), F.count(column)
            ).alias("distinct_values"),
        )
        for column in raw.columns
    ]
    return raw.agg(F.array(*statistics).alias("columns")).select(F.inline("columns"))


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each string column's values that occur in at least ``min_share`` of the rows, with estimated counts.

    A single pass builds a frequent-items sketch per column, avoiding a shuffle by key. The sketches are sized to keep
    the error well under a quarter of ``min_share``: no value that reaches the threshold is missed, and none below half
    of it is reported.
    """
    cutoff = 0.75 * min_share
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(30 / min_share))
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(column), top_k, max_items_tracked
            ).alias("top"),
        )
        for column in columns
    ]
    return (
        raw.agg(F.array(*sketches).alias("columns"), F.count("*").alias("total_rows"))
        .select(F.inline("columns"), "total_rows")
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= cutoff * F.col("total_rows"))
        )
    )
