"""Row numbers and running totals over a global ordering, without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName
from waybill.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int | None = None
) -> DataFrame:
    """Range-partition into slices of similar size and add an ascending slice ID. By default Spark picks the count.

    Range boundaries are sampled, so the result is materialized to keep them stable across readers and task retries.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()),
        "ordered-slices",
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amount_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position``, plus the exclusive running ``total_before`` and ``grand_total`` of a non-null amount.

    ``order_by`` must have no ties. Each slice is summed independently, then offset by the preceding slices. Only those
    offsets, one row per shuffle partition, pass through a single task and are broadcast.
    """
    sliced_df = assign_range_slices(df, order_by, num_slices)
    slice_totals = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount")
    )
    slice_window = Window.orderBy(SLICE_COLUMN)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        SLICE_COLUMN,
        F.zeroifnull(F.sum("_rows").over(preceding_slices)).alias("_rows_before"),
        F.zeroifnull(F.sum("_amount").over(preceding_slices)).alias("_amount_before"),
        F.sum("_amount").over(all_slices).alias("grand_total"),
    )
    row_window = Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        "position": F.col("_rows_before") + F.row_number().over(row_window),
        "total_before": F.col("_amount_before")
        + F.zeroifnull(F.sum(amount_col).over(preceding_rows)),
    }
    return (
        sliced_df.join(F.broadcast(offsets), SLICE_COLUMN)
        .withColumns(totals)
        .drop(SLICE_COLUMN, "_rows_before", "_amount_before")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in every map task before the shuffle, so no task has to receive an entire large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
