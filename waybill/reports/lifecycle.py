"""Order lifecycle reports. Both take the versioned status history built from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import seconds_between
from waybill.functions.periods import start_of_month
from waybill.operators.quantiles import quantile, with_cumulative_counts
from waybill.operators.stacking import explode_records
from waybill.operators.timeseries import compute_daily_running_totals
from waybill.sources.scratch import materialize


def time_in_status(status_history: DataFrame) -> DataFrame:
    """Compute entry counts, orders still in the status and durations of closed intervals, per status and month.

    Durations are rounded down to whole hours, and their quantiles are exact.
    """
    group_keys = ["order_status", "month"]
    hours = F.floor(seconds_between("valid_from", "valid_to") / 3600).alias("hours")
    histogram = status_history.groupBy(
        "order_status", start_of_month("valid_from").alias("month"), hours
    ).count()
    return (
        with_cumulative_counts(histogram, group_keys, "hours", "count")
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("entered"),
            F.sum(F.when(F.isnull("hours"), F.col("count")).otherwise(0)).alias(
                "still_in_status"
            ),
            quantile("hours", 50).alias("median_hours"),
            quantile("hours", 90).alias("p90_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def daily_status_counts(status_history: DataFrame) -> DataFrame:
    """Count orders per status at the end of each day through the latest change. Zero counts are omitted."""
    events = explode_records(
        [
            {"moved": F.col("valid_from"), "orders": 1},
            {"moved": F.col("valid_to"), "orders": -1},
        ]
    )
    deltas = (
        status_history.select("order_status", events)
        .filter(F.isnotnull("moved"))
        .groupBy("order_status", F.col("moved").cast("date").alias("day"))
        .agg(F.sum("orders").alias("orders"))
    )
    deltas = materialize(deltas, "status-steps")
    end_date_padding = deltas.select(
        "order_status", deltas.select(F.max("day")).scalar(), F.lit(0)
    )
    return compute_daily_running_totals(
        deltas.union(end_date_padding), ["order_status"], "day"
    ).filter("orders > 0")
