"""Change feed quality: latency metrics and reconciliation against the order export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import seconds_between
from waybill.model.changes import get_latest_changes
from waybill.operators.quantiles import quantile, with_cumulative_counts


def compute_feed_latency(changes: DataFrame) -> DataFrame:
    """Return distinct change counts, duplicate counts and exact delay quantiles (floored minutes) per arrival date."""
    delay = F.floor(seconds_between("commit_ts", "arrived_ts") / 60).alias("delay")
    histogram = changes.groupBy(
        F.col("arrived_ts").cast("date").alias("arrival_date"), delay
    ).agg(F.count("*").alias("rows"), F.count_distinct("change_id").alias("changes"))
    return (
        with_cumulative_counts(histogram, ["arrival_date"], "delay", "changes")
        .groupBy("arrival_date")
        .agg(
            F.sum("changes").alias("changes"),
            F.sum(F.col("rows") - F.col("changes")).alias("resent_rows"),
            quantile("delay", 50).alias("median_delay_minutes"),
            quantile("delay", 99).alias("p99_delay_minutes"),
            F.max("delay").alias("max_delay_minutes"),
        )
    )


def find_export_drift(
    orders: DataFrame, changes: DataFrame, export_day: date
) -> DataFrame:
    """Return orders whose exported row doesn't match their latest change as of the export.

    ``finding`` is "missing" (not in the export), "deleted" (but still exported) or "different" (see
    ``differing_columns``). The export cutoff includes the first second of ``export_day``. Orders with no change
    record by the cutoff can't be compared and are skipped.
    """
    value_columns = [column for column in orders.columns if column != "order_id"]
    exported = orders.select("order_id", F.struct(*value_columns).alias("exported"))
    is_deleted = F.col("is_deleted")
    is_exported = F.isnotnull("exported")
    diff_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.equal_null(name, f"exported.{name}"), name)
            for name in value_columns
        ],
    )
    finding = (
        F.when(is_deleted, F.when(is_exported, "deleted"))
        .when(~is_exported, "missing")
        .when(diff_columns != "", "different")
    )
    return (
        get_latest_changes(
            changes.filter(
                F.col("commit_ts")
                < F.lit(f"{export_day} 00:00:01").cast("timestamp_ntz")
            )
        )
        .join(exported, "order_id", "left")
        .select(
            "order_id",
            F.col("change_id").alias("last_change_id"),
            finding.alias("finding"),
            F.when(is_exported & ~is_deleted, diff_columns).alias("differing_columns"),
        )
        .filter(F.isnotnull("finding"))
    )
