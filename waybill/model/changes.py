"""Order change data capture (CDC). Each event contains the full order record, and the latest commit takes precedence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.model.fields import ORDER_COLUMNS, ORDER_FIELDS, cast_fields
from waybill.operators.dedupe import latest_per_key
from waybill.operators.runs import collapse_runs

# Sort key for an order's change events. Events are sequenced by commit order, never by arrival order.
COMMIT_ORDER = ("commit_ts", "change_id")

DELETED_STATUS = "deleted"


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse change events into the silver order columns and add an ``is_deleted`` flag."""
    is_deleted = (F.col("change_type") == "delete").alias("is_deleted")
    return changes.select(
        *cast_fields(ORDER_FIELDS), "change_id", "commit_ts", "arrived_ts", is_deleted
    )


def get_latest_changes(changes: DataFrame, before: date | None = None) -> DataFrame:
    """Return the latest change per order, including deletes. ``before`` is an exclusive cutoff on the commit date."""
    committed = (
        changes.filter(F.col("commit_ts").cast("date") < before) if before else changes
    )
    return latest_per_key(
        parse_changes(committed).drop("arrived_ts"), ["order_id"], COMMIT_ORDER
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the silver orders. A change always takes precedence over the exported row."""
    latest_changes = get_latest_changes(changes)
    unchanged_orders = orders.join(latest_changes, "order_id", "left_anti")
    return unchanged_orders.unionByName(
        latest_changes.filter("NOT is_deleted").select(*ORDER_COLUMNS)
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses. Consecutive changes with the same status form one version."""
    status = (
        F.when(F.col("is_deleted"), DELETED_STATUS)
        .otherwise(F.col("order_status"))
        .alias("order_status")
    )
    events = parse_changes(changes).select("order_id", *COMMIT_ORDER, status)
    return collapse_runs(events, "order_id", COMMIT_ORDER, "order_status").select(
        "order_id",
        F.col("run").cast("int").alias("version"),
        "order_status",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.isnull("next_start").alias("is_current"),
        F.col("run_rows").alias("changes"),
    )
