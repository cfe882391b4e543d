"""Incrementally update stored orders from the change feed (CDC), instead of rebuilding them from each export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.model.changes import COMMIT_ORDER, parse_changes
from waybill.model.fields import ORDER_COLUMNS, ORDER_SCHEMA
from waybill.operators.dedupe import first_per_key, latest_row
from waybill.sources.keyed_table import KeyedTable
from waybill.sources.warehouse import MergeReport, Warehouse

VERSION_COLUMNS = {name: f"last_{name}" for name in COMMIT_ORDER}
VERSIONED_ORDER_SCHEMA = (
    f"{ORDER_SCHEMA}, last_change_id bigint, last_commit_ts timestamp_ntz"
)


def to_order_versions(changes: DataFrame) -> DataFrame:
    """Convert each raw change to the versioned order row that would be stored if it were the latest."""
    return parse_changes(changes).withColumnsRenamed(VERSION_COLUMNS).drop("arrived_ts")


class OrderBook:
    """The stored current state of every order.

    Each row records the change that produced it, and deleted orders remain as tombstones hidden from readers. This makes
    late, out-of-order and replayed batches safe: an older change cannot overwrite a newer one or restore a deleted order.
    """

    def __init__(
        self, spark: SparkSession, location: str, expires: bool = False
    ) -> None:
        schema = f"{VERSIONED_ORDER_SCHEMA}, is_deleted boolean"
        self._table = KeyedTable(spark, location, schema, ["order_id"], expires=expires)

    def last_batch(self) -> int:
        """Return the ID of the last merged batch, or -1 if there is none."""
        return self._table.last_batch()

    def seed(self, orders: DataFrame) -> None:
        """Initialize a new order book from silver orders. Seeded rows have no version, so any change supersedes them."""
        self._table.upsert(0, orders.withColumn("is_deleted", F.lit(False)))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply raw changes, by default as the next batch. Only the orders that actually change are written."""
        latest_version = latest_row(self._table.values, list(VERSION_COLUMNS.values()))
        self._table.merge(
            self.last_batch() + 1 if batch_id is None else batch_id,
            to_order_versions(changes),
            latest_version,
        )

    def current(self) -> DataFrame:
        """Return all non-deleted orders, each with the version of its latest change."""
        return _drop_tombstones(self._table.read())

    def movements(self, since: int) -> DataFrame:
        """Return the order states added (sign 1) and retracted (sign -1) from batch ``since`` onward."""
        return _drop_tombstones(self._table.changes(since))


def get_first_inserts(changes: DataFrame) -> DataFrame:
    """Return each order as of its earliest insert in the change feed."""
    inserts = parse_changes(changes.filter(F.col("change_type") == "insert"))
    return first_per_key(
        inserts.select(*COMMIT_ORDER, *ORDER_COLUMNS), ["order_id"]
    ).select(*ORDER_COLUMNS)


def register_orders(
    warehouse: Warehouse, table: str, orders: DataFrame, origin: str
) -> MergeReport:
    """Insert new orders with a non-null ID into ``table``, tagged with ``origin``. Existing rows are never updated."""
    valid_orders = orders.filter(F.isnotnull("order_id")).withColumn(
        "origin", F.lit(origin)
    )
    return warehouse.insert_new(table, valid_orders, ["order_id"])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").drop("is_deleted")
