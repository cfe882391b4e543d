"""Current order state and weekly KPIs, derived from the CDC stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.measures import MEAN_PLACES, rounded_ratio
from waybill.model.facts import with_delivery_metrics
from waybill.model.kpis import purchase_week
from waybill.operators.dedupe import latest_per_key
from waybill.plans.order_book import (
    VERSION_COLUMNS,
    VERSIONED_ORDER_SCHEMA,
    OrderBook,
    to_order_versions,
)
from waybill.sources.keyed_table import KeyedTable
from waybill.streaming.job import StreamJob
from waybill.streaming.totals import RunningTotals


class LiveOrders(StreamJob):
    """Maintains a table with the latest version of each non-deleted order.

    The state store holds each order's latest change, including deletes, so a batch never has to read the table.
    """

    @cached_property
    def _orders(self) -> KeyedTable:
        return self._keyed_table("orders", VERSIONED_ORDER_SCHEMA, ["order_id"])

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw order changes."""
        latest_versions = latest_per_key(
            to_order_versions(changes), ["order_id"], list(VERSION_COLUMNS.values())
        )
        return self._mirror(
            latest_versions, self._orders, delete_if=F.col("is_deleted")
        )

    def result(self) -> DataFrame:
        return self._orders.read()


class WeeklyCustomerKpis(StreamJob):
    """Maintains weekly order, cancellation and on-time delivery KPIs, counting each order once in its current state.

    A change retracts the order's previous contribution, even from a different week. Streaming aggregations don't
    support retractions, so each batch is merged into an ``OrderBook`` whose changelog then updates the weekly totals.
    """

    @cached_property
    def _book(self) -> OrderBook:
        return OrderBook(self.spark, f"{self.folder}/orders", expires=True)

    @cached_property
    def _weeks(self) -> RunningTotals:
        measures = dict.fromkeys(
            ["is_canceled", "delivery_on_time", "lead_time_days"], "bigint"
        )
        return RunningTotals(
            self.spark, f"{self.folder}/weeks", {"week_start": "date"}, measures
        )

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw order changes. The KPIs exclude orders without a purchase date."""
        return self._launch(changes.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        return self._weeks.read().select(
            "week_start",
            F.col("rows").alias("orders"),
            rounded_ratio("is_canceled_sum", "is_canceled_count").alias(
                "cancellation_rate"
            ),
            rounded_ratio("delivery_on_time_sum", "delivery_on_time_count").alias(
                "customer_otd"
            ),
            (F.col("delivery_on_time_count") - F.col("delivery_on_time_sum")).alias(
                "late_orders"
            ),
            rounded_ratio(
                "lead_time_days_sum", "lead_time_days_count", MEAN_PLACES
            ).alias("avg_lead_time_days"),
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._book.merge(changes, batch_id)
        changelog = with_delivery_metrics(self._book.movements(batch_id)).filter(
            F.isnotnull("purchase_date")
        )
        self._weeks.adjust(batch_id, changelog.select("*", purchase_week()))
