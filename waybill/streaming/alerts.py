"""Alerts for late carrier handovers and for orders past their promised delivery date."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.flags import seconds_between
from waybill.model.changes import COMMIT_ORDER, parse_changes
from waybill.model.silver import parse_items
from waybill.operators.joins import null_safe_join, lookup
from waybill.operators.stacking import union_all
from waybill.settings import CANCELED_STATUSES, DELIVERED_STATUS
from waybill.sources.files import StoragePath
from waybill.sources.keyed_table import BATCH_COLUMN, KeyedTable, RowSet
from waybill.sources.scratch import cached
from waybill.streaming.job import StreamJob, upsert_batch


class LateHandoverAlerts(StreamJob):
    """Emits an alert for each supplier shipping limit missed by a carrier handover of the same order.

    Limits and handovers can arrive in any order with unbounded delay, so both are persisted. Each batch joins new
    limits to all handovers of their orders, and new handovers to existing limits, so every pair is emitted once and
    never retracted. Unlike a stream-stream join, this lets Spark split a heavily skewed order across tasks.
    """

    # An event is either a shipping limit or a handover. The other event type's columns are null.
    _EVENT = "order_id string, seller_id string, shipping_limit_ts timestamp_ntz, delivered_carrier_ts timestamp_ntz"

    @cached_property
    def _events(self) -> RowSet:
        return RowSet(
            self.spark,
            f"{self.folder}/events",
            self._EVENT,
            found_by=["order_id"],
            expires=True,
        )

    @cached_property
    def _alerts(self) -> RowSet:
        return RowSet(
            self.spark,
            f"{self.folder}/alerts",
            f"{self._EVENT}, seconds_late bigint",
            expires=True,
        )

    def start(self, raw_items: DataFrame, changes: DataFrame) -> StreamingQuery:
        """Start the query on streams of raw items and raw order changes."""
        limits = _shipping_limits(parse_items(raw_items))
        handovers = _handovers(parse_changes(changes))
        events = limits.unionByName(handovers, allowMissingColumns=True).filter(
            F.isnotnull("order_id")
        )
        return self._launch(events.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        self._events.add(batch_id, events)
        with cached(
            self._events.related(self._events.changes(batch_id))
        ) as related_events:
            self._alerts.upsert(
                batch_id,
                new_late_handovers(related_events, F.col(BATCH_COLUMN) >= batch_id),
            )


def new_late_handovers(events: DataFrame, is_new: Column) -> DataFrame:
    """Return the late handover alerts for which the shipping limit, the handover or both are new."""
    candidates = _alerting_events(events)
    new_events = candidates.filter(is_new)
    existing_events = candidates.filter(~is_new)
    sides = [(new_events, candidates), (existing_events, new_events)]
    pairs = union_all(
        null_safe_join(_shipping_limits(left), _handovers(right), ["order_id"])
        for left, right in sides
    )
    delay = seconds_between("shipping_limit_ts", "delivered_carrier_ts")
    return pairs.withColumn("seconds_late", delay).filter("seconds_late > 0")


def _shipping_limits(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("shipping_limit_ts")).select(
        "order_id", "seller_id", "shipping_limit_ts"
    )


def _handovers(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("delivered_carrier_ts")).select(
        "order_id", "delivered_carrier_ts"
    )


def _alerting_events(events: DataFrame) -> DataFrame:
    """Keep only events involved in an alert, so on-time orders of any size skip the many-to-many join."""
    order_bounds = events.groupBy("order_id").agg(
        F.min("shipping_limit_ts").alias("first_limit"),
        F.max("delivered_carrier_ts").alias("last_handover"),
    )
    return (
        lookup(
            events,
            order_bounds.filter("last_handover > first_limit"),
            "order_id",
            "inner",
        )
        .filter(
            "shipping_limit_ts < last_handover OR delivered_carrier_ts > first_limit"
        )
        .select(events.columns)
    )


class OverdueOrders(StreamJob):
    """Tracks orders that were still open at the end of their first promised delivery date.

    The event-time clock is the latest commit time in the stream, so an order with no further updates is flagged as soon
    as any change advances the clock past that date. A late-arriving change that closed it on time retracts the alert.
    """

    @cached_property
    def _promises(self) -> KeyedTable:
        schema = "order_id string, promised_date date, closed_ts timestamp_ntz, last_change_date date"
        return self._keyed_table("promises", schema, ["order_id"])

    @cached_property
    def _alerts(self) -> KeyedTable:
        return self._keyed_table(
            "alerts",
            "order_id string, promised_date date, closed_ts timestamp_ntz",
            ["order_id"],
        )

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw order changes. Promised dates already past at commit time are ignored."""
        is_closed = F.col("is_deleted") | F.col("order_status").isin(
            DELIVERED_STATUS, *CANCELED_STATUSES
        )
        estimate = F.when(
            F.isnotnull("estimated_delivery_date"),
            F.struct(*COMMIT_ORDER, "estimated_delivery_date"),
        )
        orders = (
            parse_changes(changes)
            .groupBy("order_id")
            .agg(
                F.min(estimate).alias("promise"),
                F.min(F.when(is_closed, F.col("commit_ts"))).alias("closed_ts"),
                F.max("commit_ts").cast("date").alias("last_change_date"),
            )
        )
        promised_date = F.col("promise.estimated_delivery_date")
        is_valid_promise = F.col("promise.commit_ts").cast("date") <= promised_date
        promises = orders.withColumn(
            "promised_date", F.when(is_valid_promise, promised_date)
        )
        return self._launch(
            promises.writeStream.outputMode("update").foreachBatch(self._apply)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        upsert_batch(self._promises, batch_id, updates)
        orders = self._promises.changes(batch_id).select(self._promises.columns)
        previous_date, as_of_date = self._advance_clock(batch_id, orders)
        if previous_date and as_of_date > previous_date:
            is_newly_past_due = (F.col("promised_date") >= previous_date) & (
                F.col("promised_date") < as_of_date
            )
            orders = orders.union(
                self._promises.read().filter(is_newly_past_due)
            ).distinct()
        with cached(orders):
            self._review(batch_id, orders, as_of_date)

    def _advance_clock(
        self, batch_id: int, changed_orders: DataFrame
    ) -> tuple[date | None, date | None]:
        """Return the event date before and after a batch, writing a ``<batch_id>_<date>`` marker file if it changed."""
        clock_dir = StoragePath(self.spark, self.folder) / "clock"
        markers = (name.split("_") for name in clock_dir.child_names())
        previous_date = max(
            (
                date.fromisoformat(day)
                for batch, day in markers
                if int(batch) < batch_id
            ),
            default=None,
        )
        as_of_date = changed_orders.agg(
            F.greatest(F.max("last_change_date"), F.lit(previous_date))
        ).first()[0]
        if as_of_date != previous_date:
            (clock_dir / f"{batch_id}_{as_of_date}").touch()
        return previous_date, as_of_date

    def _review(
        self, batch_id: int, orders: DataFrame, as_of_date: date | None
    ) -> None:
        """Insert, update or retract the alerts for the given orders."""
        not_closed_in_time = F.isnull("closed_ts") | (
            F.col("closed_ts").cast("date") > F.col("promised_date")
        )
        is_overdue = (
            (F.col("promised_date") < as_of_date) & not_closed_in_time
        ).eqNullSafe(True)
        retractions = self._alerts.matching(orders.filter(~is_overdue)).withColumn(
            "is_withdrawn", F.lit(True)
        )
        alert_updates = orders.filter(is_overdue).unionByName(
            retractions, allowMissingColumns=True
        )
        self._alerts.upsert(batch_id, alert_updates, delete_if=F.col("is_withdrawn"))
