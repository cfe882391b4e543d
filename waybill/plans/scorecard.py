"""A persisted supplier scorecard, refreshed incrementally by month from the order book."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName
from waybill.functions.periods import start_of_month
from waybill.model import facts, kpis
from waybill.model.marketplace import Marketplace
from waybill.model.rates import with_euro_amounts
from waybill.operators.joins import prefilter_by_keys
from waybill.plans.order_book import OrderBook
from waybill.settings import DEFAULTS, Settings
from waybill.sources.files import TABLE_COMPRESSION, StoragePath
from waybill.sources.inputs import empty_dataframe
from waybill.sources.scratch import cached, materialize, release

log = logging.getLogger(__name__)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The order columns the scorecard needs. Spark can't automatically prune columns when caching a table.
_ORDER_COLUMNS = ("order_id", "purchase_date", "approved_ts", "delivered_carrier_ts")


class StoredScorecard:
    """The supplier scorecard as plain Parquet, partitioned by month so a refresh rewrites only affected partitions."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        self._empty = empty_dataframe(spark, kpis.SCORECARD_SCHEMA)
        self._root = StoragePath(spark, location)
        self._finished_batches = self._root / "_batches"
        self._settings = settings

    def read(self) -> DataFrame:
        """Return one row per supplier and month, using the gold scorecard schema."""
        return (
            self._root.spark.read.schema(self._empty.schema)
            .parquet(self._root.location)
            .select(self._empty.columns)
        )

    def refresh(self, book: OrderBook, market: Marketplace) -> None:
        """Process all batches merged into the order book since the last refresh. The first refresh is a full build.

        Orders come from ``book``; items, reviews and rates come from ``market``. If an order moves between months, both
        are rebuilt. The batch number is checkpointed only after all partitions are written, so the next refresh
        recovers from a missed or interrupted one.
        """
        first = max(map(int, self._finished_batches.child_names()), default=-1) + 1
        last = book.last_batch()
        if first > last:
            return
        months = _collect_month_partitions(book.movements(first), "purchase_ts")
        affected_orders = facts.with_delivery_metrics(
            book.current().filter(_month_partition("purchase_ts").isin(months))
        )
        with cached(affected_orders.select(*_ORDER_COLUMNS)) as orders:
            lines, reviews = (
                prefilter_by_keys(df, orders, ["order_id"])
                for df in (market.lines, market.reviews)
            )
            outcomes = facts.with_complaints(
                orders, reviews, self._settings.complaint_max_score
            )
            item_facts = with_euro_amounts(
                facts.with_order(lines, outcomes, market.layout), market.daily_rates
            )
            scorecard = materialize(
                kpis.supplier_scorecard(item_facts),
                "scorecard-months",
                TABLE_COMPRESSION,
            )
        self._replace_months(months, scorecard)
        release(scorecard)
        (self._finished_batches / str(last)).touch()
        log.info(
            "scorecard: %d months rebuilt for batches %d to %d",
            len(months),
            first,
            last,
        )

    def _replace_months(self, months: set[str], rows: DataFrame) -> None:
        writer = (
            rows.hint("rebalance", "month")
            .write.partitionBy("month")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(
            self._root.location, mode="overwrite", compression=TABLE_COMPRESSION
        )
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for empty_month in months - _collect_month_partitions(rows, "month"):
            self._empty.drop("month").write.parquet(
                (self._root / f"month={empty_month}").location, mode="overwrite"
            )


def _month_partition(day: ColumnOrName) -> Column:
    return F.coalesce(start_of_month(day).cast("string"), F.lit(_NULL_PARTITION))


def _collect_month_partitions(rows: DataFrame, day: str) -> set[str]:
    """Collect the distinct month partition values. The result is small, with at most one value per calendar month."""
    return {
        month for (month,) in rows.select(_month_partition(day)).distinct().collect()
    }
