"""Weekly supplier revenue from a stream of order items."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions import money
from waybill.model import fields, silver
from waybill.model.kpis import purchase_week
from waybill.model.rates import with_euro_amounts
from waybill.operators.dedupe import first_row
from waybill.operators.joins import lookup
from waybill.sources.keyed_table import KeyedTable
from waybill.streaming.job import StreamJob
from waybill.streaming.totals import RunningTotals

# Maps each revenue column to the item amount column it sums.
REVENUE_MEASURES = {"revenue_brl": "price_brl", "revenue_eur": "price_eur"}

# A century of daily rates takes about a megabyte.
MAX_RATE_DAYS = 36_525


class SupplierRevenue(StreamJob):
    """Aggregates revenue by supplier and purchase week, counting each order line once.

    Conflicting rows for an order line are deduplicated with the same rule as in the silver table. If the preferred row
    arrives after another has been counted, the earlier row is retracted, even if it belongs to a different supplier.
    """

    @cached_property
    def _lines(self) -> KeyedTable:
        return self._keyed_table("lines", fields.ITEM_SCHEMA, fields.ITEM_KEY)

    @cached_property
    def _purchases(self) -> KeyedTable:
        return self._keyed_table(
            "purchases", "order_id string, purchase_date date", ["order_id"]
        )

    @cached_property
    def _weeks(self) -> RunningTotals:
        keys = {"seller_id": "string", "week_start": "date"}
        return RunningTotals(
            self.spark,
            f"{self.folder}/weeks",
            keys,
            dict.fromkeys(REVENUE_MEASURES.values(), money.TOTAL_TYPE),
        )

    def start(
        self, raw_items: DataFrame, orders: DataFrame, daily_rates: DataFrame
    ) -> StreamingQuery:
        """Start the query on a stream of raw items, joined to the ``orders`` and ``daily_rates`` silver tables.

        The first run persists the orders' purchase dates in a lookup table that batches join without shuffling it.
        The rates are broadcast, so they are validated as a single daily series. Restarts must use the same rates.
        """
        row_count, day_count = daily_rates.agg(
            F.count("*"), F.count_distinct("rate_date")
        ).first()
        if row_count > min(day_count, MAX_RATE_DAYS):
            raise ValueError(
                f"the rates must have one row per day for up to {MAX_RATE_DAYS} days, not {row_count} rows"
            )
        self._purchases.upsert(0, silver.purchase_dates(orders).dropna())

        def process_batch(items: DataFrame, batch_id: int) -> None:
            self._lines.merge(
                batch_id, silver.parse_items(items), first_row(self._lines.values)
            )
            changelog = self._lines.changes(batch_id)
            enriched_df = lookup(
                changelog, self._purchases.candidates(changelog), "order_id", "inner"
            )
            self._weeks.adjust(
                batch_id,
                with_euro_amounts(enriched_df, daily_rates).select(
                    "*", purchase_week()
                ),
            )

        return self._launch(raw_items.writeStream.foreachBatch(process_batch))

    def result(self) -> DataFrame:
        revenue_cols = [
            F.when(F.col(f"{measure}_count") > 0, F.col(f"{measure}_sum")).alias(name)
            for name, measure in REVENUE_MEASURES.items()
        ]
        return self._weeks.read().select(
            "seller_id", "week_start", F.col("rows").alias("order_items"), *revenue_cols
        )
