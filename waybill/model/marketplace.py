"""The marketplace data model as lazy DataFrames, derived from an input directory or read from warehouse layers."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.periods import Period
from waybill.model import facts, fields, kpis, rates, silver
from waybill.operators.layout import Layout, choose_layout
from waybill.settings import CANCELED_STATUSES, RATE_PERIOD
from waybill.sources.inputs import INPUT_SCHEMAS, STORED_NAMES, read_input
from waybill.sources.warehouse import Warehouse

# A query's data source: a directory of input tables, or a warehouse populated by the daily job.
Source = str | Warehouse


class Marketplace:
    """Silver and fact tables, derived on demand from a directory of input tables.

    Facts are exposed as progressively wider DataFrames. Queries use the narrowest one with the required columns to
    avoid reading unneeded inputs. Only ``timed_orders`` and ``timed_sales`` guarantee the milestone timestamps.
    """

    canceled_statuses: Sequence[str] = CANCELED_STATUSES
    rate_period: Period = RATE_PERIOD

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._inputs: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Read a raw input table. The DataFrame is memoized so its files are listed only once."""
        if table not in self._inputs:
            self._inputs[table] = read_input(self.spark, self.data_dir, table)
        return self._inputs[table]

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Inner join order lines to the given orders and add handover metrics."""
        return facts.with_handover_metrics(
            silver.join_lines_to_orders(
                self.read("raw_order_items"), orders, self.layout, "inner"
            )
        )

    def sales_with(
        self, add_customer_columns: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Return sales enriched by ``add_customer_columns``, which is applied to orders as they have fewer rows."""
        return self.lines_of(add_customer_columns(self.timed_orders, self.customers))

    @cached_property
    def layout(self) -> Layout:
        """The layout for joining items to orders. On a large table, first access runs a Spark job over the order ids."""
        return choose_layout(self.read("raw_order_items"), "order_id")

    @cached_property
    def orders(self) -> DataFrame:
        return silver.orders(self.read("raw_orders"))

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines in the sales currency only."""
        return silver.build_order_lines(self.read("raw_order_items"), self.layout)

    @cached_property
    def items(self) -> DataFrame:
        """Order lines with EUR amounts, including lines with no matching order."""
        return silver.order_items(
            self.read("raw_order_items"), self.orders, self.daily_rates, self.layout
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return silver.order_reviews(self.read("raw_order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.products(
            self.read("raw_products"), self.read("raw_category_translation")
        )

    @cached_property
    def customers(self) -> DataFrame:
        return silver.customers(self.read("raw_customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return silver.sellers(self.read("raw_sellers"))

    @cached_property
    def daily_rates(self) -> DataFrame:
        return rates.daily_sales_rates(self.read("rate_snapshot"))

    @cached_property
    def timed_orders(self) -> DataFrame:
        """Orders with milestone timestamps and delivery metrics."""
        return facts.with_delivery_metrics(self.orders, self.canceled_statuses)

    @cached_property
    def timed_sales(self) -> DataFrame:
        """Order lines with a matching order, including the shipping deadline, handover metrics and all order columns."""
        return self.lines_of(self.timed_orders)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Order fact rows without complaint metrics or totals."""
        return self.timed_orders

    @cached_property
    def outcomes(self) -> DataFrame:
        """Orders with delivery and complaint metrics."""
        return facts.with_complaints(self.deliveries, self.reviews)

    @cached_property
    def sized_orders(self) -> DataFrame:
        """Orders with delivery metrics, complaint metrics and item counts."""
        item_counts = self.lines.groupBy("order_id").agg(
            F.count("*").alias("item_count")
        )
        return self.outcomes.join(item_counts, "order_id", "left").fillna(
            {"item_count": 0}
        )

    @cached_property
    def valued_orders(self) -> DataFrame:
        """Orders with delivery metrics and totals."""
        return facts.with_order_totals(self.deliveries, self.euro_sales)

    @cached_property
    def sales(self) -> DataFrame:
        """Item fact rows without EUR amounts or complaint metrics."""
        return self.timed_sales

    @cached_property
    def euro_sales(self) -> DataFrame:
        """Item fact rows without complaint metrics."""
        return rates.with_euro_amounts(self.sales, self.daily_rates)

    @cached_property
    def reviewed_sales(self) -> DataFrame:
        """Item fact rows without EUR amounts."""
        return self.lines_of(self.outcomes)

    @cached_property
    def order_facts(self) -> DataFrame:
        return facts.order_facts(self.outcomes, self.euro_sales)

    @cached_property
    def item_facts(self) -> DataFrame:
        return rates.with_euro_amounts(self.reviewed_sales, self.daily_rates).select(
            *facts.ITEM_FACT_COLUMNS
        )

    @cached_property
    def weeks(self) -> DataFrame:
        return kpis.weekly_kpis(self.outcomes, self.euro_sales)

    @cached_property
    def scorecard(self) -> DataFrame:
        return kpis.supplier_scorecard(self.item_facts)


class StoredMarketplace(Marketplace):
    """The model backed by a warehouse's silver tables, which avoids repeating parsing and deduplication.

    Inputs are read from the tables they were loaded into. The daily job does not persist the change feed or the rate
    responses, so queries on those require them to exist in the schema under their input names.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root.location)
        self._warehouse = warehouse
        self.orders = warehouse.read("silver_orders")
        self.reviews = warehouse.read("silver_order_reviews")
        self.daily_rates = warehouse.read("silver_fx_daily")

    def read(self, table: str) -> DataFrame:
        df = self._warehouse.read(STORED_NAMES.get(table, table))
        return df.select(StructType.fromDDL(INPUT_SCHEMAS[table]).names)

    def lines_of(self, orders: DataFrame) -> DataFrame:
        bucketed_items = self._warehouse.read("silver_order_items").select(
            *fields.ITEM_COLUMNS
        )
        return self.layout.in_parts(
            facts.with_order, bucketed_items, orders, self.lines
        )

    @cached_property
    def items(self) -> DataFrame:
        return self._warehouse.read_spread("silver_order_items", self.layout)

    @cached_property
    def lines(self) -> DataFrame:
        return self.items.select(*fields.ITEM_COLUMNS)

    @cached_property
    def rate_period(self) -> Period:
        """The date range of the exchange rates used to convert the stored items."""
        start_date, end_date = self.daily_rates.agg(
            F.min("rate_date"), F.max("rate_date")
        ).first()
        return Period(start_date, end_date) if start_date else RATE_PERIOD

    @cached_property
    def layout(self) -> Layout:
        return self._warehouse.layout("silver_order_items", "order_id")

    @cached_property
    def products(self) -> DataFrame:
        return self._warehouse.read("silver_products")

    @cached_property
    def customers(self) -> DataFrame:
        return self._warehouse.read("silver_customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._warehouse.read("silver_sellers")


class PublishedMarketplace(StoredMarketplace):
    """The model backed by gold tables. Facts and KPIs are read as stored, regardless of the settings that built them."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.order_facts = warehouse.read("gold_fact_orders").select(
            *facts.ORDER_FACT_COLUMNS
        )
        self.item_facts = warehouse.read("gold_fact_order_items").select(
            *facts.ITEM_FACT_COLUMNS
        )
        self.deliveries = self.outcomes = self.sized_orders = self.valued_orders = (
            self.order_facts
        )
        self.sales = self.euro_sales = self.reviewed_sales = self.item_facts

    def sales_with(
        self, add_customer_columns: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        return add_customer_columns(self.item_facts, self.customers)

    @cached_property
    def canceled_statuses(self) -> Sequence[str]:
        """The statuses flagged as canceled in gold, which may be a subset of those configured when it was built."""
        canceled = (
            self.order_facts.filter("is_canceled = 1").select("order_status").distinct()
        )
        return [status for (status,) in canceled.collect()]

    @cached_property
    def weeks(self) -> DataFrame:
        return self._warehouse.read("gold_weekly_kpis")

    @cached_property
    def scorecard(self) -> DataFrame:
        return self._warehouse.read("gold_supplier_scorecard")


def open_marketplace(spark: SparkSession, source: Source) -> Marketplace:
    """Return the model for a source, backed by its highest available layer: gold, silver or raw inputs."""
    if not isinstance(source, Warehouse):
        return Marketplace(spark, source)
    has_facts = source.holds("gold_fact_orders") and source.holds(
        "gold_fact_order_items"
    )
    return PublishedMarketplace(source) if has_facts else StoredMarketplace(source)
