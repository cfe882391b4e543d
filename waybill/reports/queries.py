"""Report entry points that query a directory of input tables or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.flags import is_one_of
from waybill.functions.periods import Period
from waybill.model import dimensions
from waybill.model.changes import build_status_history
from waybill.model.marketplace import Marketplace, Source, open_marketplace
from waybill.model.rates import deduplicate_rates, with_euro_amounts
from waybill.reports import (
    cube,
    customers,
    delivery,
    estimates,
    lifecycle,
    products,
    revenue,
    stock,
    suppliers,
)
from waybill.settings import DEMAND_WINDOW, EXPORT_DAY
from waybill.sources.rate_feed import parse_responses


def period_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue and revenue within the analysis period, in BRL and EUR."""
    return revenue.period_totals(open_marketplace(spark, source).euro_sales)


def growth_by_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-on-year revenue growth in BRL and EUR, and the exchange rate effect in percentage points."""
    return revenue.revenue_growth(open_marketplace(spark, source).euro_sales)


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split each category's year-on-year EUR revenue change into assortment, volume, price and FX effects."""
    marketplace = open_marketplace(spark, source)
    return revenue.build_revenue_bridge(marketplace.euro_sales, marketplace.products)


def period_average_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each currency's mean published exchange rate in the base and current periods."""
    return revenue.average_rates(open_marketplace(spark, source).read("rate_snapshot"))


def revenue_all_currencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue in every reporting currency."""
    marketplace = open_marketplace(spark, source)
    return revenue.revenue_by_currency(
        marketplace.euro_sales, marketplace.read("rate_snapshot")
    )


def rate_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly EUR revenue impact of applying the rate revisions that the insert-only load ignores."""
    marketplace = open_marketplace(spark, source)
    revisions = deduplicate_rates(parse_responses(marketplace.read("rate_feed_files")))
    return revenue.revision_impact(
        marketplace.euro_sales,
        marketplace.read("rate_snapshot"),
        revisions,
        marketplace.rate_period,
    )


def stale_rate_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue by exchange rate age in days, showing exposure to forward-filled rates."""
    marketplace = open_marketplace(spark, source)
    return revenue.revenue_by_rate_age(marketplace.euro_sales, marketplace.daily_rates)


def peak_revenue_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the week with the highest revenue, with its order count and on-time delivery rate."""
    marketplace = open_marketplace(spark, source)
    return revenue.peak_weeks(marketplace.deliveries, marketplace.euro_sales)


def worst_otd_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the week of the analysis period with the lowest customer on-time delivery rate."""
    return delivery.find_worst_weeks(open_marketplace(spark, source).deliveries)


def late_delivery_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly late deliveries by cause: late handover or transit delay."""
    marketplace = open_marketplace(spark, source)
    return delivery.count_late_orders_by_cause(
        marketplace.deliveries, marketplace.sales
    )


def lane_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return reliability, lead time and freight metrics for each lane (supplier state to customer state)."""
    marketplace = open_marketplace(spark, source)
    return delivery.compute_lane_metrics(
        marketplace.deliveries,
        marketplace.lines,
        marketplace.sellers,
        marketplace.customers,
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and value of open and overdue orders at the end of each day of the analysis period."""
    return delivery.compute_daily_backlog(open_marketplace(spark, source).valued_orders)


def delivery_survival(
    spark: SparkSession, source: Source, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Estimate the share of each month's orders delivered within N days, treating open orders as censored."""
    return delivery.estimate_delivery_survival(
        open_marketplace(spark, source).deliveries, as_of
    )


def otd_control_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the weeks in which a state's on-time delivery rate was outside its control limits."""
    marketplace = open_marketplace(spark, source)
    return delivery.build_control_chart(marketplace.deliveries, marketplace.customers)


def late_supplier_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank suppliers by late handovers and flag those that account for 80 percent of the total."""
    return suppliers.late_handover_pareto(open_marketplace(spark, source).euro_sales)


def supplier_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's rolling three-month handover performance and flag declines."""
    return suppliers.handover_trend(open_marketplace(spark, source).euro_sales)


def category_top_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three suppliers by revenue for each category and month."""
    marketplace = open_marketplace(spark, source)
    return suppliers.top_suppliers_by_category(
        marketplace.euro_sales, marketplace.products
    )


def supplier_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return supplier revenue concentration for each category and month."""
    marketplace = open_marketplace(spark, source)
    return suppliers.concentration(marketplace.euro_sales, marketplace.products)


def status_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time orders spend in each status, grouped by the month they entered it."""
    return lifecycle.time_in_status(
        build_status_history(open_marketplace(spark, source).read("order_changes"))
    )


def orders_by_status_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status at the end of each day covered by the change feed."""
    return lifecycle.daily_status_counts(
        build_status_history(open_marketplace(spark, source).read("order_changes"))
    )


def complaints_by_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize complaints by delivery delay band."""
    return customers.complaints_by_band(open_marketplace(spark, source).order_facts)


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return repeat purchases by monthly cohort, split by whether the buyer's first order arrived on time."""
    marketplace = open_marketplace(spark, source)
    return customers.compute_cohort_retention(
        marketplace.valued_orders, marketplace.customers
    )


def linked_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders linked by shared review IDs to avoid double-counting complaints."""
    return customers.group_orders_by_shared_reviews(
        open_marketplace(spark, source).read("raw_order_reviews")
    )


def product_abc_xyz(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ) for inventory planning."""
    return products.classify_abc_xyz(open_marketplace(spark, source).euro_sales)


def reorder_points(
    spark: SparkSession, source: Source, window: Period = DEMAND_WINDOW
) -> DataFrame:
    """Return each product's reorder point, safety stock and safety stock value at a 95 percent service level."""
    marketplace = open_marketplace(spark, source)
    return stock.reorder_points(
        _sales_with_cancellation_flag(marketplace),
        marketplace.read("restock_orders"),
        window,
    )


def service_level_simulation(
    spark: SparkSession, source: Source, window: Period = DEMAND_WINDOW
) -> DataFrame:
    """Simulate each product's inventory and lost sales at three service levels, by default over a year of demand."""
    marketplace = open_marketplace(spark, source)
    return stock.simulate_service_levels(
        _sales_with_cancellation_flag(marketplace),
        marketplace.read("restock_orders"),
        window,
    )


def daily_price_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily mean price per category, forward-filling product prices on days without sales."""
    marketplace = open_marketplace(spark, source)
    return products.price_levels(marketplace.sales, marketplace.products)


def kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return dashboard totals by quarter, category and customer state, including all subtotals."""
    marketplace = open_marketplace(spark, source)
    items = with_euro_amounts(
        marketplace.sales_with(dimensions.with_customer_state), marketplace.daily_rates
    )
    return cube.build_item_cube(dimensions.with_category(items, marketplace.products))


def approx_active_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of active suppliers, products and buyers per week, month and year."""
    return estimates.estimate_active_counts(
        open_marketplace(spark, source).sales_with(dimensions.with_buyer)
    )


def approx_delivery_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail quantiles of each fulfilment stage's duration, per purchase month."""
    return estimates.stage_quantiles(open_marketplace(spark, source).orders)


def _sales_with_cancellation_flag(marketplace: Marketplace) -> DataFrame:
    return marketplace.euro_sales.withColumn(
        "is_canceled", is_one_of("order_status", marketplace.canceled_statuses)
    )
