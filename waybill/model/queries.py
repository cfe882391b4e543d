"""Queries that expose the model's tables and business rules over an input directory or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import measures
from waybill.model import changes, facts, fields, kpis, rates, silver
from waybill.model.marketplace import Source, open_marketplace
from waybill.operators import timeseries
from waybill.operators.dedupe import first_per_key
from waybill.settings import EXPORT_DAY


def clean_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order, with parsed milestone timestamps and a normalised status."""
    return open_marketplace(spark, source).orders


def clean_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order line, with price and freight converted to EUR at the purchase date's rate."""
    return open_marketplace(spark, source).items


def review_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum score, mean score and review count per order."""
    return open_marketplace(spark, source).reviews


def clean_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with an English category, a missing-translation flag and an integer weight."""
    return open_marketplace(spark, source).products


def clean_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with their per-order id, unique id, city and upper-case state."""
    return open_marketplace(spark, source).customers


def clean_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers with their city and upper-case state."""
    return open_marketplace(spark, source).sellers


def fx_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales currency's daily exchange rate, forward-filled from the last published rate."""
    return open_marketplace(spark, source).daily_rates


def forward_fill_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill daily exchange rates within each currency's own date range."""
    return rates.forward_fill_rates(
        open_marketplace(spark, source).read("rate_snapshot")
    )


def calendar_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Build a date spine from each supplier's first sale to its last, for use in daily time series."""
    return timeseries.calendar_spine(
        open_marketplace(spark, source).sales, ["seller_id"], "purchase_date"
    )


def fact_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order fact table: order totals with delivery, cancellation and complaint flags."""
    return open_marketplace(spark, source).order_facts


def fact_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item fact table: BRL and EUR amounts with handover, delivery and complaint flags."""
    return open_marketplace(spark, source).item_facts


def weekly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly management KPIs, oldest week first."""
    return open_marketplace(spark, source).weeks.orderBy("week_start")


def weekly_customer_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly KPIs computed from orders. Does not require items or exchange rates."""
    return kpis.compute_weekly_customer_kpis(open_marketplace(spark, source).outcomes)


def weekly_supplier_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly KPIs computed from order items."""
    return kpis.compute_weekly_supplier_kpis(open_marketplace(spark, source).euro_sales)


def analysis_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly management KPIs for weeks whose Monday falls within the analysis period."""
    return weekly_kpis(spark, source).filter("is_analysis_period")


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's monthly volume, revenue, handover performance and complaint rate."""
    return open_marketplace(spark, source).scorecard


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 order status history from the change feed, for as-of reporting."""
    return changes.build_status_history(
        open_marketplace(spark, source).read("order_changes")
    )


def orders_as_of(
    spark: SparkSession, source: Source, day: date = EXPORT_DAY
) -> DataFrame:
    """Return a snapshot of the change feed's orders as of the start of ``day``, with their latest change metadata."""
    latest_changes = changes.get_latest_changes(
        open_marketplace(spark, source).read("order_changes"), before=day
    )
    return latest_changes.filter("NOT is_deleted").drop("is_deleted")


def safe_cast(spark: SparkSession, source: Source) -> DataFrame:
    """Cast raw item rows without deduplicating. Invalid or overflowing numbers become null."""
    return silver.parse_items(open_marketplace(spark, source).read("raw_order_items"))


def safe_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw order milestone timestamps without deduplicating. Values in an unsupported format become null."""
    parsed_orders = (
        open_marketplace(spark, source)
        .read("raw_orders")
        .select(fields.cast_fields(fields.ORDER_FIELDS))
    )
    return parsed_orders.select("order_id", *fields.MILESTONES)


def dedupe_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate customers deterministically, keeping one whole row per customer id."""
    return first_per_key(open_marketplace(spark, source).customers, ["customer_id"])


def status_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered and canceled flags derived from each order's status."""
    return open_marketplace(spark, source).deliveries.select(
        "order_id", "order_status", "is_delivered", "is_canceled"
    )


def delivery_on_time(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order was delivered on or before its estimated delivery date."""
    deliveries = open_marketplace(spark, source).timed_orders
    return deliveries.select(
        "order_id",
        "delivered_customer_ts",
        "estimated_delivery_date",
        "delivery_on_time",
    )


def days_late(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days from estimated to actual delivery for each order; negative when early."""
    deliveries = open_marketplace(spark, source).deliveries
    return deliveries.select(
        "order_id", "delivered_date", "estimated_delivery_date", "days_late"
    )


def lead_time_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days from purchase to delivery for each order."""
    deliveries = open_marketplace(spark, source).timed_orders
    return deliveries.select(
        "order_id", "purchase_ts", "delivered_customer_ts", "lead_time_days"
    )


def complaint_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order's minimum review score counts as a complaint."""
    return open_marketplace(spark, source).outcomes.select(
        "order_id", "review_score_min", "is_complaint"
    )


def handover_on_time(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each item reached the carrier by its shipping deadline, at second precision."""
    sales = open_marketplace(spark, source).timed_sales
    return sales.select(
        *fields.ITEM_KEY,
        "shipping_limit_ts",
        "delivered_carrier_ts",
        "handover_on_time"
    )


def processing_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar days from order approval to carrier handover for each item."""
    sales = open_marketplace(spark, source).timed_sales
    return sales.select(
        *fields.ITEM_KEY,
        "approved_ts",
        "delivered_carrier_ts",
        "seller_processing_days"
    )


def currency_convert(spark: SparkSession, source: Source) -> DataFrame:
    """Return the currency conversion audit trail per sold item: purchase date, exchange rate, BRL and EUR prices."""
    marketplace = open_marketplace(spark, source)
    sales = rates.with_euro_amounts(marketplace.sales, marketplace.daily_rates)
    return sales.select(
        *fields.ITEM_KEY, "purchase_date", "fx_brl_per_eur", "price_brl", "price_eur"
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate item count, value and freight per order id, including ids with no matching order."""
    return facts.compute_order_totals(open_marketplace(spark, source).items)


def flag_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return on-time and complaint rates per order status, with the order count used as each rate's denominator."""
    return (
        open_marketplace(spark, source)
        .outcomes.groupBy("order_status")
        .agg(
            F.count("delivery_on_time").alias("measured_orders"),
            measures.flag_rate("delivery_on_time").alias("customer_otd"),
            F.count("is_complaint").alias("reviewed_orders"),
            kpis.complaint_rate(),
        )
    )
