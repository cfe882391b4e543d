"""Query entry points that run the models on a directory of input tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from waybill.learning import (
    anomalies,
    categories,
    complaints,
    delivery,
    demand,
    effects,
    segments,
)
from waybill.model import fields
from waybill.model.marketplace import Marketplace, Source, open_marketplace


def late_delivery_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict, as of purchase time, the probability that each new order misses its promised delivery date."""
    return delivery.predict_late_risk(
        _build_order_features(open_marketplace(spark, source))
    )


def delivery_promise_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the median and 90th-percentile lead time of each new order."""
    return delivery.predict_lead_times(
        _build_order_features(open_marketplace(spark, source))
    )


def adjusted_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate supplier lead times, controlling for destination state."""
    market = open_marketplace(spark, source)
    return effects.estimate_adjusted_lead_times(
        market.deliveries, market.lines, market.customers
    )


def complaint_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate complaint odds ratios for lateness, non-delivery and order size."""
    return complaints.estimate_odds_ratios(open_marketplace(spark, source).sized_orders)


def review_text_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Classify complaints from review text, so that reviews without a parseable score are still covered."""
    return complaints.predict_text_complaints(
        open_marketplace(spark, source).read("raw_order_reviews")
    )


def category_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return eight weeks of forecast and actual item demand per product category."""
    market = open_marketplace(spark, source)
    return demand.forecast_demand(market.sales, market.products)


def category_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for new and uncategorised products."""
    market = open_marketplace(spark, source)
    return categories.predict_categories(market.sales, market.products)


def supplier_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster suppliers into five segments by volume, handover reliability, speed and complaint rate."""
    return segments.segment_suppliers(open_marketplace(spark, source).reviewed_sales)


def item_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each order line's price, freight and timings for anomalies that static validation rules can't detect."""
    market = open_marketplace(spark, source)
    product_weights = market.read("raw_products").select(
        fields.cast_fields(fields.PRODUCT_FIELDS)
    )
    return anomalies.score_items(
        market.lines,
        market.orders,
        product_weights,
        market.sellers,
        market.customers,
        market.layout,
    )


def _build_order_features(market: Marketplace) -> DataFrame:
    return delivery.order_features(
        market.timed_orders, market.lines, market.sellers, market.customers
    )
