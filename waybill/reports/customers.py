"""Customer reports on complaints and repeat purchases by delivery performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.periods import to_month_index, start_of_month
from waybill.model import fields
from waybill.model.dimensions import with_buyer
from waybill.model.kpis import complaint_rate, purchase_month
from waybill.operators.components import connected_components
from waybill.operators.joins import lookup
from waybill.sources.scratch import materialize

# Inclusive upper bound of each lateness band, in days.
LATENESS_BANDS = {"on_time": 0, "1-3": 3, "4-7": 7, "8+": float("inf")}


def complaints_by_band(order_facts: DataFrame) -> DataFrame:
    """Count complaints per lateness band, along with the count expected at the on-time complaint rate."""
    band_cases = [
        F.when(F.col("days_late") <= max_days, band)
        for band, max_days in LATENESS_BANDS.items()
    ]
    is_complaint = F.col("is_complaint") == 1
    counts = order_facts.groupBy(
        F.coalesce(*band_cases, F.lit("unknown")).alias("band")
    ).agg(
        F.count("*").alias("orders"),
        F.count("is_complaint").alias("reviewed_orders"),
        F.count_if(is_complaint).alias("complaints"),
        complaint_rate(),
        money.total_or_zero(F.when(is_complaint, F.col("order_value_eur"))).alias(
            "complaint_value_eur"
        ),
    )
    all_bands_window = Window.partitionBy()
    baseline_rate = F.max(
        F.when(
            F.col("band") == "on_time", F.try_divide("complaints", "reviewed_orders")
        )
    )
    return counts.withColumn(
        "expected_complaints",
        F.col("reviewed_orders") * baseline_rate.over(all_bands_window),
    )


def compute_cohort_retention(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by the month and on-time status of their first order.

    Orders are pre-aggregated by buyer and month, so window partitions stay small even for the most active buyers.
    """
    earliest_order = F.min(F.struct("purchase_date", "order_id", "delivery_on_time"))
    buyer_months = (
        with_buyer(order_facts, customers)
        .dropna(subset=["order_id", "purchase_date", "buyer"])
        .groupBy("buyer", purchase_month())
        .agg(
            earliest_order.alias("earliest"), F.sum("order_value_eur").alias("revenue")
        )
        .withColumn("first", F.min("earliest").over(Window.partitionBy("buyer")))
    )
    on_time = F.col("first.delivery_on_time")
    activity = buyer_months.groupBy(
        start_of_month("first.purchase_date").alias("cohort_month"),
        F.when(on_time == 1, "on_time")
        .when(on_time == 0, "late")
        .otherwise("unknown")
        .alias("first_delivery"),
        (to_month_index("month") - to_month_index("first.purchase_date")).alias(
            "months_since"
        ),
    ).agg(
        F.count("*").alias("active_buyers"), money.total("revenue").alias("revenue_eur")
    )
    cohort_size = F.first("active_buyers").over(
        Window.partitionBy("cohort_month", "first_delivery").orderBy("months_since")
    )
    return activity.withColumns(
        {
            "cohort_buyers": cohort_size,
            "retention": F.col("active_buyers") / cohort_size,
        }
    )


def group_orders_by_shared_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Group reviewed orders into connected components by shared review ID. ``group_id`` is the minimum order ID.

    Each order is linked to the minimum order ID of each of its reviews rather than pairwise, so the edge count never
    exceeds the row count.
    """
    review_orders = (
        raw_reviews.select(fields.cast_fields(fields.REVIEW_FIELDS))
        .filter(F.isnotnull("order_id"))
        .groupBy("review_id", "order_id")
        .agg(F.min("score").alias("score"))
    )
    min_order_ids = review_orders.groupBy("review_id").agg(
        F.min("order_id").alias("anchor")
    )
    edges = materialize(
        lookup(review_orders, min_order_ids, "review_id").drop("review_id"),
        "anchored-reviews",
    )
    components = connected_components(
        edges.select("order_id", "anchor")
    ).withColumnRenamed("node", "order_id")
    orders = (
        edges.groupBy("order_id")
        .agg(
            F.count_if(F.col("anchor") == F.col("order_id")).alias("reviews"),
            F.min("score").alias("score"),
        )
        .join(components, "order_id", "left")
        .withColumn("group_id", F.coalesce("root", "order_id"))
    )
    group_stats = orders.groupBy("group_id").agg(
        F.count("*").alias("group_orders"),
        F.sum("reviews").alias("group_reviews"),
        F.min("score").alias("worst_score"),
    )
    return lookup(orders.select("order_id", "group_id"), group_stats, "group_id")
