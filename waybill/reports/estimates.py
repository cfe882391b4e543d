"""Sketch-based approximations for when exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import seconds_between
from waybill.functions.measures import distinct_sketch
from waybill.functions.periods import start_of_month
from waybill.model.kpis import purchase_month, purchase_week
from waybill.operators.stacking import explode_records

# ID column to count for each type of active entity.
ACTIVE_IDS = {"suppliers": "seller_id", "products": "product_id", "buyers": "buyer"}

# Start and end timestamp columns of each fulfilment stage.
STAGES = {
    "approval": ("purchase_ts", "approved_ts"),
    "handover": ("approved_ts", "delivered_carrier_ts"),
    "transit": ("delivered_carrier_ts", "delivered_customer_ts"),
    "total": ("purchase_ts", "delivered_customer_ts"),
}
PERCENTILES = (50, 90, 99)


def estimate_active_counts(item_facts: DataFrame) -> DataFrame:
    """Estimate active suppliers, products and buyers per week, month and year. ``item_facts`` must include ``buyer``.

    Items are scanned once to build HyperLogLog sketches per (week, month) pair, which are then merged to each grain.
    """
    sketches = (
        item_facts.filter(F.isnotnull("purchase_date"))
        .groupBy(purchase_week(), purchase_month())
        .agg(
            F.count("*").alias("items"),
            *[distinct_sketch(key).alias(name) for name, key in ACTIVE_IDS.items()],
        )
    )
    period_starts = {
        "week": F.col("week_start"),
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
    }
    return (
        sketches.select(
            "*",
            explode_records(
                {"grain": grain, "period_start": start}
                for grain, start in period_starts.items()
            ),
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("items").alias("order_items"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ACTIVE_IDS
            ],
        )
    )


def stage_quantiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 stage durations per purchase month. Relative rank error is about 1 / ``accuracy``."""
    durations = orders.filter(F.isnotnull("purchase_ts")).select(
        start_of_month("purchase_ts").alias("month"),
        explode_records(
            {"stage": stage, "seconds": seconds_between(*bounds)}
            for stage, bounds in STAGES.items()
        ),
    )
    estimates = F.percentile_approx(
        "seconds", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        durations.filter("seconds >= 0")
        .groupBy("month", "stage")
        .agg(
            F.count("*").alias("measured_orders"),
            *[
                estimates[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )
