"""Fact tables at order grain (customer metrics) and item grain (supplier metrics).

Order-level columns are computed at order grain first, so the much larger item table is joined only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import flags, money
from waybill.model.silver import UNBUCKETED
from waybill.operators.layout import Layout
from waybill.settings import CANCELED_STATUSES, COMPLAINT_MAX_SCORE, DELIVERED_STATUS

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchase_date",
    "estimated_delivery_date",
    "delivered_date",
    "is_delivered",
    "is_canceled",
    "delivery_on_time",
    "lead_time_days",
    "days_late",
    "review_score_min",
    "is_complaint",
    "item_count",
    "order_value_brl",
    "order_value_eur",
    "freight_brl",
)

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "order_status",
    "purchase_date",
    "price_brl",
    "freight_brl",
    "price_eur",
    "freight_eur",
    "handover_on_time",
    "seller_processing_days",
    "delivery_on_time",
    "review_score_min",
    "is_complaint",
)

# Maps each order fact total to the item column it sums.
ORDER_TOTALS = {
    "order_value_brl": "price_brl",
    "order_value_eur": "price_eur",
    "freight_brl": "freight_brl",
}


def with_delivery_metrics(
    orders: DataFrame, canceled_statuses: Sequence[str] = CANCELED_STATUSES
) -> DataFrame:
    """Add order dates, status flags and delivery metrics. Delivery at any time on the estimated date is on time."""
    delivered_date = F.col("delivered_customer_ts").cast("date")
    return orders.withColumns(
        {
            "purchase_date": F.col("purchase_ts").cast("date"),
            "delivered_date": delivered_date,
            "is_delivered": flags.is_one_of("order_status", [DELIVERED_STATUS]),
            "is_canceled": flags.is_one_of("order_status", canceled_statuses),
            "delivery_on_time": flags.met_deadline(
                delivered_date, "estimated_delivery_date"
            ),
            "lead_time_days": flags.elapsed_days(
                "purchase_ts", "delivered_customer_ts"
            ),
            "days_late": F.date_diff(delivered_date, "estimated_delivery_date"),
        }
    )


def with_complaints(
    orders: DataFrame, reviews: DataFrame, max_score: int = COMPLAINT_MAX_SCORE
) -> DataFrame:
    """Add each order's minimum review score and complaint flag. Both inputs must have one row per order."""
    complaint_flags = reviews.select(
        "order_id",
        "review_score_min",
        flags.is_at_most("review_score_min", max_score).alias("is_complaint"),
    )
    return orders.join(complaint_flags, "order_id", "left")


def with_order(
    items: DataFrame, orders: DataFrame, layout: Layout = UNBUCKETED
) -> DataFrame:
    """Inner join items to their orders and add supplier handover metrics."""
    return with_handover_metrics(layout.lookup(items, orders, "inner"))


def with_handover_metrics(items: DataFrame) -> DataFrame:
    """Add supplier handover metrics. ``items`` must already include the order's milestone timestamps."""
    return items.withColumns(
        {
            "handover_on_time": flags.met_deadline(
                "delivered_carrier_ts", "shipping_limit_ts"
            ),
            "seller_processing_days": flags.elapsed_days(
                "approved_ts", "delivered_carrier_ts"
            ),
        }
    )


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Aggregate item count, value and freight per order."""
    totals = [
        money.total(amount_col).alias(name) for name, amount_col in ORDER_TOTALS.items()
    ]
    return items.groupBy("order_id").agg(F.count("*").alias("item_count"), *totals)


def with_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's totals, filling nulls with 0. Both sides of the join have one row per order."""
    filled = {
        "item_count": F.zeroifnull("item_count"),
        **{name: money.zero_if_null(name) for name in ORDER_TOTALS},
    }
    return orders.join(compute_order_totals(items), "order_id", "left").withColumns(
        filled
    )


def order_facts(enriched_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per order, with or without items. Orders must include delivery and complaint metrics."""
    return with_order_totals(enriched_orders, items).select(*ORDER_FACT_COLUMNS)


def item_facts(
    enriched_orders: DataFrame, items: DataFrame, layout: Layout = UNBUCKETED
) -> DataFrame:
    """Build one row per item with a matching order. Orders must include delivery and complaint metrics."""
    return with_order(items, enriched_orders, layout).select(*ITEM_FACT_COLUMNS)
