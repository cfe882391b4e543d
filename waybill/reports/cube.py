"""OLAP cube for the dashboard, with exact distinct counts in every subtotal."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.measures import rounded_ratio
from waybill.sources.scratch import materialize

CUBE_DIMENSIONS = ("quarter", "category", "customer_state")
_ADDITIVE_MEASURES = ("items", "revenue", "on_time", "measured")


def build_item_cube(item_facts: DataFrame) -> DataFrame:
    """Aggregate items by every subset of quarter, category and customer state.

    ``item_facts`` must include ``category`` and ``customer_state``. ``rollup_id`` is a bitmask of the rolled-up
    dimensions: 4 for quarter, 2 for category and 1 for customer state.

    A plain cube with two distinct counts would expand each item into 24 rows. To avoid this, items are pre-aggregated
    by supplier and by order, and only those smaller tables are rolled up.
    """
    quarter = F.trunc("purchase_date", "quarter").alias("quarter")
    columns = [
        quarter,
        "category",
        "customer_state",
        "order_id",
        "seller_id",
        "price_eur",
        "handover_on_time",
    ]
    items = materialize(item_facts.select(columns), "cube-items")
    return (
        _aggregate_supplier_cells(items)
        .unionByName(_count_orders_per_cell(items), allowMissingColumns=True)
        .groupBy("rollup_id", *CUBE_DIMENSIONS)
        .agg(
            F.sum("items").alias("order_items"),
            F.sum("orders").alias("orders"),
            F.count("seller_id").alias("active_suppliers"),
            money.total("revenue").alias("revenue_eur"),
            rounded_ratio(F.sum("on_time"), F.sum("measured")).alias("supplier_otd"),
        )
    )


def _aggregate_supplier_cells(items: DataFrame) -> DataFrame:
    """Aggregate the additive measures by supplier and cube cell."""
    base_totals = items.groupBy(*CUBE_DIMENSIONS, "seller_id").agg(
        F.count("*").alias("items"),
        F.sum("price_eur").alias("revenue"),
        F.sum("handover_on_time").alias("on_time"),
        F.count("handover_on_time").alias("measured"),
    )
    return base_totals.groupingSets(
        _grouping_sets(CUBE_DIMENSIONS, always=["seller_id"]),
        *CUBE_DIMENSIONS,
        "seller_id"
    ).agg(
        _rollup_id(*map(F.grouping, CUBE_DIMENSIONS)),
        *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    )


def _count_orders_per_cell(items: DataFrame) -> DataFrame:
    """Count distinct orders per cube cell. An order has one quarter and one state, so counts are additive across both."""
    additive_dims = ["quarter", "customer_state"]
    rollup_id = _rollup_id(
        F.grouping("quarter"), F.col("all_categories"), F.grouping("customer_state")
    )
    return (
        items.groupingSets(
            _grouping_sets(["category"], always=["order_id", *additive_dims]),
            "order_id",
            *CUBE_DIMENSIONS
        )
        .agg(F.grouping("category").alias("all_categories"))
        .groupBy(*CUBE_DIMENSIONS, "all_categories")
        .agg(F.count("*").alias("orders"))
        .groupingSets(
            _grouping_sets(additive_dims, always=["category", "all_categories"]),
            *CUBE_DIMENSIONS,
            "all_categories"
        )
        .agg(rollup_id, F.sum("orders").alias("orders"))
    )


def _grouping_sets(optional: Sequence[str], always: Sequence[str]) -> list[list[str]]:
    return [
        [*always, *subset]
        for size in range(len(optional) + 1)
        for subset in combinations(optional, size)
    ]


def _rollup_id(
    all_quarters: Column, all_categories: Column, all_states: Column
) -> Column:
    return (all_quarters * 4 + all_categories * 2 + all_states).alias("rollup_id")
