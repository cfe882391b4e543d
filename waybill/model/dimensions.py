"""Dimension lookups for enriching fact tables.

A dimension table may contain duplicate keys with conflicting values. Each key is aggregated to its minimum non-null
value before the join, so lookups never fan out fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import lookup
from waybill.settings import UNKNOWN


def product_categories(products: DataFrame) -> DataFrame:
    """Return one ``category`` per product id."""
    return _min_per_key(products, "product_id", "category", "category")


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category``, defaulting to "unknown"."""
    return lookup(rows, product_categories(products), "product_id").fillna(
        {"category": UNKNOWN}
    )


def with_customer_state(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state``, the order's destination state, defaulting to "unknown"."""
    states = _min_per_key(customers, "customer_id", "state", "customer_state")
    return lookup(rows, states, "customer_id").fillna({"customer_state": UNKNOWN})


def with_seller_state(rows: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add ``seller_state``, the item's origin state, defaulting to "unknown"."""
    states = _min_per_key(sellers, "seller_id", "state", "seller_state")
    return lookup(rows, states, "seller_id").fillna({"seller_state": UNKNOWN})


def with_buyer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``buyer``, the customer's unique id, or null if unknown. Unlike ``customer_id``, it is stable across orders."""
    return lookup(
        rows,
        _min_per_key(customers, "customer_id", "customer_unique_id", "buyer"),
        "customer_id",
    )


def _min_per_key(
    dimension: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    return dimension.groupBy(key).agg(F.min(value_col).alias(output_col))
