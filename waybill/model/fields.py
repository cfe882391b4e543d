"""Mappings from raw string columns to typed columns.

The mappings are declarative so that batch tables, streams and the rejected-value report all cast columns the same way.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.money import AMOUNT_TYPE
from waybill.functions.parsing import (
    parse_amount,
    parse_date_part,
    parse_int,
    parse_label,
    parse_timestamp,
)


class Field(NamedTuple):
    """A column mapping: target name, source column and conversion function."""

    name: str
    source: str
    convert: Callable[[str], Column] = F.col

    @property
    def can_reject(self) -> bool:
        """Whether the conversion returns null for invalid input."""
        return self.convert in (
            parse_amount,
            parse_date_part,
            parse_int,
            parse_timestamp,
        )

    def value(self) -> Column:
        """Return the expression that converts the source column."""
        return self.convert(self.source)


ORDER_FIELDS = (
    Field("order_id", "order_id"),
    Field("customer_id", "customer_id"),
    Field("order_status", "order_status", parse_label),
    Field("purchase_ts", "order_purchase_timestamp", parse_timestamp),
    Field("approved_ts", "order_approved_at", parse_timestamp),
    Field("delivered_carrier_ts", "order_delivered_carrier_date", parse_timestamp),
    Field("delivered_customer_ts", "order_delivered_customer_date", parse_timestamp),
    Field("estimated_delivery_date", "order_estimated_delivery_date", parse_date_part),
)

ITEM_FIELDS = (
    Field("order_id", "order_id"),
    Field("order_item_id", "order_item_id", parse_int),
    Field("product_id", "product_id"),
    Field("seller_id", "seller_id"),
    Field("shipping_limit_ts", "shipping_limit_date", parse_timestamp),
    Field("price_brl", "price", parse_amount),
    Field("freight_brl", "freight_value", parse_amount),
)

REVIEW_FIELDS = (
    Field("review_id", "review_id"),
    Field("order_id", "order_id"),
    Field("score", "review_score", parse_int),
)

PRODUCT_FIELDS = (
    Field("product_id", "product_id"),
    Field("local_category", "product_category_name"),
    Field("weight_g", "product_weight_g", parse_int),
)

CUSTOMER_FIELDS = (
    Field("customer_id", "customer_id"),
    Field("customer_unique_id", "customer_unique_id"),
    Field("city", "customer_city"),
    Field("state", "customer_state", F.upper),
)

SELLER_FIELDS = (
    Field("seller_id", "seller_id"),
    Field("city", "seller_city"),
    Field("state", "seller_state", F.upper),
)

ORDER_COLUMNS = tuple(field.name for field in ORDER_FIELDS)
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, purchase_ts timestamp_ntz, approved_ts timestamp_ntz, "
    "delivered_carrier_ts timestamp_ntz, delivered_customer_ts timestamp_ntz, estimated_delivery_date date"
)
MILESTONES = (
    "purchase_ts",
    "approved_ts",
    "delivered_carrier_ts",
    "delivered_customer_ts",
)

ITEM_COLUMNS = tuple(field.name for field in ITEM_FIELDS)
ITEM_SCHEMA = (
    "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_ts timestamp_ntz, "
    f"price_brl {AMOUNT_TYPE}, freight_brl {AMOUNT_TYPE}"
)
ITEM_KEY = ("order_id", "order_item_id")


def cast_fields(fields: Sequence[Field]) -> list[Column]:
    """Return the select expressions that cast and rename a raw table's columns."""
    return [field.value().alias(field.name) for field in fields]
