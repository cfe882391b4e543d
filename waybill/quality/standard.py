"""The 13 standard checks recorded on every run. Their IDs and names identify them in the history and must not change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.model.marketplace import Marketplace
from waybill.operators.stacking import union_all
from waybill.quality import checks
from waybill.quality.checks import (
    COMPLETENESS,
    CONSISTENCY,
    VALIDITY,
    Check,
    Condition,
    Suite,
)
from waybill.settings import DELIVERED_STATUS, UNKNOWN
from waybill.sources.warehouse import TableDoc, Warehouse

QUARANTINE_TABLE = "dq_quarantine"
QUARANTINE_DOC = TableDoc(
    "One row per failure of a standard check.",
    {"record": "The whole failing row as JSON."},
)

# ID column of each checked table, used by data owners to locate a failing record.
ENTITY_COLUMNS = {
    "orders": "order_id",
    "order_items": "order_id",
    "order_reviews": "review_id",
    "products": "product_id",
}


def row_level_order_checks() -> list[Check]:
    """Return the row-level order checks. They are stateless, so they also apply to a change stream."""
    is_delivered = F.col("order_status") == DELIVERED_STATUS
    has_delivery_ts = F.isnotnull("delivered_customer_ts")
    return [
        Condition(
            "Delivered order without delivery date",
            COMPLETENESS,
            is_delivered & ~has_delivery_ts,
        ).numbered(1),
        checks.not_null("purchase_ts").numbered(
            4, "Purchase timestamp not convertible", VALIDITY
        ),
        checks.not_before("approved_ts", "delivered_carrier_ts").numbered(
            5, "Handed to carrier before approval"
        ),
        checks.not_before("purchase_ts", "delivered_carrier_ts").numbered(
            6, "Handed to carrier before purchase"
        ),
        checks.not_before("delivered_carrier_ts", "delivered_customer_ts").numbered(
            7, "Delivered to customer before carrier pickup"
        ),
        Condition(
            "Not delivered, but delivery date set",
            CONSISTENCY,
            has_delivery_ts & ~is_delivered,
        ).numbered(8),
    ]


def standard_suites(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    raw_reviews: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> list[Suite]:
    """Build the standard check suites for the silver tables.

    Review ID uniqueness is checked on the raw table because aggregation hides duplicates.
    """
    order_checks = [
        *row_level_order_checks(),
        checks.references("order_id", items).numbered(
            2, "Order without any item", COMPLETENESS
        ),
        checks.references("order_id", reviews).numbered(
            3, "Order without review", COMPLETENESS
        ),
    ]
    item_checks = [
        Condition(
            "Price missing or <= 0", VALIDITY, F.zeroifnull("price_brl") <= 0
        ).numbered(9),
        checks.references("seller_id", sellers).numbered(
            13, "Item with unknown seller"
        ),
    ]
    review_checks = [
        checks.unique("review_id").numbered(10, "Duplicate review_id rows")
    ]
    is_untranslated = F.col("category_not_translated") == 1
    product_checks = [
        Condition(
            "Product without category", COMPLETENESS, F.col("category") == UNKNOWN
        ).numbered(11),
        Condition(
            "Category missing in translation file", COMPLETENESS, is_untranslated
        ).numbered(12),
    ]
    return [
        Suite("orders", orders, order_checks),
        Suite("order_items", items, item_checks),
        Suite("order_reviews", raw_reviews, review_checks),
        Suite("products", products, product_checks),
    ]


def marketplace_suites(market: Marketplace) -> list[Suite]:
    """Build the standard check suites from a marketplace's input tables."""
    raw_reviews = market.read("raw_order_reviews")
    return standard_suites(
        market.orders,
        market.lines,
        market.reviews,
        raw_reviews,
        market.products,
        market.sellers,
    )


def write_quarantine(warehouse: Warehouse, suites: Sequence[Suite]) -> DataFrame:
    """Overwrite the quarantine table with all failures from the standard suites and return it."""
    warehouse.replace(
        QUARANTINE_TABLE, union_all(map(_quarantine_rows, suites)), QUARANTINE_DOC
    )
    return warehouse.read(QUARANTINE_TABLE)


def _quarantine_rows(suite: Suite) -> DataFrame:
    row = F.col("row")
    line_number = (
        row["order_item_id"]
        if "order_item_id" in suite.rows.columns
        else F.lit(None).cast("int")
    )
    detail_columns = {
        "entity_id": row[ENTITY_COLUMNS[suite.table_name]],
        "order_item_id": line_number,
        "record": F.to_json(row, {"ignoreNullFields": "false"}),
    }
    return suite.failures().withColumns(detail_columns).drop("row")
