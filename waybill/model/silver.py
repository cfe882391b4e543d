"""Silver tables: raw exports cast to typed columns, with orders and order lines deduplicated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import mean
from waybill.model import fields
from waybill.model.rates import with_euro_amounts
from waybill.operators.dedupe import first_per_key
from waybill.operators.joins import lookup
from waybill.operators.layout import Layout
from waybill.settings import CATEGORY_OVERRIDES, UNKNOWN

# Default item layout. Safe for skewed data because Spark can split an order of any size across tasks.
UNBUCKETED = Layout("order_id")


def orders(raw_orders: DataFrame) -> DataFrame:
    """Cast and deduplicate orders by id. Conflicting versions are resolved independently of input row order."""
    return first_per_key(
        raw_orders.select(fields.cast_fields(fields.ORDER_FIELDS)), ["order_id"]
    )


def parse_items(raw_items: DataFrame) -> DataFrame:
    """Cast raw item rows to the silver schema without deduplicating."""
    return raw_items.select(fields.cast_fields(fields.ITEM_FIELDS))


def build_order_lines(raw_items: DataFrame, layout: Layout = UNBUCKETED) -> DataFrame:
    """Cast items and deduplicate by order id and line number. Casting comes first, so ``01`` duplicates ``1``."""
    return first_per_key(layout.arrange(parse_items(raw_items)), fields.ITEM_KEY)


def join_lines_to_orders(
    raw_items: DataFrame,
    orders: DataFrame,
    layout: Layout = UNBUCKETED,
    how: str = "left",
) -> DataFrame:
    """Join order lines to ``orders`` (one row per order). When bucketed, deduplication and join share one shuffle."""
    return layout.in_parts(
        lambda part_items, part_orders, part_layout: part_layout.lookup(
            build_order_lines(part_items, part_layout), part_orders, how
        ),
        raw_items,
        orders,
    )


def purchase_dates(clean_orders: DataFrame) -> DataFrame:
    """Return the purchase date of each order."""
    return clean_orders.select(
        "order_id", F.col("purchase_ts").cast("date").alias("purchase_date")
    )


def order_items(
    raw_items: DataFrame,
    clean_orders: DataFrame,
    daily_rates: DataFrame,
    layout: Layout = UNBUCKETED,
) -> DataFrame:
    """Build order lines with EUR amounts at the purchase date's rate. Orphan lines are kept with null EUR amounts."""
    dated_lines = join_lines_to_orders(raw_items, purchase_dates(clean_orders), layout)
    return with_euro_amounts(dated_lines, daily_rates).drop("purchase_date")


def order_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Compute minimum score, mean score and review count per order. Reviews with no valid score only add to the count."""
    return (
        raw_reviews.select(fields.cast_fields(fields.REVIEW_FIELDS))
        .groupBy("order_id")
        .agg(
            F.min("score").alias("review_score_min"),
            mean("score").alias("review_score_avg"),
            F.count("*").alias("review_count"),
        )
    )


def products(
    raw_products: DataFrame,
    raw_translation: DataFrame,
    overrides: Mapping[str, str] = CATEGORY_OVERRIDES,
) -> DataFrame:
    """Translate product categories to English, falling back to a manual override and then to "unknown".

    ``category_not_translated`` flags categories missing from the translation table, even if an override applies.
    """
    translations = raw_translation.groupBy(
        F.col("product_category_name").alias("local_category")
    ).agg(F.min("product_category_name_english").alias("translated"))
    local_category = F.col("local_category")
    override_exprs = [
        F.when(local_category == name, english_name)
        for name, english_name in overrides.items()
    ]
    return lookup(
        raw_products.select(fields.cast_fields(fields.PRODUCT_FIELDS)),
        translations,
        "local_category",
    ).select(
        "product_id",
        F.coalesce("translated", *override_exprs, F.lit(UNKNOWN)).alias("category"),
        (local_category.isNotNull() & F.isnull("translated"))
        .cast("int")
        .alias("category_not_translated"),
        "weight_g",
    )


def customers(raw_customers: DataFrame) -> DataFrame:
    """Return all customer rows with the state converted to upper case."""
    return raw_customers.select(fields.cast_fields(fields.CUSTOMER_FIELDS))


def sellers(raw_sellers: DataFrame) -> DataFrame:
    """Return all seller rows with the state converted to upper case."""
    return raw_sellers.select(fields.cast_fields(fields.SELLER_FIELDS))
