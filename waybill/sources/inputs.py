"""Input table schemas and a reader for Parquet inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The marketplace's seven exports. All columns are strings.
EXPORT_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        "review_answer_timestamp",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    ),
    "sellers": ("seller_id", "seller_city", "seller_state"),
    "products": ("product_id", "product_category_name", "product_weight_g"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def export_schema(export: str) -> str:
    """Return the DDL schema for an export, with every column typed as string."""
    return ", ".join(f"{column} string" for column in EXPORT_COLUMNS[export])


CHANGE_SCHEMA = (
    "change_id bigint, change_type string, commit_ts timestamp_ntz, arrived_ts timestamp_ntz, "
    + export_schema("orders")
)
FEED_SCHEMA = (
    "file_name string, currency string, fetched_at timestamp_ntz, payload string"
)
RATE_SCHEMA = "rate_date date, currency string, rate_per_eur double"
HISTORY_SCHEMA = (
    "run_ts timestamp_ntz, check_id int, table_name string, check_name string, dimension string, "
    "failed_rows bigint, total_rows bigint, passed boolean"
)

INPUT_SCHEMAS = {
    **{f"raw_{export}": export_schema(export) for export in EXPORT_COLUMNS},
    "order_changes": CHANGE_SCHEMA,
    "rate_feed_files": FEED_SCHEMA,
    "rate_snapshot": RATE_SCHEMA,
    "dq_history": HISTORY_SCHEMA,
    "restock_orders": "restock_id bigint, product_id string, ordered_date date, received_date date, quantity int",
}

# Maps each input to the table where the daily job stores it.
STORED_NAMES = {
    **{f"raw_{export}": f"bronze_{export}" for export in EXPORT_COLUMNS},
    "rate_snapshot": "bronze_fx_rates",
    "dq_history": "dq_results",
}


def input_location(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        input_location(data_dir, table)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
