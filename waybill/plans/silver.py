"""Silver stage: cast, deduplicate and convert the bronze tables, then record the data quality results."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.model import silver
from waybill.model.marketplace import Source, open_marketplace
from waybill.model.rates import daily_sales_rates
from waybill.operators.layout import choose_layout, scale_shuffle_partitions
from waybill.plans.inventory import log_row_counts
from waybill.plans.rates import RATE_TABLE
from waybill.quality.checks import Suite, run_suites
from waybill.quality.history import HISTORY_TABLE, record_run, compute_run_scores
from waybill.quality.standard import standard_suites
from waybill.session import run_concurrently
from waybill.settings import DEFAULTS, Settings
from waybill.sources.inputs import STORED_NAMES
from waybill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BronzeReader = Callable[[str], DataFrame]


def inputs_as_bronze(spark: SparkSession, source: Source) -> BronzeReader:
    """Return a reader that exposes a source's input tables as the bronze layer without copying them."""
    market = open_marketplace(spark, source)
    input_names = {stored: table for table, stored in STORED_NAMES.items()}
    return lambda table: market.read(input_names[table])


def build_silver(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    bronze: BronzeReader | None = None,
    run_ts: datetime | None = None,
) -> list[str]:
    """Overwrite the seven silver tables, append check results to the history table, and return all eight names.

    Bronze tables are read from the warehouse unless a ``bronze`` reader is given. Failed checks don't abort this
    stage; the quality gate enforces the failure thresholds.
    """
    bronze = bronze or warehouse.read
    sales_tables, master_tables = run_concurrently(
        warehouse.spark,
        lambda: build_sales_tables(warehouse, bronze, settings),
        lambda: build_master_tables(warehouse, bronze, settings),
    )
    suites = build_stored_suites(warehouse, bronze)
    with scale_shuffle_partitions(*[suite.rows for suite in suites]):
        check_results = record_run(warehouse, run_suites(suites), run_ts)
    _log_checks(check_results)
    tables = [*sales_tables, *master_tables, HISTORY_TABLE]
    log_row_counts(warehouse, tables)
    return tables


def build_sales_tables(
    warehouse: Warehouse, bronze: BronzeReader, settings: Settings = DEFAULTS
) -> list[str]:
    """Overwrite the silver tables that feed gold. Items are built last, as they depend on the stored orders and rates.

    Large order, review and item tables are bucketed identically on ``order_id``, so the checks and the gold stage can
    join them without a shuffle. The bucket count scales with the data to keep bucket sizes stable.
    """
    raw_orders, raw_items, raw_reviews = map(
        bronze, ["bronze_orders", "bronze_order_items", "bronze_order_reviews"]
    )
    with scale_shuffle_partitions(raw_orders, raw_items, raw_reviews):
        layout = choose_layout(raw_items, "order_id")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                "silver_fx_daily",
                daily_sales_rates(bronze(RATE_TABLE), settings.rate_period),
            ),
            lambda: warehouse.replace(
                "silver_orders", silver.orders(raw_orders), layout=layout
            ),
            lambda: warehouse.replace(
                "silver_order_reviews", silver.order_reviews(raw_reviews), layout=layout
            ),
        )
        orders, rates = map(warehouse.read, ["silver_orders", "silver_fx_daily"])
        warehouse.replace(
            "silver_order_items",
            silver.order_items(raw_items, orders, rates, layout),
            layout=layout,
        )
    return [
        "silver_fx_daily",
        "silver_orders",
        "silver_order_reviews",
        "silver_order_items",
    ]


def build_master_tables(
    warehouse: Warehouse, bronze: BronzeReader, settings: Settings = DEFAULTS
) -> list[str]:
    """Overwrite the silver product, customer and seller tables."""
    translation = bronze("bronze_category_translation")
    master_tables = {
        "silver_products": silver.products(
            bronze("bronze_products"), translation, settings.category_overrides
        ),
        "silver_customers": silver.customers(bronze("bronze_customers")),
        "silver_sellers": silver.sellers(bronze("bronze_sellers")),
    }
    warehouse.replace_all(master_tables)
    return list(master_tables)


def build_stored_suites(
    warehouse: Warehouse, bronze: BronzeReader | None = None
) -> list[Suite]:
    """Build the standard check suites for the stored silver tables."""
    return standard_suites(
        orders=warehouse.read("silver_orders"),
        items=warehouse.read_spread(
            "silver_order_items", warehouse.layout("silver_order_items", "order_id")
        ),
        reviews=warehouse.read("silver_order_reviews"),
        raw_reviews=(bronze or warehouse.read)("bronze_order_reviews"),
        products=warehouse.read("silver_products"),
        sellers=warehouse.read("silver_sellers"),
    )


def _log_checks(check_results: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        results = check_results.select(
            "check_id", "table_name", "check_name", "failed_rows", "total_rows"
        )
        for result in results.orderBy("check_id").collect():
            log.info("check %d on %s, %s: %d of %d rows failed", *result)
        run = compute_run_scores(check_results).first()
        log.info(
            "quality score %s: %d of %d row checks failed",
            run.dq_score,
            run.failed_rows,
            run.checked_rows,
        )
