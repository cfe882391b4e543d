"""Data quality checks, profiles and reconciliations as queries over an input directory or a warehouse."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.model import facts, fields, kpis, silver
from waybill.model.changes import apply_changes
from waybill.model.marketplace import PublishedMarketplace, Source, open_marketplace
from waybill.model.rates import select_rates, with_euro_amounts
from waybill.operators.stacking import union_all
from waybill.plans.gate import compute_stored_totals
from waybill.quality import (
    change_feed,
    checks,
    drift,
    history,
    profiling,
    reconciliation,
)
from waybill.quality.checks import (
    CONSISTENCY,
    VALIDITY,
    Check,
    Condition,
    Suite,
    run_suites,
)
from waybill.quality.standard import (
    marketplace_suites,
    write_quarantine,
    standard_suites,
)
from waybill.settings import DEFAULTS, EXPORT_DAY, SALES_CURRENCY, Settings
from waybill.sources.inputs import EXPORT_COLUMNS
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Warehouse

# Expected primary key of each export.
EXPORT_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_reviews": ("review_id", "order_id"),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
}

# Foreign key columns of each export, mapped to the tables they reference.
EXPORT_FOREIGN_KEYS = {
    "raw_order_items": {
        "order_id": "raw_orders",
        "product_id": "raw_products",
        "seller_id": "raw_sellers",
    },
    "raw_order_reviews": {"order_id": "raw_orders"},
    "raw_orders": {"customer_id": "raw_customers"},
}

# Field definitions for the exports that need parsing.
PARSED_EXPORTS = {
    "raw_orders": fields.ORDER_FIELDS,
    "raw_order_items": fields.ITEM_FIELDS,
    "raw_order_reviews": fields.REVIEW_FIELDS,
    "raw_products": fields.PRODUCT_FIELDS,
}


def standard_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the 13 standard checks on orders, items, reviews and products."""
    return run_suites(marketplace_suites(open_marketplace(spark, source)))


def check_results(
    spark: SparkSession, source: Source, run_ts: datetime | None = None
) -> DataFrame:
    """Return the standard check results as history rows. ``run_ts`` defaults to the current time."""
    return history.with_run_timestamp(standard_checks(spark, source), run_ts)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every column of the order, item and review exports."""
    read = open_marketplace(spark, source).read
    tables = {
        name: read(name)
        for name in ("raw_orders", "raw_order_items", "raw_order_reviews")
    }
    return _run_without_check_ids(
        Suite(name, df, list(map(checks.not_null, df.columns)))
        for name, df in tables.items()
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows in each export by its expected primary key."""
    read = open_marketplace(spark, source).read
    return _run_without_check_ids(
        Suite(table, read(table), [checks.unique(*key)])
        for table, key in EXPORT_KEYS.items()
    )


def check_range(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-range prices, freight charges, review scores and weights."""
    market = open_marketplace(spark, source)
    amount_checks = [
        checks.in_range("price_brl", minimum=0),
        checks.in_range("freight_brl", maximum=100),
    ]
    return _run_without_check_ids(
        [
            Suite("order_items", market.lines, amount_checks),
            Suite(
                "order_reviews",
                market.reviews,
                [checks.in_range("review_score_min", 1, 5)],
            ),
            Suite(
                "products", market.products, [checks.in_range("weight_g", 1, 50_000)]
            ),
        ]
    )


def check_not_before(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders with out-of-sequence timestamps for each of the six milestone pairs."""
    sequence_checks = [
        checks.not_before(earlier, later)
        for earlier, later in combinations(fields.MILESTONES, 2)
    ]
    return _run_without_check_ids(
        [Suite("orders", open_marketplace(spark, source).orders, sequence_checks)]
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity of the order, product, seller and customer foreign keys."""
    read = open_marketplace(spark, source).read
    return _run_without_check_ids(
        Suite(
            table,
            read(table),
            [
                checks.references(column, read(target))
                for column, target in foreign_keys.items()
            ],
        )
        for table, foreign_keys in EXPORT_FOREIGN_KEYS.items()
    )


def check_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Run custom cross-table checks for shipping limits before the purchase or after the estimated delivery date."""
    shipping_limit = F.col("shipping_limit_ts")
    promised_date = F.col("estimated_delivery_date")
    rules = [
        Condition(
            "Shipping limit before purchase",
            CONSISTENCY,
            shipping_limit < F.col("purchase_ts"),
        ),
        Condition(
            "Shipping limit after promised day",
            CONSISTENCY,
            shipping_limit.cast("date") > promised_date,
        ),
    ]
    return _run_without_check_ids(
        [Suite("order_items", open_marketplace(spark, source).timed_sales, rules)]
    )


def check_suite(
    spark: SparkSession,
    source: Source,
    rules: Sequence[Check] = (),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run the given checks, or a default set, on the silver items. ``run_ts`` defaults to the current time."""
    rules = rules or [
        checks.not_null("price_eur").numbered(1),
        checks.unique("order_id", "product_id").numbered(2),
        checks.in_range("freight_brl", minimum=0).numbered(3),
        Condition(
            "Freight above price",
            CONSISTENCY,
            F.col("freight_brl") > F.col("price_brl"),
        ).numbered(4),
        Condition("Item number below 1", VALIDITY, F.col("order_item_id") < 1).numbered(
            5
        ),
    ]
    return history.with_run_timestamp(
        Suite("order_items", open_marketplace(spark, source).items, rules).results(),
        run_ts,
    )


def append_history(
    spark: SparkSession, source: Source, run_ts: datetime | None = None
) -> DataFrame:
    """Copy previous runs to a temporary history table, append this run's standard check results and return the table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        history.HISTORY_TABLE, open_marketplace(spark, source).read("dq_history")
    )
    history.record_run(warehouse, standard_checks(spark, source), run_ts)
    return warehouse.read(history.HISTORY_TABLE)


def dq_score(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overall data quality score for each recorded run."""
    return history.compute_run_scores(
        open_marketplace(spark, source).read("dq_history")
    )


def dq_latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the check results of the latest run."""
    return history.get_latest_run(open_marketplace(spark, source).read("dq_history"))


def dq_regression_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Find all check results that regressed from the check's previous run."""
    return history.find_regressions(open_marketplace(spark, source).read("dq_history"))


def dq_quarantine(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the full records that fail standard checks to the quarantine table and return their identifiers."""
    failures = write_quarantine(
        warehouse or Warehouse.temporary(spark),
        marketplace_suites(open_marketplace(spark, source)),
    )
    return failures.select("check_id", "table_name", "entity_id", "order_item_id")


def control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 17 control totals that the quality gate reconciles.

    Published sources use the stored layers. Otherwise, orders and items are cleaned once and materialized for reuse.
    """
    market = open_marketplace(spark, source)
    if isinstance(market, PublishedMarketplace):
        return compute_stored_totals(source)
    orders = materialize(market.timed_orders.drop("customer_id"), "orders")
    known_orders = orders.withColumn("has_order", F.lit(True))
    lines = facts.with_handover_metrics(
        silver.join_lines_to_orders(
            market.read("raw_order_items"), known_orders, market.layout
        )
    )
    measures = [
        "purchase_date",
        "price_brl",
        "price_eur",
        "handover_on_time",
        "seller_processing_days",
    ]
    lines = with_euro_amounts(lines, market.daily_rates).select(
        "order_id", "seller_id", "has_order", *measures
    )
    lines = materialize(lines, "order-lines")
    sales = lines.filter("has_order")
    raw_reviews = market.read("raw_order_reviews")
    suites = standard_suites(
        orders, lines, market.reviews, raw_reviews, market.products, market.sellers
    )
    return reconciliation.control_totals(
        {
            "bronze_orders": market.read("raw_orders"),
            "bronze_order_items": market.read("raw_order_items"),
            "bronze_order_reviews": raw_reviews,
            "bronze_fx_rates": select_rates(
                market.read("rate_snapshot"), market.rate_period, [SALES_CURRENCY]
            ),
            "gold_fact_orders": orders,
            "gold_fact_order_items": sales,
            "gold_weekly_kpis": kpis.weekly_kpis(
                facts.with_complaints(orders, market.reviews), sales
            ),
            history.HISTORY_TABLE: run_suites(suites),
        }
    )


def reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile item counts and revenue in the order fact and both KPI tables against the item fact, failures first."""
    market = open_marketplace(spark, source)
    if not isinstance(market, PublishedMarketplace):
        market.euro_sales = market.item_facts = materialize(
            market.item_facts, "item-facts"
        )
    return reconciliation.cross_foot(
        market.item_facts, market.order_facts, market.weeks, market.scorecard
    )


def change_feed_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Report change feed latency and duplicate events per arrival date."""
    return change_feed.compute_feed_latency(
        open_marketplace(spark, source).read("order_changes")
    )


def export_feed_drift(
    spark: SparkSession, source: Source, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Find orders that differ between the export and the change feed as of the export date."""
    market = open_marketplace(spark, source)
    return change_feed.find_export_drift(
        market.orders, market.read("order_changes"), export_day
    )


def kpi_restatements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find weekly KPI values that change when the change feed is applied to the exported orders."""
    market = open_marketplace(spark, source)

    def build_weekly_kpis(orders: DataFrame) -> DataFrame:
        deliveries = facts.with_delivery_metrics(orders, settings.canceled_statuses)
        items = with_euro_amounts(market.lines_of(deliveries), market.daily_rates)
        return kpis.weekly_kpis(
            facts.with_complaints(
                deliveries, market.reviews, settings.complaint_max_score
            ),
            items,
        )

    current_orders = apply_changes(market.orders, market.read("order_changes"))
    return drift.find_restatements(
        build_weekly_kpis(market.orders),
        build_weekly_kpis(current_orders),
        ["week_start"],
    )


def order_volume_alerts(
    spark: SparkSession, source: Source, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Compare daily order volume with its weekday baseline to detect missing or duplicated days in an export."""
    return drift.detect_volume_anomalies(
        open_marketplace(spark, source).deliveries, export_day
    )


def distribution_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure month-over-month distribution drift in prices, freight and processing times."""
    measures = ["price_brl", "freight_brl", "seller_processing_days"]
    return drift.compute_monthly_drift(open_marketplace(spark, source).sales, measures)


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile item row counts and amounts between the raw export and the gold fact table, per supplier."""
    market = open_marketplace(spark, source)
    return reconciliation.build_item_ledger(
        market.read("raw_order_items"), market.orders, market.daily_rates, market.layout
    )


def cast_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw values that become null when cast, per column, and report the most common invalid value."""
    return _profile_tables(
        spark,
        source,
        PARSED_EXPORTS,
        lambda name, df: profiling.profile_cast_failures(df, PARSED_EXPORTS[name]),
    )


def duplicate_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Profile duplicate IDs in the exports, distinguishing exact duplicates from conflicting records."""
    tables = (
        "raw_orders",
        "raw_order_reviews",
        "raw_customers",
        "raw_sellers",
        "raw_products",
    )
    return _profile_tables(
        spark,
        source,
        tables,
        lambda name, df: profiling.profile_duplicate_keys(df, EXPORT_KEYS[name][0]),
    )


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, maximum length and approximate distinct count for every column of the seven exports."""
    tables = [f"raw_{export}" for export in EXPORT_COLUMNS]
    return _profile_tables(
        spark, source, tables, lambda _, df: profiling.profile_columns(df)
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find suppliers, products and orders that account for at least 1% of the rows in the item export."""
    raw_items = open_marketplace(spark, source).read("raw_order_items")
    return profiling.find_heavy_hitters(
        raw_items, ["seller_id", "product_id", "order_id"]
    )


def _run_without_check_ids(suites: Iterable[Suite]) -> DataFrame:
    return run_suites(list(suites)).drop("check_id")


def _profile_tables(
    spark: SparkSession,
    source: Source,
    tables: Iterable[str],
    profile: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    read = open_marketplace(spark, source).read
    return union_all(
        profile(table, read(table)).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )
