"""Gold stage: build the two fact tables and two KPI tables, with catalog comments."""

import logging

from pyspark.sql import DataFrame

from waybill.model import facts, kpis
from waybill.operators.layout import scale_shuffle_partitions
from waybill.plans.inventory import log_row_counts
from waybill.settings import DEFAULTS, Settings
from waybill.sources.scratch import cached
from waybill.sources.warehouse import TableDoc, Warehouse

log = logging.getLogger(__name__)

GOLD_DOCS = {
    "gold_fact_orders": TableDoc(
        "One row per order, with or without items: how the customer fared."
    ),
    "gold_fact_order_items": TableDoc(
        "One row per order line that has an order: how the supplier performed.",
        {
            "handover_on_time": "1 if the carrier had the item by its shipping limit, 0 if not, null if unknown.",
            "seller_processing_days": "Calendar days from approval to handover; null if they are out of sequence.",
            "price_eur": "Price in EUR at the purchase day's rate, rounded to cents; null without a usable rate.",
        },
    ),
    "gold_weekly_kpis": TableDoc(
        "One row per purchase week, starting on Monday. Customer measures count orders, supplier measures items.",
        {
            "customer_otd": "Share of measurable orders that arrived by the end of their promised day.",
            "supplier_otd": "Share of measurable items that reached the carrier by their shipping limit.",
            "complaint_rate": "Share of reviewed orders whose worst score counts as a complaint.",
            "cancellation_rate": "Share of orders with a status that were canceled or unavailable.",
            "revenue_eur": "Sum of item prices in EUR, without freight and with canceled orders.",
            "is_analysis_period": "True for the weeks that have enough orders to be compared with each other.",
        },
    ),
    "gold_supplier_scorecard": TableDoc(
        "One row per supplier and purchase month. All measures count items."
    ),
}
GOLD_TABLES = tuple(GOLD_DOCS)


def build_gold(
    warehouse: Warehouse, settings: Settings = DEFAULTS, into: Warehouse | None = None
) -> list[str]:
    """Rebuild the four gold tables from the stored silver tables, and return their names.

    If ``into`` is given, they are written there and the gold tables in ``warehouse`` are left unchanged.
    """
    target = into or warehouse
    fact_tables = derive_facts(warehouse, settings)
    target.replace_all(
        fact_tables,
        GOLD_DOCS,
        partition_by="purchase_date" if settings.partition_facts else None,
    )

    order_facts, item_facts = map(target.read, fact_tables)
    with scale_shuffle_partitions(item_facts), cached(
        kpis.compute_monthly_supplier_kpis(item_facts)
    ) as monthly_kpis:
        kpi_tables = {
            "gold_weekly_kpis": kpis.weekly_kpis(
                order_facts, item_facts, settings.analysis_period, monthly_kpis
            ),
            "gold_supplier_scorecard": monthly_kpis.drop("active_weeks"),
        }
        target.replace_all(kpi_tables, GOLD_DOCS)

    log_row_counts(target, GOLD_TABLES)
    _log_weekly_kpis(target)
    return list(GOLD_TABLES)


def derive_facts(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Derive both fact tables from the stored silver tables, using bucketed joins where available."""
    deliveries = facts.with_delivery_metrics(
        warehouse.read("silver_orders"), settings.canceled_statuses
    )
    outcomes = facts.with_complaints(
        deliveries, warehouse.read("silver_order_reviews"), settings.complaint_max_score
    )
    layout = warehouse.layout("silver_order_items", "order_id")
    inputs = (
        warehouse.read("silver_order_items"),
        outcomes,
        warehouse.read_spread("silver_order_items", layout),
    )
    order_facts = layout.in_parts(
        lambda items, orders, _: facts.order_facts(orders, items), *inputs
    )
    item_facts = layout.in_parts(
        lambda items, orders, subset_layout: facts.item_facts(
            orders, items, subset_layout
        ),
        *inputs
    )
    return {"gold_fact_orders": order_facts, "gold_fact_order_items": item_facts}


def read_analysis_weeks(warehouse: Warehouse) -> DataFrame:
    """Read the stored weekly KPIs for the analysis period, oldest week first."""
    return (
        warehouse.read("gold_weekly_kpis")
        .filter("is_analysis_period")
        .orderBy("week_start")
    )


def _log_weekly_kpis(warehouse: Warehouse) -> None:
    if log.isEnabledFor(logging.INFO):
        weekly_kpis = read_analysis_weeks(warehouse).select(
            "week_start", "orders", "revenue_eur", "customer_otd", "supplier_otd"
        )
        for row in weekly_kpis.collect():
            log.info(
                "week of %s: %s orders, EUR %s, customer OTD %s, supplier OTD %s", *row
            )
