"""Tests for weekly supplier counts derived from the monthly scorecard aggregates."""

from datetime import date, timedelta

from tests.support import (
    to_multiset,
    create_df,
    measure_shuffle_bytes,
    shuffles_by_table,
)
from waybill.model import kpis
from waybill.plans.gate import publish_gold
from waybill.plans.silver import build_sales_tables, inputs_as_bronze

ITEMS_SCHEMA = (
    "seller_id string, purchase_date date, price_eur decimal(12,2), price_brl decimal(12,2), handover_on_time int, "
    "seller_processing_days int, is_complaint int"
)


def test_weekly_kpis_from_monthly_match_direct_aggregation_across_month_ends_and_null_keys(
    spark,
):
    days = [date(2016, 1, 1) + timedelta(offset) for offset in range(800)]
    sales = [
        (f"every {step}", day) for step in (2, 3, 5, 11, 30) for day in days[::step]
    ]
    sales += [
        (None, days[0]),
        (None, date(2020, 1, 15)),
        (None, None),
        ("", None),
        ("", None),
        ("", days[30]),
    ]
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [{"seller_id": seller, "purchase_date": day} for seller, day in sales],
    )
    direct_df = kpis.compute_weekly_supplier_kpis(items_df)
    from_monthly_df = kpis.compute_weekly_supplier_kpis(
        items_df, kpis.compute_monthly_supplier_kpis(items_df)
    )
    assert from_monthly_df.dtypes == direct_df.dtypes and to_multiset(
        from_monthly_df
    ) == to_multiset(direct_df)


def test_publish_gold_does_not_reshuffle_suppliers_for_weekly_kpis(
    spark, folders, warehouse
):
    build_sales_tables(warehouse, inputs_as_bronze(spark, folders["sample"]))
    with shuffles_by_table() as shuffle_bytes:
        publish_gold(warehouse, {})
    direct_df = kpis.weekly_kpis(
        warehouse.read("gold_fact_orders"), warehouse.read("gold_fact_order_items")
    )
    assert shuffle_bytes["gold_weekly_kpis"] < measure_shuffle_bytes(direct_df) / 2
    assert to_multiset(warehouse.read("gold_weekly_kpis")) == to_multiset(direct_df)
