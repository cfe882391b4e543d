"""Test business rules against hand-calculated values for the edge-case ("odd") dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, index_by_key
from waybill.model import facts, kpis, queries, silver
from waybill.model.marketplace import Marketplace


@pytest.fixture(scope="module")
def market(spark, folders):
    return Marketplace(spark, folders["odd"])


@pytest.fixture(scope="module")
def orders(market):
    return index_by_key(market.order_facts, "order_id")


@pytest.fixture(scope="module")
def items(market):
    return index_by_key(market.item_facts, "order_id", "order_item_id")


def test_deduplication_keeps_first_version_in_sort_order(orders, items):
    assert orders["two versions"].order_status == "delivered"
    assert items["plain", 1].seller_id == "s1"
    assert items["two versions", 1].price_brl == 41


def test_items_with_unparseable_ids_are_deduplicated(items):
    assert items["plain", None].product_id == "p3"


def test_weekend_purchase_uses_friday_exchange_rate(items):
    assert items["weekend", 1].price_eur == Decimal("12.50")


@pytest.mark.parametrize(
    "order_id", ["before rates", "after rates", "zero rate", "undated"]
)
def test_missing_or_invalid_rate_gives_null_eur_price_and_zero_order_value(
    orders, items, order_id
):
    assert items[order_id, 1].price_eur is None
    assert (orders[order_id].item_count, orders[order_id].order_value_eur) == (1, 0)


def test_on_time_flags_compare_delivery_by_date_and_handover_by_timestamp(
    orders, items
):
    assert (
        orders["just in time"].delivery_on_time,
        items["just in time", 1].handover_on_time,
    ) == (1, 1)
    assert (orders["late"].delivery_on_time, items["late", 1].handover_on_time) == (
        0,
        0,
    )
    assert (
        orders["no arrival"].delivery_on_time,
        items["late", 2].handover_on_time,
    ) == (None, None)


def test_durations_use_calendar_days_and_are_null_for_out_of_order_timestamps(
    orders, items
):
    assert (orders["plain"].lead_time_days, orders["plain"].days_late) == (7, -6)
    assert items["plain", 1].seller_processing_days == 3
    assert orders["backwards"].lead_time_days is None
    assert items["weekend", 1].seller_processing_days is None


def test_status_flags(orders):
    flags = {
        order_id: (order.is_delivered, order.is_canceled)
        for order_id, order in orders.items()
    }
    assert flags["just in time"] == (1, 0)
    assert flags["canceled"] == flags["unavailable"] == (0, 1)
    assert flags["tab"] == (0, 0)
    assert flags["no status"] == (None, None)


def test_complaint_flag_uses_lowest_valid_review_score(orders):
    assert [
        orders[order_id].is_complaint
        for order_id in ("plain", "weekend", "canceled", "tab")
    ] == [0, 1, None, None]


def test_gold_keeps_orders_without_items_and_drops_orphan_items(market, orders, items):
    assert orders["late, no items"].item_count == 0
    assert (orders[None].item_count, orders[None].review_score_min) == (0, None)
    silver_keys = index_by_key(market.items, "order_id", "order_item_id").keys()
    assert silver_keys - items.keys() == {
        ("nowhere", 1),
        ("only in feed", 1),
        (None, 1),
        (None, None),
    }


def test_categories_fall_back_from_translation_to_override_to_unknown(market):
    categories = to_multiset(market.products.drop("weight_g"))
    assert categories.total() == market.read("raw_products").count()
    assert {
        ("p1", "games", 0),
        ("p2", "pc_gamer", 1),
        ("p3", "unknown", 1),
        ("p4", "unknown", 0),
    } <= set(categories)


def test_overrides_canceled_statuses_and_complaint_threshold_are_configurable(market):
    translation_df = market.read("raw_category_translation")
    products_df = silver.products(
        market.read("raw_products"), translation_df, overrides={"Brinquedos": "x"}
    )
    assert {("p5", "x"), ("p2", "unknown")} <= set(
        to_multiset(products_df.select("product_id", "category"))
    )
    outcomes = facts.with_complaints(
        facts.with_delivery_metrics(market.orders, ["created"]),
        market.reviews,
        max_score=3,
    )
    outcomes = index_by_key(outcomes, "order_id")
    assert (outcomes["after rates"].is_canceled, outcomes["canceled"].is_canceled) == (
        1,
        0,
    )
    assert outcomes["no status"].is_complaint == 1


def test_weekly_kpis_keep_null_weeks_separate_and_flag_analysis_period_by_week_start(
    market,
):
    weeks = queries.weekly_kpis(market.spark, market.data_dir).collect()
    null_week_counts = [
        (week.orders, week.order_items) for week in weeks if week.week_start is None
    ]
    assert to_multiset(null_week_counts) == to_multiset([(1, None), (None, 1)])
    flags = {
        week.week_start: week.is_analysis_period for week in weeks if week.week_start
    }
    assert list(flags) == sorted(flags)
    assert (flags[date(2016, 12, 26)], flags[date(2018, 8, 27)]) == (False, True)


def test_revenue_is_the_same_at_every_grain(market, orders, items):
    revenue = sum(item.price_eur or 0 for item in items.values())
    assert sum(order.order_value_eur for order in orders.values()) == revenue
    for kpi_df in (
        kpis.compute_weekly_supplier_kpis(market.item_facts),
        kpis.supplier_scorecard(market.item_facts),
    ):
        assert sum(row.revenue_eur or 0 for row in kpi_df.collect()) == revenue
