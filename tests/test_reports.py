"""Boundary-condition tests for the reports, with hand-calculated expected values."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    create_df,
    create_input_df,
)
from waybill.functions.periods import Period
from waybill.reports import (
    cube,
    customers,
    delivery,
    products,
    revenue,
    stock,
    suppliers,
)

ITEM_FACTS_SCHEMA = (
    "order_id string, seller_id string, product_id string, purchase_date date, price_brl decimal(12,2), "
    "price_eur decimal(12,2), handover_on_time int, lead_time_days int, is_canceled int"
)
ORDER_FACTS_SCHEMA = (
    "order_id string, customer_id string, purchase_date date, estimated_delivery_date date, delivered_date date, "
    "is_delivered int, is_canceled int, delivery_on_time int, lead_time_days int, days_late int, is_complaint int, "
    "order_value_eur decimal(22,2)"
)


def march_date(day):
    return date(2018, 3, day)


def items(spark, rows):
    return create_df(
        spark,
        ITEM_FACTS_SCHEMA,
        [{"purchase_date": march_date(1), "price_eur": 1, **row} for row in rows],
    )


def orders(spark, rows):
    return create_df(
        spark,
        ORDER_FACTS_SCHEMA,
        [
            {"purchase_date": march_date(1), "order_value_eur": 10, **row}
            for row in rows
        ],
    )


def test_pareto_top_80_excludes_supplier_after_exact_threshold(spark):
    late_items = [
        {"seller_id": seller, "handover_on_time": 0} for seller in "bbbbBBBBac"
    ]
    pareto_df = suppliers.late_handover_pareto(
        items(spark, [*late_items, {"seller_id": "d", "handover_on_time": 1}])
    )
    assert to_multiset(
        pareto_df.select("position", "seller_id", "cumulative_share", "in_top_80")
    ) == to_multiset(
        [
            (1, "B", 0.4, True),
            (2, "b", 0.8, True),
            (3, "a", 0.9, False),
            (4, "c", 1.0, False),
        ]
    )


def test_handover_trend_window_includes_inactive_months(spark):
    sales = [
        {
            "seller_id": "s",
            "purchase_date": date(2018, month, 28),
            "handover_on_time": on_time,
        }
        for month, on_time in [(1, 1), (6, 0), (7, None)]
    ]
    trend = suppliers.handover_trend(items(spark, sales)).orderBy("month").collect()
    assert [row.revenue_eur_3m for row in trend] == [1, 1, 1, 0, 0, 1, 2]
    assert [row.otd_prior_3m for row in trend] == [None, None, None, 1, 1, 1, None]
    assert [row.month.month for row in trend if row.is_declining] == [6]


def test_abc_xyz_classification_at_thresholds(spark):
    sales_by_product = {
        "a": (20, [1, 1, 1, 2]),
        "b": (15, [2]),
        "c": (Decimal("2.50"), [1, 2]),
    }
    sales = [
        {
            "product_id": product,
            "price_eur": price,
            "purchase_date": date(2018, month, 1),
        }
        for product, (price, months) in sales_by_product.items()
        for month in months
    ]
    classes_df = products.classify_abc_xyz(
        items(spark, sales), Period(date(2018, 1, 1), date(2018, 2, 28))
    )
    assert to_multiset(
        classes_df.select("product_id", "abc_class", "demand_cv", "xyz_class")
    ) == to_multiset([("a", "A", 0.5, "X"), ("b", "B", 1.0, "Y"), ("c", "C", 0.0, "X")])


def test_prices_are_forward_filled_only_between_sales(spark):
    sales = [
        ("a", 1, 10),
        ("a", 1, 12),
        ("a", 4, 20),
        ("b", 2, 30),
        ("c", 6, 5),
        ("c", 9, 0),
    ]
    items_df = items(
        spark,
        [
            {"product_id": p, "purchase_date": march_date(day), "price_brl": brl}
            for p, day, brl in sales
        ],
    )
    levels_df = products.price_levels(
        items_df, create_df(spark, "product_id string, category string", [])
    )
    assert to_multiset(
        levels_df.select(
            F.day("day"), "listed_products", "filled_products", "avg_price_brl"
        )
    ) == to_multiset(
        [(1, 1, 0, 10), (2, 2, 1, 20), (3, 1, 1, 10), (4, 1, 0, 20), (6, 1, 0, 5)]
    )


@pytest.mark.parametrize(
    ("on_time", "signal"), [(80, "low"), (81, "normal"), (99, "normal"), (100, "high")]
)
def test_control_chart_limits_are_inclusive(spark, on_time, signal):
    weekly_counts = {
        date(2018, 1, 1): (0, 50),
        date(2018, 1, 8): (9, 10),
        march_date(5): (on_time, 100),
    }
    order_rows = [
        {"purchase_date": week_start, "delivery_on_time": int(i < on_time_count)}
        for week_start, (on_time_count, order_count) in weekly_counts.items()
        for i in range(order_count)
    ]
    chart = delivery.build_control_chart(
        orders(spark, order_rows),
        create_df(spark, "customer_id string, state string", []),
    )
    chart = index_by_key(chart, "week_start")
    assert (chart[march_date(5)].baseline_otd, chart[march_date(5)].signal) == (
        0.9,
        signal,
    )
    assert chart[date(2018, 1, 1)].signal is None


def test_daily_backlog_counts_orders_open_at_end_of_day(spark):
    order_rows = [
        {
            "purchase_date": date(2017, 1, 1),
            "estimated_delivery_date": march_date(2),
            "delivered_date": march_date(3),
        },
        {
            "purchase_date": march_date(4),
            "estimated_delivery_date": march_date(1),
            "order_value_eur": 5,
        },
        {"purchase_date": march_date(5), "delivered_date": march_date(9)},
        {"purchase_date": march_date(2), "delivered_date": march_date(1)},
        {"is_canceled": 1},
        {"is_delivered": 1},
    ]
    backlog_df = (
        delivery.compute_daily_backlog(
            orders(spark, order_rows), Period(march_date(1), march_date(5))
        )
        .orderBy("day")
        .drop("day")
    )
    assert [tuple(row) for row in backlog_df.collect()] == [
        (1, 0, 10),
        (1, 1, 10),
        (0, 0, 0),
        (1, 1, 5),
        (2, 1, 15),
    ]


def test_week_rankings_break_ties_by_earliest_week(spark):
    rows = [
        {"purchase_date": day, "delivery_on_time": 0}
        for day in (march_date(20), march_date(6), None, None)
    ]
    assert delivery.find_worst_weeks(
        orders(spark, rows)
    ).first().week_start == march_date(5)
    assert revenue.peak_weeks(
        orders(spark, rows), items(spark, rows)
    ).first().week_start == march_date(5)


def test_lateness_band_upper_bounds_are_inclusive(spark):
    order_rows = [
        {"days_late": days, "is_complaint": int(days != -9)}
        for days in (-9, 0, 1, 3, 4, 7, 8, None)
    ]
    bands_df = customers.complaints_by_band(orders(spark, order_rows)).select(
        "band", "orders", "expected_complaints"
    )
    assert to_multiset(bands_df) == to_multiset(
        [
            ("on_time", 2, 1),
            ("1-3", 2, 1),
            ("4-7", 2, 1),
            ("8+", 1, 0.5),
            ("unknown", 1, 0.5),
        ]
    )


def test_cube_counts_distinct_orders_and_distinguishes_nulls_from_subtotals(spark):
    item_rows = [
        {
            "order_id": "o",
            "seller_id": "s",
            "product_id": product,
            "purchase_date": None,
        }
        for product in "aab"
    ]
    items_df = items(spark, item_rows).withColumns(
        {"category": F.col("product_id"), "customer_state": F.lit("XA")}
    )
    cube_df = cube.build_item_cube(items_df).select(
        "rollup_id", "category", "order_items", "orders", "active_suppliers"
    )
    assert to_multiset(cube_df) == to_multiset(
        [
            (rollup_id, category, count, 1, 1)
            for rollup_id in (0, 1, 4, 5)
            for category, count in [("a", 2), ("b", 1)]
        ]
        + [(rollup_id, None, 3, 1, 1) for rollup_id in (2, 3, 6, 7)]
    )


def test_revenue_growth_is_null_when_base_is_zero(spark):
    sales = [
        {"purchase_date": date(2017, 8, 31), "price_brl": 100, "price_eur": 0},
        {"purchase_date": date(2017, 9, 1), "price_brl": 999},
        {"purchase_date": date(2018, 1, 1), "price_brl": 250},
    ]
    assert tuple(revenue.revenue_growth(items(spark, sales)).first()) == (
        100,
        250,
        0,
        1,
        150,
        None,
        None,
    )


def test_revenue_bridge_applies_volume_price_and_fx_effects_in_order(spark):
    sales = [
        ("kept", 2017, 30, 10),
        *[("kept", 2018, 36, 9)] * 2,
        ("old", 2017, 3, 1),
        (None, 2018, 8, 2),
    ]
    sales += [
        ("kept", 2017, -9, -3),
        ("refund", 2018, -20, -5),
        ("gift", 2018, 0, 0),
        ("unconverted", 2018, 7, None),
    ]
    columns = ("product_id", "purchase_date", "price_brl", "price_eur")
    items_df = items(
        spark,
        [
            dict(zip(columns, (product, date(year, 5, 1), *prices)))
            for product, year, *prices in sales
        ],
    )
    bridge_df = revenue.build_revenue_bridge(
        items_df, create_df(spark, "product_id string, category string", [])
    )
    assert to_multiset(bridge_df) == to_multiset(
        [("unknown", 8, -1, 2, 10, 4, -6, -2, 15)]
    )
    assert to_multiset(bridge_df["base_eur", "current_eur"]) == to_multiset(
        revenue.revenue_growth(items_df)["base_eur", "current_eur"]
    )


def test_delivery_survival_right_censors_open_orders(spark):
    order_rows = [
        *[
            {"delivered_date": march_date(1 + days), "lead_time_days": days}
            for days in (2, 6, 20)
        ],
        {"purchase_date": march_date(6)},
        {"purchase_date": march_date(11)},
        {"is_canceled": 1},
        {"is_delivered": 1},
    ]
    survival_df = delivery.estimate_delivery_survival(
        orders(spark, order_rows), as_of=march_date(11)
    )
    assert to_multiset(
        survival_df.select(
            "days", "at_risk", "still_open", F.round("delivered_share", 9)
        )
    ) == to_multiset(
        [(2, 4, 0, 0.25), (4, 3, 1, 0.25), (6, 2, 0, 0.625), (9, 1, 1, 0.625)]
    )


def create_inventory_inputs(spark, sale_days, lead_times):
    sales = [
        {"product_id": product, "purchase_date": march_date(day)}
        for product in sale_days
        for day in sale_days[product]
    ]
    restocks = [
        (n, product, date(2018, 2, 1), date(2018, 2, 1 + lead_time), 1)
        for n, (product, lead_time) in enumerate(lead_times)
    ]
    excluded_restocks = [
        (90 + n, "even", march_date(2), received, 1)
        for n, received in enumerate([march_date(1), None, march_date(30)])
    ]
    canceled_sale = {"product_id": "even", "is_canceled": 1}
    return items(spark, [*sales, canceled_sale]), create_input_df(
        spark, "restock_orders", restocks * 2 + excluded_restocks
    )


def test_reorder_points_cover_sold_products_and_increase_with_variability(spark):
    sale_days = {
        "even": [1, 2, 3, 4],
        "lumpy": [1, 1, 3, 3],
        "erratic": [1, 2, 3, 4],
        "later": [9],
        "never restocked": [4],
    }
    input_dfs = create_inventory_inputs(
        spark,
        sale_days,
        [("even", 9), ("lumpy", 9), ("erratic", 7), ("erratic", 11), ("unsold", 3)],
    )
    reorder_df = stock.reorder_points(
        *input_dfs, Period(march_date(1), march_date(4)), service_level=0.975
    )
    assert to_multiset(
        reorder_df.select(
            "product_id", "restocks", F.round("safety_stock", 2), "reorder_point"
        )
    ) == to_multiset(
        [
            ("even", 1, 0, 9),
            ("lumpy", 1, 5.88, 15),
            ("erratic", 2, 3.92, 13),
            ("later", 0, 0, 0),
            ("never restocked", 0, None, None),
        ]
    )


def test_service_level_simulation_matches_reference_implementation(spark):
    rng = random.Random(8)
    sale_days = {
        f"p{n}": rng.choices(rng.sample(range(1, 32), 1 + n), k=5 + 3 * n)
        for n in range(25)
    }
    lead_times = {product: rng.choice([0, 1, 4, 27]) for product in sale_days}

    def simulate_daily_inventory(product, service_level, z):
        demand = [sale_days[product].count(day) for day in range(1, 32)]
        lead_time = lead_times[product]
        reorder_point = math.ceil(
            Fraction(sum(demand) * lead_time, 31)
            + Fraction(z * math.sqrt(lead_time * pvariance(demand)))
        )
        on_hand = order_up_to = reorder_point + math.ceil(
            Fraction(28 * sum(demand), 31)
        )
        on_order = {}
        lost_sales = []
        stock_levels = []
        order_count = 0
        for day, daily_demand in enumerate(demand):
            on_hand += on_order.pop(day, 0)
            lost_sales.append(max(daily_demand - on_hand, 0))
            stock_levels.append(on_hand := max(on_hand - daily_demand, 0))
            if on_hand + sum(on_order.values()) <= reorder_point:
                on_order[day + max(lead_time, 1)], order_count = (
                    order_up_to - on_hand - sum(on_order.values()),
                    order_count + 1,
                )
        return (
            product,
            service_level,
            sum(demand),
            sum(lost_sales),
            31 - lost_sales.count(0),
            order_count,
            fmean(stock_levels),
            fmean(stock_levels),
        )

    expected = [
        simulate_daily_inventory(product, *policy)
        for product in sale_days
        for policy in stock.SERVICE_LEVELS.items()
    ]
    simulated_df = stock.simulate_service_levels(
        *create_inventory_inputs(spark, sale_days, lead_times.items()),
        Period(march_date(1), march_date(31)),
    )
    assert_same_rows(simulated_df.collect(), expected)
    assert any(row[3] for row in expected)
