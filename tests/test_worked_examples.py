"""End-to-end query tests on small synthetic inputs with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from tests.rows import (
    make_change,
    make_check_result,
    make_delete_change,
    make_rate_csv,
    make_item,
    order,
    make_rate,
    make_response,
    make_review,
)
from tests.support import assert_same_rows, index_by_key, write_inputs
from waybill.catalog import discover_queries
from waybill.quality.history import utc_now

MARCH, APRIL, JULY = (date(2018, month, 1) for month in (3, 4, 7))
FIXED_BRL_RATES = [make_rate("2016-12-01", 4.0), make_rate("2018-12-01", 4.0)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_inputs(tmp_path, **tables)
    )


def assert_result_rows(result, *expected):
    assert_same_rows(result.collect(), expected)


def make_daily_sales(*days):
    """Build input tables with one order per given day, each with a single 40 BRL item."""
    orders = [
        order(f"o{n}", purchased=day and f"{day} 12:00:00")
        for n, day in enumerate(days)
    ]
    return {
        "raw_orders": orders,
        "raw_order_items": [make_item(row[0]) for row in orders],
    }


def test_late_delivery_attribution(run):
    orders = [
        order(order_id, delivered=f"2018-03-{day} 01:00:00")
        for order_id, day in zip("abcde", (16, 18, 19, 20, 15))
    ]
    missed_deadline = "2018-03-05 11:59:59"
    items = [
        make_item("a", limit=missed_deadline),
        make_item("a", "2", limit=None),
        make_item("b", limit="2018-03-05 12:00:00"),
    ]
    items += [
        make_item("c"),
        make_item("c", "2", limit=None),
        make_item("e", limit=missed_deadline),
    ]
    assert_result_rows(
        run("late_delivery_attribution", raw_orders=orders, raw_order_items=items),
        (MARCH, "supplier", 1, 1, 1, 0.25),
        (MARCH, "carrier", 1, 3, 3, 0.25),
        (MARCH, "unclear", 2, 9, 5, 0.5),
    )


def test_lane_performance(run):
    result = run(
        "lane_performance",
        raw_orders=[
            order("a"),
            order("b", delivered="2018-03-22 09:00:00"),
            order("c", delivered=None, customer=None),
        ],
        raw_order_items=[
            make_item("a"),
            make_item("a", "2"),
            make_item("b", freight=None),
            make_item("c", seller=None, freight=None),
        ],
        raw_sellers=[("s1", None, "xb"), ("s1", None, "XA"), ("s1", None, None)],
        raw_customers=[("c1", "u1", None, "XC")],
    )
    assert_result_rows(
        result,
        ("XA", "XC", 3, 16, 2, 0.5, 7, 20),
        ("unknown", "unknown", 1, 0, 1, None, None, None),
    )


def test_customer_cohorts(run):
    late_ts = "2018-03-20 09:00:00"
    orders = [
        order("a", delivered=late_ts),
        order("b"),
        order("c", purchased="2018-05-31 09:00:00"),
    ]
    orders += [order("d", delivered=late_ts, customer="c2"), order("e", customer=None)]
    result = run(
        "customer_cohorts",
        raw_orders=orders,
        raw_order_items=[make_item(order_id) for order_id in "abce"],
        raw_customers=[
            ("c1", "u1", None, None),
            ("c2", "u2", None, None),
            (None, "u3", None, None),
        ],
        rate_snapshot=FIXED_BRL_RATES,
    )
    assert_result_rows(
        result, (MARCH, "late", 0, 2, 20, 2, 1.0), (MARCH, "late", 2, 1, 10, 2, 0.5)
    )


def test_linked_order_groups(run):
    linked_reviews = [
        make_review("r1", "c"),
        make_review("r1", "b"),
        make_review("r2", "b", "2"),
        make_review("r2", "a"),
        make_review("r2", "a"),
    ]
    null_key_reviews = [
        make_review(None, "d", "x"),
        make_review(None, "e"),
        make_review("r1", None, "1"),
    ]
    result = run(
        "linked_order_groups", raw_order_reviews=linked_reviews + null_key_reviews
    )
    assert_result_rows(
        result,
        *[(order_id, "a", 3, 2, 2) for order_id in "abc"],
        ("d", "d", 1, 0, None),
        ("e", "e", 1, 0, 5),
    )


def test_revenue_all_currencies(run):
    rates = [
        make_rate("2018-03-01", 2.5, "QAA"),
        make_rate("2018-03-05", 0.0, "QAA"),
        make_rate("2018-04-01", 9.0, "QAB"),
    ]
    sales = make_daily_sales("2018-03-03", "2018-03-05", "2019-01-01", None)
    result = run(
        "revenue_all_currencies", **sales, rate_snapshot=FIXED_BRL_RATES + rates
    )
    assert_result_rows(
        result,
        (MARCH, "BRL", 2, 0, 80.0),
        (MARCH, "QAA", 1, 1, 25.0),
        (MARCH, "QAB", 0, 2, None),
    )


def test_rate_revision_impact(run):
    revisions = {"a": {"2018-03-02": 8.0}, "b": {"2018-03-02": 5.0, "2018-04-02": 2.0}}
    result = run(
        "rate_revision_impact",
        **make_daily_sales(
            "2018-03-01", "2018-03-03", "2018-04-02", "2018-04-03", None
        ),
        rate_snapshot=[make_rate("2018-03-01", 4.0), make_rate("2018-03-05", 4.0)],
        rate_feed_files=[
            make_response(name, make_rate_csv(rates))
            for name, rates in revisions.items()
        ],
    )
    assert_result_rows(result, (MARCH, 2, 1, 20, 18, -2), (APRIL, 2, 1, 0, 20, 20))


def test_stale_rate_exposure(run):
    rates = [
        make_rate("2018-03-02", 4.0),
        make_rate("2018-03-05", 0.0),
        make_rate("2018-03-07", 5.0),
    ]
    sales = make_daily_sales(*[f"2018-03-0{day}" for day in (2, 4, 5, 6, 7, 8)])
    result = run("stale_rate_exposure", **sales, rate_snapshot=rates)
    assert_result_rows(
        result,
        (MARCH, 0, 2, 18, 80),
        (MARCH, 2, 1, 10, 40),
        (MARCH, None, 3, None, 120),
    )


def test_period_revenue(run):
    sales = make_daily_sales(
        "2016-12-31", "2017-01-01", "2018-08-31", "2018-09-01", None
    )
    sales["raw_order_items"].append(make_item("o1", "2", price="-4.00"))
    assert_result_rows(
        run("period_revenue", **sales, rate_snapshot=FIXED_BRL_RATES), (196, 39, 76, 19)
    )


def test_period_average_rate(run):
    published_rates = {
        "2017-01-01": 3.0,
        "2017-08-31": 0.0,
        "2017-09-01": 9.0,
        "2018-01-05": float("nan"),
    }
    rates = [make_rate(*entry) for entry in published_rates.items()] + [
        make_rate("2017-01-01", 3.0),
        make_rate("2018-02-01", 7.0, "QAA"),
    ]
    result = run("period_average_rate", rate_snapshot=rates)
    assert_result_rows(
        result, ("BRL", date(2017, 1, 1), 2, 1.5), ("QAA", date(2018, 1, 1), 1, 7.0)
    )


def make_four_supplier_inputs():
    prices = [
        ("s4", "16"),
        ("s3", "8"),
        ("s2", "8"),
        ("s1", "8"),
        ("s1", "-8"),
        ("s5", "0"),
        (None, "400"),
    ]
    items = [
        make_item("a", str(n), price, seller=seller)
        for n, (seller, price) in enumerate(prices)
    ]
    return {
        "raw_orders": [order("a")],
        "raw_order_items": items,
        "rate_snapshot": FIXED_BRL_RATES,
    }


def test_category_top_suppliers(run):
    top_suppliers = [(1, "s4", 4, 0.4), (2, "s1", 2, 0.2), (3, "s2", 2, 0.2)]
    assert_result_rows(
        run("category_top_suppliers", **make_four_supplier_inputs()),
        *[("unknown", MARCH, *supplier, 4) for supplier in top_suppliers],
    )


def test_supplier_concentration(run):
    assert_result_rows(
        run("supplier_concentration", **make_four_supplier_inputs()),
        ("unknown", MARCH, 4, 10, 0.28, 1 / 0.28),
    )


STATUS_CHANGES = [
    make_change(1, "2018-07-01 10:00", order("a", "approved")),
    make_change(2, "2018-07-01 11:00", order("a", " Approved")),
    make_change(3, "2018-07-01 12:59", order("a", "shipped")),
    make_change(4, "2018-07-01 00:00", order("b", "approved")),
    make_delete_change(5, "2018-07-03 00:00", "b"),
    make_change(6, "2018-07-02 23:59", order("c", "approved")),
]


def test_status_durations(run):
    result = run("status_durations", order_changes=STATUS_CHANGES * 2)
    open_status_rows = [
        (status, JULY, 1, 1, None, None, None) for status in ("shipped", "deleted")
    ]
    assert_result_rows(result, ("approved", JULY, 3, 1, 2, 48, 48), *open_status_rows)


def test_orders_by_status_daily(run):
    counts = {"approved": (1, 2, 1), "shipped": (1, 1, 1)}
    expected = [
        (status, date(2018, 7, day), n)
        for status in counts
        for day, n in enumerate(counts[status], start=1)
    ]
    assert_result_rows(
        run("orders_by_status_daily", order_changes=STATUS_CHANGES),
        *expected,
        ("deleted", date(2018, 7, 3), 1),
    )


def test_change_feed_latency(run):
    arrival_times = [
        "07-01 10:00:59",
        "07-01 10:05:00",
        "07-01 10:05:30",
        "07-01 12:00:00",
        "07-02 00:00:00",
    ]
    changes = [
        make_change(n, "2018-07-01 10:00", order("a"), arrived=f"2018-{ts}")
        for n, ts in enumerate(arrival_times)
    ]
    result = run("change_feed_latency", order_changes=changes + [changes[3]] * 5)
    assert_result_rows(
        result, (JULY, 4, 5, 5, 120, 120), (date(2018, 7, 2), 1, 0, 840, 840, 840)
    )


def test_export_feed_drift(run):
    changes = [
        make_change(n, "2018-07-01", order(order_id))
        for n, order_id in enumerate(["same", "other", "lost"])
    ]
    changes += [
        make_delete_change(3, "2018-07-01", "kept"),
        make_delete_change(4, "2018-07-01", "gone"),
        make_delete_change(5, "2018-09-18", "same"),
    ]
    changes += [make_change(6, "2018-09-17 00:00:00", order("at the export"))]
    changes += [make_change(7, "2018-09-17 00:00:01", order("after"))]
    orders = [
        order("same"),
        order("other", "shipped", delivered=None),
        order("kept"),
        order("unmentioned"),
    ]
    assert_result_rows(
        run("export_feed_drift", raw_orders=orders, order_changes=changes),
        ("other", 1, "different", "order_status,delivered_customer_ts"),
        ("lost", 2, "missing", None),
        ("kept", 3, "deleted", None),
        ("at the export", 6, "missing", None),
    )


def test_orders_as_of(run):
    changes = [
        make_change(2, "2018-07-01", order("tie", "shipped")),
        make_change(1, "2018-07-01", order("tie", "approved")),
    ]
    changes += [make_delete_change(3, "2018-09-17", "tie")]
    changes += [
        make_change(4, "2018-07-01", order("gone")),
        make_delete_change(5, "2018-07-02", "gone"),
    ]
    assert_result_rows(
        run("orders_as_of", order_changes=changes)[
            "order_id", "order_status", "change_id"
        ],
        ("tie", "shipped", 2),
    )


def test_layer_reconciliation(run):
    items = [
        make_item("a"),
        make_item("a", "01", "7.00", seller="s2"),
        make_item("undated", price="5.00"),
        make_item("none", price="3.00"),
    ]
    result = run(
        "layer_reconciliation",
        raw_orders=[order("a"), order("undated", purchased=None)],
        raw_order_items=[
            *items,
            make_item("a"),
            make_item(None, price="x", seller=None),
        ],
        rate_snapshot=FIXED_BRL_RATES,
    )
    assert_result_rows(
        result,
        ("s1", 4, 88, 1, 40, 1, 3, 2, 45, 1, 5),
        ("s2", 1, 7, 1, 7, 0, 0, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0),
    )


def test_cast_loss_report(run):
    items = [
        make_item("a", price=price)
        for price in ("1.50", None, "R$ 2", "R$ 2", "1,50", "1,50", "x")
    ]
    losses = index_by_key(run("cast_loss_report", raw_order_items=items), "column_name")
    assert len(losses) == 11 and losses["price"] == (
        "raw_order_items",
        "price",
        7,
        1,
        5,
        "1,50",
        2,
    )
    assert losses["review_score"] == (
        "raw_order_reviews",
        "review_score",
        0,
        0,
        0,
        None,
        0,
    )


def test_duplicate_conflicts(run):
    sellers = (
        [("copy", None, "XA")] * 2
        + [("clash", "Vila", "XA")] * 2
        + [("clash", None, "xa"), ("once", None, None)]
    )
    result = run(
        "duplicate_conflicts", raw_sellers=sellers + [(None, "Vila", "XA")] * 2
    )
    assert_result_rows(
        result,
        ("raw_sellers", "copy", 2, 1, ""),
        ("raw_sellers", "clash", 3, 2, "seller_city,seller_state"),
    )


def test_dq_regression_alerts(run):
    runs = [
        (1, 0, 10),
        (2, 0, 0),
        (3, 1, 10),
        (4, 1, 5),
        (4, 1, 15),
        (5, 1, 4),
        (6, 0, 4),
    ]
    history = [
        make_check_result(f"2018-07-0{day}", 1, failed, total)
        for day, failed, total in runs
    ]
    assert_result_rows(
        run(
            "dq_regression_alerts",
            dq_history=[*history, make_check_result("2018-07-03", 2, 5, 5)],
        ),
        (datetime(2018, 7, 3), 1, datetime(2018, 7, 1), 0.1, 0.0, True),
        (datetime(2018, 7, 5), 1, datetime(2018, 7, 4), 0.25, 0.1, False),
    )


def test_documented_table(run):
    sales = make_daily_sales("2018-03-04", "2018-03-05", "2018-03-11", "2019-01-01")
    columns = index_by_key(
        run("documented_table", **sales, rate_snapshot=FIXED_BRL_RATES), "column_name"
    )
    assert len(columns) == 15
    assert {(row.table_name, row.total_rows) for row in columns.values()} == {
        ("gold_weekly_kpis", 3)
    }
    assert all(
        row.table_comment.startswith("One row per purchase week")
        for row in columns.values()
    )
    metadata = {
        name: (row.data_type, row.filled_rows, bool(row.column_comment))
        for name, row in columns.items()
    }
    assert metadata["week_start"] == ("date", 3, False)
    assert metadata["revenue_eur"] == ("decimal(22,2)", 2, True)
    assert metadata["complaint_rate"] == ("double", 0, True)


@pytest.mark.parametrize("name", ["check_suite", "check_results", "append_history"])
def test_check_run_ts_defaults_to_current_time(run, name):
    start_ts = utc_now()
    (run_ts,) = {row.run_ts for row in run(name).collect()}
    assert start_ts <= run_ts <= utc_now()
