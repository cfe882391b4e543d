from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.rows import make_change, make_delete_change, order
from tests.support import to_multiset, create_input_df
from waybill import cli
from waybill.model import kpis, silver
from waybill.model.changes import build_status_history
from waybill.model.marketplace import Marketplace
from waybill.plans.intraday import IntradayPipeline
from waybill.plans.order_book import OrderBook, get_first_inserts, register_orders
from waybill.plans.scorecard import StoredScorecard
from waybill.plans.silver import build_sales_tables, inputs_as_bronze
from waybill.sources.inputs import input_location


def changes(spark, *rows):
    return create_input_df(spark, "order_changes", rows)


def test_late_and_replayed_changes_do_not_revert_updates_or_deletes(spark, tmp_path):
    order_book = OrderBook(spark, str(tmp_path))
    order_book.seed(
        silver.orders(
            create_input_df(
                spark, "raw_orders", map(order, ["kept", "gone", "back", None])
            )
        )
    )
    newer_df = changes(
        spark,
        make_change(5, "2018-07-02", order("kept", None)),
        make_delete_change(6, "2018-07-02", "gone"),
        make_delete_change(7, "2018-07-02", "back"),
    )
    older_df = changes(
        spark,
        make_change(9, "2018-07-01", order("kept", "created")),
        make_change(1, "2018-07-02", order("gone")),
    )
    for batch_df in (
        newer_df,
        changes(spark, make_change(8, "2018-07-02", order("back", "shipped"))),
        older_df,
        newer_df,
    ):
        OrderBook(spark, str(tmp_path)).merge(batch_df)
    current_df = order_book.current().select(
        "order_id", "order_status", "last_change_id"
    )
    assert to_multiset(current_df) == to_multiset(
        [("kept", None, 5), ("back", "shipped", 8), (None, "delivered", None)]
    )
    assert order_book.movements(since=3).isEmpty()


def test_register_orders_keeps_first_seen_version(spark, warehouse):
    exported_df = silver.orders(
        create_input_df(spark, "raw_orders", [order("known"), order(None)])
    )
    changes_df = changes(
        spark,
        make_change(1, "2018-07-01", order("known", "created"), "insert"),
        make_change(2, "2018-07-02", order("new", "approved"), "insert"),
        make_change(3, "2018-07-01", order("new", "created"), "insert"),
        make_change(4, "2018-07-01", order("only updated")),
    )
    assert register_orders(warehouse, "register", exported_df, "export") == (1, 1)
    assert register_orders(
        warehouse, "register", get_first_inserts(changes_df), "feed"
    ) == (2, 1)
    stored_df = warehouse.read("register").select("order_id", "order_status", "origin")
    assert to_multiset(stored_df) == to_multiset(
        [("known", "delivered", "export"), ("new", "created", "feed")]
    )


def test_scorecard_refresh_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, folders, tmp_path
):
    market = Marketplace(spark, folders["odd"])
    location = str(tmp_path / "scorecard")
    order_book = OrderBook(spark, str(tmp_path / "orders"))
    scorecard = StoredScorecard(spark, location)
    order_book.seed(market.orders)
    scorecard.refresh(order_book, market)
    initial_files = set(tmp_path.glob("scorecard/*/*.parquet"))
    for batch_filter in ("change_id <= 5", "change_id > 5"):
        order_book.merge(market.read("order_changes").filter(batch_filter))
    for _ in range(2):
        scorecard.refresh(order_book, market)

    market.orders = order_book.current()
    assert to_multiset(scorecard.read()) == to_multiset(
        kpis.supplier_scorecard(market.item_facts)
    )
    assert scorecard.read().filter(F.col("month") == date(2017, 3, 1)).isEmpty()
    rewritten_partitions = {
        file.parent.name
        for file in initial_files ^ set(tmp_path.glob("scorecard/*/*.parquet"))
    }
    affected_months = [
        "__HIVE_DEFAULT_PARTITION__",
        "2017-03-01",
        "2018-03-01",
        "2018-04-01",
    ]
    assert rewritten_partitions == {f"month={month}" for month in affected_months}


def test_failed_intraday_merge_recovers_on_next_run(spark, folders, warehouse):
    market = Marketplace(spark, folders["odd"])
    intraday = IntradayPipeline(warehouse)
    build_sales_tables(warehouse, inputs_as_bronze(spark, folders["odd"]))
    intraday.merge(changes(spark))
    with mock.patch.object(
        kpis, "supplier_scorecard", side_effect=OSError("outage")
    ), pytest.raises(OSError):
        intraday.merge(market.read("order_changes"))
    feed_path = input_location(folders["odd"], "order_changes")
    assert (
        cli.main(
            [
                "--quiet",
                "merge-changes",
                "--schema",
                warehouse.schema,
                "--changes",
                feed_path,
            ]
        )
        == 0
    )

    market.orders = intraday.book.current()
    assert market.orders.filter("order_id = 'only in feed'").count() == 1
    assert to_multiset(intraday.scorecard.read()) == to_multiset(
        kpis.supplier_scorecard(market.item_facts)
    )


def test_status_history_follows_commit_order_and_keeps_zero_duration_versions(spark):
    changes_df = changes(
        spark,
        make_delete_change(4, "2018-07-03", "o"),
        make_change(3, "2018-07-03", order("o", "shipped")),
        make_change(2, "2018-07-02", order("o", " Created")),
        make_change(2, "2018-07-02", order("o", " Created")),
        make_change(9, "2018-07-01", order("o", "created"), arrived="2018-09-01"),
    )
    july_1 = datetime(2018, 7, 1)
    july_3 = datetime(2018, 7, 3)
    assert to_multiset(build_status_history(changes_df)) == to_multiset(
        [
            ("o", 1, "created", july_1, july_3, False, 2),
            ("o", 2, "shipped", july_3, july_3, False, 1),
            ("o", 3, "deleted", july_3, None, True, 1),
        ]
    )
