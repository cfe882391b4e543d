"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, data_dir, final_plan, create_df
from waybill.catalog import discover_queries
from waybill.model import facts, queries
from waybill.model.marketplace import Marketplace
from waybill.operators import joins, layout
from waybill.operators.dedupe import latest_row
from waybill.operators.layout import Layout, choose_layout
from waybill.reports.queries import category_top_suppliers
from waybill.session import session_settings
from waybill.sources import keyed_table
from waybill.sources.keyed_table import KeyedTable

# Disable auto-broadcast and lower the skew thresholds so that Spark plans the sample data as it would large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def market(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield Marketplace(spark, data_dir("sf0.01"))


@pytest.fixture
def any_size_is_large(monkeypatch):
    monkeypatch.setattr(layout, "MIN_BUCKET_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_PREFILTER_BYTES", 0)


@pytest.fixture
def always_bucketed(any_size_is_large, monkeypatch):
    monkeypatch.setattr(layout, "MAX_IMBALANCE", float("inf"))


def count_order_shuffles(plan):
    return len(
        re.findall(
            r"Exchange hashpartitioning\((?:coalesce\()?(?:order_id|_other_key)", plan
        )
    )


def find_table_scans(plan, table):
    return re.findall(rf"FileScan parquet \[([^\]]*)\].*{table}", plan)


def create_skewed_items(market):
    """Return the raw items plus a copy of each, with all copies assigned to a single order."""
    items_df = market.read("raw_order_items")
    hot_key_columns = {
        "order_id": F.lit(
            market.orders.filter(F.isnotnull("order_id")).first().order_id
        ),
        "order_item_id": (F.monotonically_increasing_id() + 1000).cast("string"),
    }
    return items_df.union(items_df.withColumns(hot_key_columns))


def with_raw_items(market, raw_items_df):
    original_read = market.read
    market.read = lambda table: (
        raw_items_df if table == "raw_order_items" else original_read(table)
    )
    return market


def test_skewed_order_is_split_across_tasks(market):
    with_raw_items(market, create_skewed_items(market))
    for result_df in (
        market.items,
        market.item_facts,
        facts.compute_order_totals(market.euro_sales),
    ):
        assert "skew=true" in final_plan(result_df)


def test_detected_hot_key_is_split_without_aqe(market, any_size_is_large):
    with_raw_items(market, create_skewed_items(market))
    with session_settings(market.spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = to_multiset(
            market.item_facts.select(F.spark_partition_id())
        )
    assert max(rows_per_partition.values()) < 1.5 * rows_per_partition.total() / 8


def test_layout_stays_bucketed_with_many_partitions_and_few_null_keys(
    spark, any_size_is_large
):
    df = spark.range(2_000_000).select(
        F.when(F.col("id") % 1000 > 0, F.col("id")).alias("order_id")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert choose_layout(df, "order_id") == Layout(
            "order_id", 1000, frozenset([None])
        )


def test_hot_key_is_detected_with_coarse_shuffle_statistics(market):
    ids_df = market.spark.range(100_000)
    skewed_df = ids_df.withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with session_settings(market.spark, {"spark.sql.shuffle.partitions": "40"}):
        assert "skew=true" in final_plan(
            joins.lookup(skewed_df, ids_df.toDF("key"), "key").agg(F.sum("id"))
        )


def test_deduplication_uses_partial_aggregation_before_shuffle(market):
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*partial_min",
        final_plan(market.orders),
    )


def test_category_top_suppliers_applies_window_group_limit_before_shuffle(market):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(category_top_suppliers(market.spark, market.data_dir)),
    )


def test_weekly_kpis_scans_each_input_once_and_broadcasts_only_rates(market):
    plan = final_plan(queries.weekly_kpis(market.spark, market.data_dir))
    assert [
        len(find_table_scans(plan, table))
        for table in ("raw_orders", "raw_order_items", "raw_order_reviews")
    ] == [1, 1, 1]
    assert "review_comment_message" not in plan
    assert plan.count("BroadcastExchange") == 1
    assert "EqualTo(currency,BRL)" in plan


def test_small_table_skips_skew_detection_and_bucketing(market):
    assert market.layout == Layout("order_id", buckets=None, hot_keys=frozenset())


@pytest.mark.parametrize("hot_key", ["one order", None])
def test_only_hot_keys_are_excluded_from_bucketing(market, any_size_is_large, hot_key):
    items_df = market.read("raw_order_items")
    assert choose_layout(items_df, "order_id") == Layout("order_id", 8)
    skewed_df = items_df.union(items_df).union(
        items_df.withColumn("order_id", F.lit(hot_key))
    )
    assert choose_layout(skewed_df, "order_id") == Layout(
        "order_id", 8, frozenset([hot_key])
    )


def test_control_totals_cleans_orders_and_items_once_and_rescans_only_for_counts(
    market,
):
    plan = final_plan(
        discover_queries()["control_totals"](market.spark, market.data_dir)
    )
    assert (
        find_table_scans(plan, "raw_orders")
        == find_table_scans(plan, "raw_order_items")
        == [""]
    )
    assert sorted(
        scan.partition("#")[0] for scan in find_table_scans(plan, "raw_order_reviews")
    ) == ["", "order_id", "review_id"]


@pytest.mark.parametrize(
    "query", [queries.fact_orders, queries.fact_order_items, queries.weekly_kpis]
)
def test_unskewed_inputs_are_each_scanned_and_shuffled_once(
    market, any_size_is_large, query
):
    plan = re.sub(
        "ReusedExchange.*", "", final_plan(query(market.spark, market.data_dir))
    )
    assert (len(find_table_scans(plan, "raw_order")), count_order_shuffles(plan)) == (
        3,
        3,
    )


def test_batch_above_broadcast_limit_does_not_shuffle_stored_rows(
    market, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    spark = market.spark
    schema = "shelf bigint, units bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["shelf"], snapshot_every=2)
    table.upsert(
        0,
        spark.range(20_000).select(
            F.nullifzero("id").alias("shelf"), F.col("id").alias("units")
        ),
    )
    for batch_id in (1, 2, 3):
        updates_df = create_df(
            spark,
            schema,
            [(None, batch_id), (batch_id, 100), (500, batch_id), (-batch_id, 0)],
        )
        table.merge(batch_id, updates_df, latest_row(["units"], ["units"]))
        matched_df = table.matching(updates_df)
        assert to_multiset(matched_df) == to_multiset(
            [(None, batch_id), (batch_id, 100), (500, 500), (-batch_id, 0)]
        )
        (join_subplan,) = re.findall(
            r"(?s)Join \[_hash.*?Bucketed: true", final_plan(matched_df)
        )
        assert "Exchange" not in join_subplan
    assert table.read().count() == 20_003 and not spark.catalog.listTables("default")


@pytest.mark.parametrize(("limit", "remaining"), [(3, 3), (2, 1000)])
def test_prefilter_broadcasts_only_batches_within_key_limit(
    market, any_size_is_large, monkeypatch, limit, remaining
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    candidates_df = joins.prefilter_by_keys(
        market.spark.range(1000), market.spark.range(3), ["id"]
    )
    assert candidates_df.count() == remaining
    assert ("BroadcastExchange" in final_plan(candidates_df)) == (limit == 3)


def test_prefiltered_merge_handles_hash_collisions(
    spark, any_size_is_large, warehouse, tmp_path
):
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) collide.
    schema = "shelf int, slot int, units int"
    keys = ["shelf", "slot"]
    existing_df = create_df(spark, schema, [(1, None, 5), (None, None, 6), (2, 2, 7)])
    batch_df = create_df(spark, schema, [(None, 1, 8), (None, None, 9)])
    table = KeyedTable(spark, str(tmp_path), schema, keys)
    table.upsert(0, existing_df)
    assert to_multiset(table.matching(batch_df)) == to_multiset([(None, None, 6)])
    assert [
        warehouse.insert_new("stock", df, keys).inserted
        for df in (existing_df, batch_df)
    ] == [3, 1]


def test_prefiltered_merge_matches_keys_of_narrower_type(
    spark, any_size_is_large, warehouse
):
    batches = [
        create_df(spark, f"shelf {key_type}, units int", [(1, 5)])
        for key_type in ("bigint", "int")
    ]
    assert [
        warehouse.insert_new("stock", df, ["shelf"]).inserted for df in batches
    ] == [1, 0]
