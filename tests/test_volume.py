"""Tests for the storage size and shuffle volume of the jobs."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    final_plan,
    create_df,
    create_input_df,
    write_inputs,
)
from waybill.model.marketplace import Marketplace
from waybill.operators import layout
from waybill.operators.dedupe import latest_row
from waybill.operators.sizes import estimated_bytes
from waybill.plans import scorecard, star
from waybill.plans.gate import publish_gold
from waybill.plans.gold import GOLD_TABLES, derive_facts
from waybill.plans.order_book import OrderBook
from waybill.plans.queries import star_schema_build
from waybill.plans.silver import build_sales_tables, build_silver, inputs_as_bronze
from waybill.quality.history import HISTORY_TABLE, record_run
from waybill.session import session_settings
from waybill.sources import buckets, keyed_table
from waybill.sources.inputs import EXPORT_COLUMNS
from waybill.streaming.totals import RunningTotals


def list_data_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def get_compression_codecs(*dfs):
    footers = [pq.read_metadata(file) for df in dfs for file in list_data_files(df)]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def generate_order_ids(spark, count):
    return spark.range(count).select(
        F.md5(F.col("id").cast("string")).alias("order_id")
    )


def write_synthetic_bronze_table(warehouse, export, count, **exprs):
    columns = [
        F.expr(exprs.get(name, "NULL")).cast("string").alias(name)
        for name in EXPORT_COLUMNS[export]
    ]
    warehouse.replace(f"bronze_{export}", warehouse.spark.range(count).select(columns))


def test_32_digit_hex_ids_compress_to_under_20_bytes_each(spark, warehouse):
    warehouse.replace("ids", generate_order_ids(spark, 100_000))
    assert (
        sum(file.stat().st_size for file in list_data_files(warehouse.read("ids")))
        < 20 * 100_000
    )


def test_warehouse_compresses_ids_better_than_default_zstd_level(
    spark, warehouse, tmp_path
):
    ids_df = generate_order_ids(spark, 400_000)
    location = str(tmp_path / "ids")
    warehouse.replace("ids", ids_df)
    ids_df.write.parquet(location, compression="zstd")
    dfs = warehouse.read("ids"), spark.read.parquet(location)
    warehouse_bytes, default_bytes = (
        sum(file.stat().st_size for file in list_data_files(df)) for df in dfs
    )
    assert warehouse_bytes < 0.98 * default_bytes


@pytest.mark.parametrize("partitions", [12, 200])
def test_table_stays_bucketed_with_more_shuffle_partitions(
    spark, warehouse, partitions
):
    warehouse.replace("ids", generate_order_ids(spark, 1_200_000))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert (
            layout.choose_layout(warehouse.read("ids"), "order_id").buckets
            == partitions
        )


def test_bucket_count_scales_with_items_and_gold_joins_avoid_shuffle(spark, warehouse):
    unique_id_expr = "md5(string(id))"
    repeated_id_expr = "md5(string(id div 7))"
    write_synthetic_bronze_table(warehouse, "orders", 100_000, order_id=unique_id_expr)
    write_synthetic_bronze_table(
        warehouse, "order_reviews", 1000, order_id=unique_id_expr
    )
    item_exprs = {
        "order_id": repeated_id_expr,
        "order_item_id": "id % 7",
        "product_id": "sha2(string(id), 256)",
    }
    write_synthetic_bronze_table(warehouse, "order_items", 700_000, **item_exprs)
    warehouse.replace("bronze_fx_rates", create_input_df(spark, "rate_snapshot", []))
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        original_conf = spark.conf.getAll
        _, *sales_dfs = map(
            warehouse.read, build_sales_tables(warehouse, warehouse.read)
        )
        assert (
            max(
                pq.read_metadata(file).num_rows
                for df in sales_dfs
                for file in list_data_files(df)
            )
            < 300_000
        )
        assert [len(list_data_files(df)) for df in sales_dfs] == [3, 3, 3]
        assert spark.conf.getAll == original_conf
        for fact_df, expected_rows in zip(
            derive_facts(warehouse).values(), [100_000, 700_000], strict=True
        ):
            counts = fact_df.agg(*map(F.count, fact_df.columns))
            assert (
                "Exchange hashpartitioning" not in final_plan(counts)
                and counts.collect()[0][0] == expected_rows
            )


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
@pytest.mark.parametrize(("rows", "buckets"), [(0, 4), (400, 4), (401, 5), (5000, 20)])
def test_partitions_scale_with_largest_table_within_session_limits(
    spark, monkeypatch, setting, rows, buckets
):
    monkeypatch.setattr(layout, "MIN_BUCKET_BYTES", 0)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 100)
    bounds = {
        f"spark.sql.{setting}": "4",
        "spark.sql.sources.bucketing.maxBuckets": "20",
    }
    with session_settings(spark, bounds), layout.scale_shuffle_partitions(
        spark.range(10), spark.range(rows)
    ):
        assert layout.choose_layout(spark.range(10), "id").buckets == buckets


def test_quality_check_partitions_scale_with_review_count(
    spark, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(layout, "MIN_BUCKET_BYTES", 0)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 10)
    reviews = [
        {"review_id": f"review {i % 100}", "order_id": f"order {i}"} for i in range(120)
    ]
    partition_counts = set()

    def record_run_spy(warehouse, results, run_ts):
        partition_counts.update(
            re.findall(
                r"Exchange hashpartitioning\(review_id#\d+, (\d+)\)",
                final_plan(results),
            )
        )
        return record_run(warehouse, results, run_ts)

    monkeypatch.setattr("waybill.plans.silver.record_run", record_run_spy)
    build_silver(
        warehouse,
        bronze=inputs_as_bronze(
            spark, write_inputs(tmp_path, raw_order_reviews=reviews)
        ),
    )
    assert partition_counts == {"12"}
    duplicate_check_df = warehouse.read(HISTORY_TABLE).filter("check_id = 10")
    assert to_multiset(
        duplicate_check_df.select("failed_rows", "total_rows")
    ) == to_multiset([(20, 120)])


@pytest.mark.parametrize(("count", "is_shuffled"), [(3, False), (40, True)])
def test_write_buckets_shuffles_only_for_large_bucket_counts(
    spark, tmp_path, count, is_shuffled
):
    sc = spark.sparkContext
    location = str(tmp_path / "buckets")
    sc.setLocalProperty("spark.jobGroup.id", location)
    try:
        buckets.write_buckets(spark.range(1000), location, "id", count)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert to_multiset(
        buckets.read_buckets(spark, location, "id bigint", "id", count)
    ) == to_multiset(spark.range(1000))
    assert (len(sc.statusTracker().getJobIdsForGroup(location)) > 1) == is_shuffled


def test_candidates_exclude_rows_superseded_by_bucketed_upsert(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    schema = "shelf bigint, units bigint"
    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["shelf"])
    table.upsert(0, create_df(spark, schema, [(1, -1), (2, -1)]))
    table.upsert(1, spark.range(20_000).selectExpr("id AS shelf", "id AS units"))
    assert len(list(tmp_path.glob("*buckets*"))) == 1
    assert to_multiset(
        table.candidates(create_df(spark, schema, [(1, 0)]))
    ) == to_multiset([(1, 1)])


def test_merge_and_running_totals_handle_key_hash_collisions(spark, tmp_path):
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) collide.
    schema = "shelf int, slot int, units int"
    keys = {"shelf": "int", "slot": "int"}
    table = keyed_table.KeyedTable(spark, str(tmp_path / "rows"), schema, list(keys))
    totals = RunningTotals(spark, str(tmp_path / "totals"), keys, {"units": "bigint"})
    for batch_id, row in enumerate([(1, None, 5), (None, 1, 8)]):
        table.merge(
            batch_id, create_df(spark, schema, [row]), latest_row(["units"], ["units"])
        )
        totals.adjust(batch_id, table.changes(batch_id))
    assert to_multiset(table.changes(1)) == to_multiset([(None, 1, 8, 1)])
    assert to_multiset(totals.read()) == to_multiset(
        [(1, None, 1, 5, 1), (None, 1, 1, 8, 1)]
    )
    assert spark.read.parquet(f"{tmp_path}/totals/*").count() == 2


def test_scorecard_refresh_caches_only_required_order_columns(spark, folders, tmp_path):
    marketplace = Marketplace(spark, folders["odd"])
    order_book = OrderBook(spark, str(tmp_path / "orders"))
    stored_scorecard = scorecard.StoredScorecard(spark, str(tmp_path / "scorecard"))
    order_book.seed(marketplace.orders)
    with mock.patch.object(scorecard, "cached", wraps=scorecard.cached) as cached_spy:
        stored_scorecard.refresh(order_book, marketplace)
    assert cached_spy.call_args.args[0].columns == [
        "order_id",
        "purchase_date",
        "approved_ts",
        "delivered_carrier_ts",
    ]
    assert get_compression_codecs(order_book.current(), stored_scorecard.read()) == {
        "ZSTD"
    }


def test_medium_sized_gold_publish_avoids_join_shuffle_and_uses_zstd(
    spark, folders, warehouse, monkeypatch
):
    bronze = inputs_as_bronze(spark, folders["odd"])
    # Set the minimum bucket size so that the items fill five of the session's eight buckets.
    monkeypatch.setattr(
        layout, "MIN_BUCKET_BYTES", estimated_bytes(bronze("bronze_order_items")) // 5
    )
    monkeypatch.setattr(layout, "MAX_IMBALANCE", float("inf"))
    build_sales_tables(warehouse, bronze)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in "".join(
            map(final_plan, derive_facts(warehouse).values())
        )
    publish_gold(warehouse, {})
    assert get_compression_codecs(*map(warehouse.read, GOLD_TABLES)) == {"ZSTD"}


def test_star_schema_tables_use_zstd(spark, folders, warehouse):
    star_schema_build(spark, folders["odd"], warehouse)
    assert get_compression_codecs(
        *map(warehouse.read, [*star.DIMENSIONS, *star.FACTS])
    ) == {"ZSTD"}
