"""Test streaming jobs against their batch SQL, with edge-case rows, out-of-order arrival, restarts and batch replay."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import odd_marketplace
from tests.rows import make_change, make_item, order
from tests.support import to_multiset, create_df, create_input_df
from waybill import cli
from waybill.model.marketplace import Marketplace
from waybill.sources.exports import PROVENANCE_COLUMNS, write_export
from waybill.streaming.alerts import (
    LateHandoverAlerts,
    OverdueOrders,
    new_late_handovers,
)
from waybill.streaming.bronze import BronzeIngest
from waybill.streaming.monitors import ChangeChecks, ComplaintWindows
from waybill.streaming.orders import LiveOrders, WeeklyCustomerKpis
from waybill.streaming.revenue import SupplierRevenue
from waybill.streaming.sources import change_stream, read_export_stream

TABLES = odd_marketplace.CSV_SAFE_TABLES

# (job class, streaming source tables, name of the SQL query that produces the expected final result)
JOBS = [
    (LiveOrders, ["order_changes"], "live_orders"),
    (WeeklyCustomerKpis, ["order_changes"], "live_weekly_kpis"),
    (SupplierRevenue, ["raw_order_items"], "supplier_weekly_revenue"),
    (ComplaintWindows, ["raw_order_reviews"], "complaint_windows"),
    (ChangeChecks, ["order_changes"], "change_checks"),
    (LateHandoverAlerts, ["raw_order_items", "order_changes"], "late_handover_alerts"),
    (OverdueOrders, ["order_changes"], "overdue_order_alerts"),
]


def land_and_read_stream(spark, root, table, batch_name, rows):
    """Write rows to a table's landing directory and return a streaming DataFrame that reads from it."""
    landing_dir = root / table
    batch_df = create_input_df(spark, table, rows).coalesce(1)
    if table == "order_changes":
        batch_df.write.parquet(str(landing_dir / batch_name))
        return change_stream(spark, str(landing_dir))
    write_export(batch_df, str(landing_dir / batch_name))
    return read_export_stream(spark, str(landing_dir), table.removeprefix("raw_"))


def simulate_crash_before_commit(job_dir, batch_id):
    """Delete a batch's commit log entry, as if the job had crashed after writing the batch but before committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_bronze_cli_ingests_each_record_exactly_once(spark, tmp_path):
    rows = TABLES["raw_order_items"]
    job_dir = tmp_path / "job"
    cli_args = [
        "--quiet",
        "stream",
        "bronze-items",
        "--folder",
        str(job_dir),
        "--items",
        str(tmp_path / "raw_order_items"),
    ]
    for batch_id in range(2):
        land_and_read_stream(
            spark, tmp_path, "raw_order_items", f"wave-{batch_id}", rows[batch_id::2]
        )
        assert cli.main(cli_args) == 0
        simulate_crash_before_commit(job_dir, batch_id)
    bronze_df = BronzeIngest(spark, str(job_dir)).result()
    assert to_multiset(bronze_df.drop(*PROVENANCE_COLUMNS)) == to_multiset(rows)
    assert bronze_df.select(*PROVENANCE_COLUMNS).dropna().distinct().count() == 2


def test_overdue_alert_fires_without_updates_and_is_retracted_by_late_delivery_event(
    spark, tmp_path
):
    stalled_order = order("silent", "shipped", promised="2018-07-10")
    steps = [
        (make_change(1, "2018-07-01", stalled_order), set()),
        (make_change(3, "2018-07-10 23:59:59", order("other", promised=None)), set()),
        (
            make_change(4, "2018-07-11 00:00:00", order("other", promised=None)),
            {"silent"},
        ),
        (
            make_change(5, "2018-07-12 00:00:00", order("other", promised=None)),
            {"silent"},
        ),
        (
            make_change(
                2, "2018-07-09", order("silent", "delivered"), arrived="2018-08-01"
            ),
            set(),
        ),
    ]
    job = OverdueOrders(
        spark, str(tmp_path / "job"), interval="100 milliseconds", state_partitions=2
    )
    query = job.start(
        land_and_read_stream(spark, tmp_path, "order_changes", "nothing", [])
    )
    try:
        for step, (change, expected_overdue_ids) in enumerate(steps):
            land_and_read_stream(
                spark, tmp_path, "order_changes", f"step-{step}", [change]
            )
            query.processAllAvailable()
            assert {
                alert.order_id for alert in job.result().collect()
            } == expected_overdue_ids
    finally:
        query.stop()


def test_event_time_is_recovered_after_restart_and_batch_replay(spark, tmp_path):
    changes = [
        make_change(1, "2018-07-01", order("silent", "shipped", promised="2018-07-10")),
        make_change(2, "2018-07-11", order("other", promised=None)),
        make_change(
            3,
            "2018-07-02",
            order("reported late", "shipped", promised="2018-07-05"),
            arrived="2018-08-01",
        ),
    ]
    for batch_id, change in enumerate(changes):
        job = OverdueOrders(spark, str(tmp_path / "job"), state_partitions=1)
        job.start(
            land_and_read_stream(
                spark, tmp_path, "order_changes", f"step-{batch_id}", [change]
            )
        ).awaitTermination()
        simulate_crash_before_commit(tmp_path / "job", batch_id)
    assert {alert.order_id for alert in job.result().collect()} == {
        "silent",
        "reported late",
    }


def test_large_order_with_one_missed_shipping_limit_emits_one_alert_per_late_handover(
    spark, tmp_path
):
    def generate_timestamps(start):
        return [
            str(datetime.fromisoformat(start) + timedelta(seconds=offset))
            for offset in range(3000)
        ]

    items = [
        make_item("huge", limit=limit)
        for limit in [*generate_timestamps("2018-03-20"), "2018-03-05 00:00:00"]
    ]
    changes = [
        make_change(n, "2018-07-01", order("huge", handed_over=ts))
        for n, ts in enumerate(generate_timestamps("2018-03-05"))
    ]
    rows_by_table = {"raw_order_items": items, "order_changes": changes}
    job = LateHandoverAlerts(spark, str(tmp_path / "job"))
    job.start(
        *[
            land_and_read_stream(spark, tmp_path, table, "all", rows)
            for table, rows in rows_by_table.items()
        ]
    ).awaitTermination()
    assert sorted(alert.seconds_late for alert in job.result().collect()) == list(
        range(1, 3000)
    )


def test_incremental_join_emits_only_pairs_with_a_new_event(spark):
    def march_timestamp(day):
        return datetime(2018, 3, day)

    schema = "order_id string, seller_id string, shipping_limit_ts timestamp_ntz, delivered_carrier_ts timestamp_ntz"
    shipping_limits = [
        ("o", "s", march_timestamp(1), None, False),
        ("o", "s", march_timestamp(2), None, True),
    ]
    handovers = [
        ("o", None, None, march_timestamp(8), False),
        ("o", None, None, march_timestamp(9), True),
    ]
    alerts_df = new_late_handovers(
        create_df(spark, f"{schema}, is_new boolean", shipping_limits + handovers),
        F.col("is_new"),
    )
    day_pairs_df = alerts_df.select(
        F.day("shipping_limit_ts"), F.day("delivered_carrier_ts")
    )
    assert to_multiset(day_pairs_df) == to_multiset([(1, 9), (2, 8), (2, 9)])


def test_supplier_revenue_requires_one_rate_per_day_before_broadcast(
    spark, folders, tmp_path
):
    market = Marketplace(spark, folders["odd"])
    items_df = land_and_read_stream(spark, tmp_path, "raw_order_items", "nothing", [])
    with pytest.raises(ValueError, match="one row per day"):
        SupplierRevenue(spark, str(tmp_path / "job")).start(
            items_df, market.orders, market.read("rate_snapshot")
        )


def test_job_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    changes_df = land_and_read_stream(
        spark, tmp_path, "order_changes", "all", TABLES["order_changes"]
    )
    query = LiveOrders(spark, str(tmp_path / "job"), state_partitions=3).start(
        changes_df
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 3
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf
