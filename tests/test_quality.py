from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, index_by_key, final_plan, create_df
from waybill.quality import checks, history, profiling, queries
from waybill.quality.checks import Condition, Suite
from waybill.quality.reconciliation import GateError, enforce_reconciliation, reconcile
from waybill.quality.standard import QUARANTINE_TABLE

PARCELS = [
    ("a", 1, 2, "north"),
    ("a", 5, 4, "north"),
    ("a", 5, 5, "east"),
    (None, None, 0, None),
    (None, -1, 9, "west"),
]


@pytest.fixture
def suite(spark):
    depots_df = create_df(spark, "depot string", [("north",), ("north",), (None,)])
    rules = [
        checks.not_null("sent"),
        checks.unique("parcel"),
        checks.unique("parcel", "sent"),
        checks.in_range("sent", 1, 4),
        checks.in_range("sent", maximum=5),
        checks.not_before("sent", "received"),
        checks.references("depot", depots_df),
        Condition("instant", checks.VALIDITY, F.col("sent") == F.col("received")),
    ]
    return Suite(
        "parcels",
        create_df(
            spark, "parcel string, sent int, received int, depot string", PARCELS
        ),
        rules,
    )


def test_suite_failure_counts_match_failed_rows_for_each_check(suite):
    expected = {
        "not_null:sent": 1,
        "unique:parcel": 3,
        "unique:parcel+sent": 1,
        "range:sent[1,4]": 3,
        "range:sent[None,5]": 0,
        "order:sent<=received": 1,
        "reference:depot": 3,
        "instant": 1,
    }
    results_df = suite.results().select(
        "check_name", "failed_rows", "total_rows", "passed"
    )
    assert to_multiset(results_df) == to_multiset(
        (name, failed, 5, failed == 0) for name, failed in expected.items()
    )
    failures = suite.failures().collect()
    assert Counter(failure.check_name for failure in failures) == Counter(expected)
    assert {tuple(failure.row) for failure in failures} <= set(PARCELS)


def test_empty_table_passes_all_checks(suite):
    results_df = Suite("parcels", suite.rows.limit(0), suite.checks).results()
    assert to_multiset(results_df.select("failed_rows", "total_rows", "passed")) == {
        (0, 0, True): len(suite.checks)
    }


def test_row_checks_share_one_scan(spark, folders):
    assert (
        final_plan(queries.check_not_before(spark, folders["odd"])).count("FileScan")
        == 1
    )


def test_consecutive_runs_are_recorded_with_distinct_timestamps(warehouse, suite):
    start_ts = history.utc_now()
    first_run, second_run = (
        history.record_run(warehouse, suite.results()).collect() for _ in range(2)
    )
    history_df = warehouse.read(history.HISTORY_TABLE)
    assert start_ts <= first_run[0].run_ts < second_run[0].run_ts <= history.utc_now()
    assert to_multiset(history_df) == to_multiset(first_run + second_run)
    assert to_multiset(history.get_latest_run(history_df)) == to_multiset(second_run)


def test_timezone_aware_run_timestamp_is_stored_in_utc(spark):
    run_ts = datetime(2020, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=2)))
    assert history.with_run_timestamp(
        spark.range(1), run_ts
    ).first().run_ts == datetime(2019, 12, 31, 22, 30)


def test_quarantine_table_stores_full_records(spark, folders, warehouse):
    queries.dq_quarantine(spark, folders["odd"], warehouse)
    (failure,) = (
        warehouse.read(QUARANTINE_TABLE)
        .filter("check_id = 4 AND entity_id = 'undated'")
        .collect()
    )
    assert (
        '"customer_id":"c1"' in failure.record
        and '"purchase_ts":null' in failure.record
    )


def test_reconciliation_error_lists_all_mismatches_and_reports_failures_first(spark):
    large_amount = Decimal("9000000000000000.01")
    actual = {
        "inside": 10,
        "on the limit": 10,
        "no value": None,
        "not expected": 1,
        "unknown": 1,
        "a cent off": large_amount,
    }
    totals_df = create_df(spark, "test string, actual decimal(18,2)", actual.items())
    expected = {
        "inside": 10.004,
        "on the limit": 10.005,
        "no value": 0,
        "no total": 0,
        "unknown": None,
        "a cent off": large_amount + Decimal("0.01"),
    }
    with pytest.raises(
        GateError, match="a cent off, no total, no value, on the limit, unknown"
    ) as exc_info:
        enforce_reconciliation(reconcile(totals_df, expected))
    assert [row.test for row in exc_info.value.report.collect()] == [
        *exc_info.value.failed,
        "inside",
    ]
    assert to_multiset(
        enforce_reconciliation(reconcile(totals_df, {"inside": "10"}))
    ) == to_multiset([("inside", 10.0, 10.0, "PASS")])


def test_profile_is_exact_except_for_large_distinct_counts(spark):
    rows = [
        (f"id {i % 30_000}", ["", " ", "📦📦", None][i % 4], None)
        for i in range(40_000)
    ]
    df = create_df(spark, "id string, note string, unused string", rows)
    profile = index_by_key(profiling.profile_columns(df), "column_name")
    assert profile["id"].distinct_values == pytest.approx(30_000, rel=0.05)
    assert tuple(profile["note"]) == ("note", 40_000, 10_000, 2, 3)
    assert tuple(profile["unused"]) == ("unused", 40_000, 40_000, None, 0)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    counts = {"dominant": 30_000, "": 1_000, "just under half": 499, None: 5_000}
    keys = [
        *Counter(counts).elements(),
        *map(str, range(100_000 - sum(counts.values()))),
    ]
    df = create_df(spark, "key string", [(key,) for key in keys]).repartition(5)
    heavy_hitters = index_by_key(profiling.find_heavy_hitters(df, ["key"]), "key_value")
    assert heavy_hitters.keys() == {"dominant", ""}
    for key, row in heavy_hitters.items():
        assert (row.estimated_rows, row.total_rows) == (
            pytest.approx(counts[key], abs=250),
            100_000,
        )
