"""Test that drift checks detect anomalies injected into stable synthetic data, with no false positives."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, run_duckdb
from waybill.crosscheck import build_duckdb_sql
from waybill.quality import drift

CURRENT_ORDERS_SQL = """
    SELECT * EXCLUDE (last_change_id, last_commit_ts) FROM live_orders
    UNION ALL
    SELECT * FROM exported_orders ANTI JOIN order_changes USING (order_id)
"""


def compute_weekly_metrics(input_dir, statements):
    columns, rows = run_duckdb(input_dir, build_duckdb_sql("weekly_kpis", statements))
    return {
        (row[0], name): float(value)
        for row in rows
        for (name, dtype), value in zip(columns, row)
        if dtype not in ("date", "boolean") and value is not None
    }


def test_volume_check_flags_missing_and_doubled_days_before_export_but_not_weekly_seasonality(
    spark,
):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(90)]
    volumes = {day: 20 if day.weekday() == 6 else 60 + day.day % 5 for day in days}
    volumes |= {
        date(2018, 3, 6): 0,
        date(2018, 3, 14): 120,
        days[-1]: 0,
        date(2018, 6, 1): 1,
    }
    orders_df = create_df(
        spark,
        "purchase_date date",
        [(day,) for day, count in volumes.items() for _ in range(count)],
    )
    results = drift.detect_volume_anomalies(
        orders_df, export_day=date(2018, 4, 1)
    ).collect()
    assert {row.day: row.orders for row in results} == volumes
    anomalies = {
        f"{row.day:%m-%d}": row.signal for row in results if row.signal != "normal"
    }
    assert anomalies == {
        "03-06": "low",
        "03-14": "high",
        "03-31": "low",
        "06-01": "after export",
    }


def test_monthly_drift_detects_unit_change_and_null_spike(spark):
    baseline = list(range(1, 400))
    prices_by_month = {
        1: baseline,
        2: baseline[::2],
        3: [price * 100 for price in baseline],
        5: baseline,
        6: baseline + [None] * 200,
    }
    rows = [
        (date(2018, month, 9), price)
        for month, prices in prices_by_month.items()
        for price in prices
    ]
    drift_df = drift.compute_monthly_drift(
        create_df(spark, "purchase_date date, price int", rows), ["price"]
    )
    assert dict(drift_df.select(F.month("month"), "has_shifted").collect()) == {
        2: False,
        3: True,
        6: True,
    }
