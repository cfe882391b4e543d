"""The end-to-end daily pipeline, run as a single Spark application."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.stacking import union_all
from waybill.plans.bronze import load_bronze
from waybill.plans.gate import publish_gold, run_gate
from waybill.plans.gold import GOLD_TABLES, build_gold
from waybill.plans.inventory import describe_tables
from waybill.plans.rates import RATE_TABLE, choose_source, load_rates
from waybill.plans.silver import build_silver
from waybill.quality.history import HISTORY_TABLE, run_time, utc_now
from waybill.quality.reconciliation import ExpectedTotals
from waybill.session import run_concurrently
from waybill.settings import DEFAULTS, SALES_CURRENCY, Settings
from waybill.sources.exports import export_manifest, require_files
from waybill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The rate service's responses and the fallback snapshot, stored alongside the CSV exports in the raw directory.
FEED_NAME = "rate_feed_files.parquet"
SNAPSHOT_NAME = "rate_snapshot.csv"

_REPORT_METRIC_TYPES = {
    "actual": "decimal(18,2)",
    "total_rows": "bigint",
    "expected": "decimal(18,2)",
    "result": "string",
}


class DailyRun(NamedTuple):
    """Result of a completed run: the warehouse, tables written, quality check timestamp and gate results."""

    warehouse: Warehouse
    tables: list[str]
    run_ts: datetime
    gate: DataFrame

    def report(self) -> DataFrame:
        """Build a run report with three sections: table row counts, quality check results and gate results."""
        row_counts = describe_tables(self.warehouse, self.tables).toDF("name", "actual")
        checks = self.warehouse.read(HISTORY_TABLE).filter(
            F.col("run_ts") == run_time(self.run_ts)
        )
        checks = checks.withColumnsRenamed(
            {"check_name": "name", "failed_rows": "actual"}
        )
        sections = [
            _build_report_section("table", row_counts, "name"),
            _build_report_section(
                "check",
                checks.withColumn(
                    "result", F.when(checks.passed, "PASS").otherwise("FAIL")
                ),
                "check_id",
            ),
            _build_report_section(
                "gate", self.gate.withColumnRenamed("test", "name"), "result", "name"
            ),
        ]
        return union_all(sections)


def ingest(
    warehouse: Warehouse, raw_dir: str, settings: Settings = DEFAULTS
) -> list[str]:
    """Load the exports and the exchange rates for new dates. If any input is missing, nothing is loaded."""
    spark = warehouse.spark
    manifest = export_manifest(settings)
    require_files(spark, raw_dir, manifest)
    rate_source = choose_source(
        spark, f"{raw_dir}/{FEED_NAME}", f"{raw_dir}/{SNAPSHOT_NAME}"
    )
    tables, _ = run_concurrently(
        spark,
        lambda: load_bronze(warehouse, raw_dir, manifest),
        lambda: load_rates(
            warehouse, rate_source, [SALES_CURRENCY], settings.rate_period
        ),
    )
    return [*tables, RATE_TABLE]


def run_daily(
    warehouse: Warehouse,
    raw_dir: str,
    expected: ExpectedTotals,
    settings: Settings = DEFAULTS,
    hold_back_gold: bool = False,
) -> DailyRun:
    """Build bronze, silver, check history and gold, then run the gate, which raises ``GateError`` on any mismatch.

    Safe to rerun after a failure at any stage: every table is overwritten from its inputs, except the rates, which
    only append new dates, and the check history, which keeps both runs. With ``hold_back_gold``, the new gold tables
    are published only if the gate passes; until then readers see the previous ones.
    """
    run_ts = utc_now()
    with _timed("bronze"):
        bronze_tables = ingest(warehouse, raw_dir, settings)
    with _timed("silver"):
        silver_tables = build_silver(warehouse, settings, run_ts=run_ts)
    if hold_back_gold:
        with _timed("gold, gate and publishing"):
            gate_report = publish_gold(warehouse, expected, settings)
    else:
        with _timed("gold"):
            build_gold(warehouse, settings)
        with _timed("gate"):
            gate_report = run_gate(warehouse, expected, settings)
    return DailyRun(
        warehouse, [*bronze_tables, *silver_tables, *GOLD_TABLES], run_ts, gate_report
    )


def _build_report_section(name: str, df: DataFrame, *order_by: str) -> DataFrame:
    """Number the rows and conform them to the report schema. Expects a few dozen rows at most."""
    position = F.row_number().over(Window.partitionBy("section").orderBy(*order_by))
    metrics = [
        F.lit(df[column] if column in df.columns else None).cast(data_type)
        for column, data_type in _REPORT_METRIC_TYPES.items()
    ]
    numbered_df = df.withColumn("section", F.lit(name)).select(
        "section", position, "name", *metrics
    )
    return numbered_df.toDF("section", "position", "name", *_REPORT_METRIC_TYPES)


@contextmanager
def _timed(stage: str) -> Iterator[None]:
    start_time = time.perf_counter()
    yield
    log.info("%s took %.1f s", stage, time.perf_counter() - start_time)
