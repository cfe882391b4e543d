"""Validation stage: reconcile control totals across the stored layers, and publish gold only if they match."""

from pyspark.sql import DataFrame

from waybill.plans.gold import GOLD_TABLES, build_gold
from waybill.quality.history import HISTORY_TABLE, get_latest_run
from waybill.quality.reconciliation import (
    ExpectedTotals,
    control_totals,
    cross_foot,
    enforce_reconciliation,
    reconcile,
    total_definitions,
)
from waybill.settings import DEFAULTS, Settings
from waybill.sources.inputs import empty_dataframe
from waybill.sources.warehouse import Warehouse


def compute_stored_totals(
    warehouse: Warehouse,
    expected: ExpectedTotals | None = None,
    release: Warehouse | None = None,
) -> DataFrame:
    """Compute the control totals of the stored tables.

    If ``expected`` is given, only the tables its tests require are read. If ``release`` is given, gold is read from it.
    """

    def read_table(table: str) -> DataFrame:
        df = (release if release and table in GOLD_TABLES else warehouse).read(table)
        return get_latest_run(df) if table == HISTORY_TABLE else df

    definitions = total_definitions()
    required_tables = [
        table
        for table, tests in definitions.items()
        if expected is None or tests.keys() & expected.keys()
    ]
    if not required_tables:
        return empty_dataframe(warehouse.spark, "test string, actual decimal(18,2)")
    return control_totals({table: read_table(table) for table in required_tables})


def run_gate(
    warehouse: Warehouse,
    expected: ExpectedTotals,
    settings: Settings = DEFAULTS,
    release: Warehouse | None = None,
) -> DataFrame:
    """Run and log every reconciliation test, then return the report or raise one ``GateError`` listing all failures."""
    return enforce_reconciliation(
        reconcile(
            compute_stored_totals(warehouse, expected, release),
            expected,
            settings.gate_tolerance,
        )
    )


def cross_foot_gold(warehouse: Warehouse) -> DataFrame:
    """Check that the four stored gold tables agree on items and revenue. Return the report or raise ``GateError``."""
    tables = (
        "gold_fact_order_items",
        "gold_fact_orders",
        "gold_weekly_kpis",
        "gold_supplier_scorecard",
    )
    return enforce_reconciliation(cross_foot(*map(warehouse.read, tables)))


def publish_gold(
    warehouse: Warehouse,
    expected: ExpectedTotals,
    settings: Settings = DEFAULTS,
    release: Warehouse | None = None,
) -> DataFrame:
    """Build gold as a staged release, and publish it if the gate passes (write-audit-publish).

    On a ``GateError`` the published tables are untouched, and the release stays in the staging schema for inspection.
    """
    release = release or warehouse.new_release()
    build_gold(warehouse, settings, into=release)
    report = run_gate(warehouse, expected, settings, release)
    for table in GOLD_TABLES:
        warehouse.publish(release, table)
    return report
