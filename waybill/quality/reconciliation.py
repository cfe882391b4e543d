"""Control totals, their validation against expected values, and item reconciliation across layers."""

import logging
from collections.abc import Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.measures import flag_rate, misses
from waybill.model import silver
from waybill.model.rates import with_euro_amounts
from waybill.operators.layout import Layout
from waybill.operators.stacking import union_all
from waybill.quality.history import HISTORY_TABLE
from waybill.settings import QUALITY_GATE_TOLERANCE

log = logging.getLogger(__name__)

ExpectedTotals = Mapping[str, int | float | Decimal | str | None]


class GateError(RuntimeError):
    """Raised when control totals fail reconciliation. ``failed`` lists the failed tests; ``report`` holds all results."""

    def __init__(self, failed: list[str], report: DataFrame) -> None:
        super().__init__(f"control totals drifted: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def total_definitions() -> dict[str, dict[str, Column]]:
    """Return the control total expressions by table and test name. Expected values use the same test names."""
    row_count = F.count("*")
    return {
        "bronze_orders": {"bronze_orders rows": row_count},
        "bronze_order_items": {"bronze_order_items rows": row_count},
        "bronze_order_reviews": {"bronze_order_reviews rows": row_count},
        "bronze_fx_rates": {"bronze_fx_rates days": F.count_distinct("rate_date")},
        "gold_fact_orders": {
            "gold_fact_orders rows": row_count,
            "canceled orders": F.sum("is_canceled"),
            "late orders": misses("delivery_on_time"),
            "customer OTD %": 100 * flag_rate("delivery_on_time"),
        },
        "gold_fact_order_items": {
            "gold_fact_order_items rows": row_count,
            "items without EUR price": row_count - F.count("price_eur"),
            "revenue BRL": F.sum("price_brl"),
            "revenue EUR": F.sum("price_eur"),
            "late handovers": misses("handover_on_time"),
            "supplier OTD %": 100 * flag_rate("handover_on_time"),
        },
        "gold_weekly_kpis": {"weekly KPI rows": row_count},
        HISTORY_TABLE: {
            "DQ checks (latest run)": row_count,
            "DQ failed rows": F.sum("failed_rows"),
        },
    }


def measure(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute named aggregates in a single pass and unpivot them to ``test`` and ``actual``, exact to two decimals."""
    totals = df.agg(
        *[expr.cast("decimal(18,2)").alias(test) for test, expr in aggregates.items()]
    )
    return totals.unpivot([], None, "test", "actual")


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the control totals for the given tables."""
    definitions = total_definitions()
    return union_all(measure(df, definitions[table]) for table, df in tables.items())


def reconcile(
    totals: DataFrame,
    expected: ExpectedTotals,
    tolerance: float = QUALITY_GATE_TOLERANCE,
) -> DataFrame:
    """Compare actual and expected totals, returning one row per expected test with failures first.

    A test fails if either value is missing. Values are compared as decimals because doubles lose cent precision on
    very large revenue totals.
    """
    expected_strings = [
        None if value is None else str(value) for value in expected.values()
    ]
    expected_df = totals.sparkSession.createDataFrame(
        pa.table(
            {
                "test": pa.array(list(expected), pa.string()),
                "expected": pa.array(expected_strings, pa.string()),
            }
        )
    )
    abs_diff = F.abs(F.col("expected").try_cast("decimal(36,18)") - F.col("actual"))
    return (
        expected_df.join(totals, "test", "left")
        .select(
            "test",
            F.col("expected").cast("double"),
            F.col("actual").cast("double"),
            F.when(abs_diff < Decimal(str(tolerance)), "PASS")
            .otherwise("FAIL")
            .alias("result"),
        )
        .orderBy("result", "test")
    )


def enforce_reconciliation(report: DataFrame) -> DataFrame:
    """Evaluate a reconciliation report once, log it and return it, or raise :class:`GateError` if any test fails."""
    results = report.toArrow()
    for row in results.to_pylist():
        log.info("%(result)s %(test)s: expected %(expected)s, actual %(actual)s", row)
    evaluated_report = report.sparkSession.createDataFrame(results)
    failed_tests = [
        row["test"] for row in results.to_pylist() if row["result"] == "FAIL"
    ]
    if failed_tests:
        raise GateError(failed_tests, evaluated_report)
    return evaluated_report


def cross_foot(
    item_facts: DataFrame,
    order_facts: DataFrame,
    weekly_kpis: DataFrame,
    scorecard: DataFrame,
) -> DataFrame:
    """Reconcile aggregated gold tables against the item fact. Unlike the quality gate, this needs no external totals."""
    item_count, revenue = item_facts.agg(
        F.count("*"), money.total_or_zero("price_eur")
    ).first()
    aggregate_tables = {
        "gold_fact_orders": order_facts.select("item_count", "order_value_eur"),
        "gold_weekly_kpis": weekly_kpis.select("order_items", "revenue_eur"),
        "gold_supplier_scorecard": scorecard.select("order_items", "revenue_eur"),
    }
    expected, totals = {}, []
    for table, df in aggregate_tables.items():
        tests = {f"{table} items": item_count, f"{table} revenue EUR": revenue}
        totals.append(
            measure(df, dict(zip(tests, map(money.total_or_zero, df.columns))))
        )
        expected |= tests
    return reconcile(union_all(totals), expected)


def build_item_ledger(
    raw_items: DataFrame,
    orders: DataFrame,
    daily_rates: DataFrame,
    layout: Layout = silver.UNBUCKETED,
) -> DataFrame:
    """Break down each supplier's raw item counts and BRL amounts by outcome: duplicate, orphaned or loaded to gold.

    Duplicate totals are raw totals minus deduplicated totals, so the dropped rows never need to be identified.
    """
    parsed_items = silver.parse_items(raw_items).select(
        "seller_id", "price_brl", F.lit("raw").alias("fate")
    )
    known_orders = silver.purchase_dates(orders).withColumn("has_order", F.lit(True))
    deduped_items = with_euro_amounts(
        silver.join_lines_to_orders(raw_items, known_orders, layout), daily_rates
    )
    outcome = (
        F.when(F.isnull("has_order"), "orphan")
        .when(F.isnull("price_eur"), "unconverted")
        .otherwise("converted")
    )
    entries = parsed_items.unionByName(
        deduped_items.select("seller_id", "price_brl", outcome.alias("fate"))
    )

    def has_outcome(*outcomes: str) -> Column:
        return F.col("fate").isin(*outcomes).cast("tinyint")

    weights = {
        "raw": has_outcome("raw"),
        "duplicate": has_outcome("raw")
        - has_outcome("orphan", "converted", "unconverted"),
        "orphan": has_outcome("orphan"),
        "gold": has_outcome("converted", "unconverted"),
        "unconverted": has_outcome("unconverted"),
    }
    aggregates = []
    for category, weight in weights.items():
        aggregates.append(F.sum(weight).alias(f"{category}_rows"))
        aggregates.append(
            money.total_or_zero(weight * F.col("price_brl")).alias(f"{category}_brl")
        )
    return entries.groupBy("seller_id").agg(*aggregates)
