"""Run pipeline stages directly from a directory of input tables. Output goes to scratch space by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.periods import Period
from waybill.model.marketplace import Source, open_marketplace
from waybill.model.queries import weekly_kpis
from waybill.plans import inventory
from waybill.plans.gold import GOLD_DOCS, build_gold
from waybill.plans.rates import export_snapshots
from waybill.plans.silver import (
    build_master_tables,
    build_sales_tables,
    build_silver,
    inputs_as_bronze,
)
from waybill.plans.star import build_star, compute_member_totals
from waybill.session import map_concurrently
from waybill.settings import RATE_PERIOD
from waybill.sources.rate_feed import read_snapshots
from waybill.sources.scratch import create_scratch_folder
from waybill.sources.warehouse import Warehouse


def silver_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the silver stage with the input tables as bronze, and summarize its eight output tables."""
    warehouse = warehouse or Warehouse.temporary(spark)
    tables = build_silver(warehouse, bronze=inputs_as_bronze(spark, source))
    return inventory.describe_tables(
        warehouse, tables, inventory.column_count, inventory.null_values
    )


def gold_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the required silver tables, run the gold stage, and summarize its four tables and their comment coverage."""
    warehouse = warehouse or Warehouse.temporary(spark)
    build_sales_tables(warehouse, inputs_as_bronze(spark, source))
    tables = build_gold(warehouse)
    documented_tables = [table for table in tables if warehouse.comment(table)]
    return inventory.describe_tables(
        warehouse, tables, inventory.revenue_eur, inventory.commented_columns
    ).select(
        "table_name",
        "row_count",
        money.zero_if_null("revenue_eur").alias("revenue_eur"),
        F.col("table_name").isin(documented_tables).alias("has_comment"),
        "commented_columns",
    )


def star_schema_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver, gold and the star schema, and return sales totals for every dimension member."""
    warehouse, bronze = warehouse or Warehouse.temporary(spark), inputs_as_bronze(
        spark, source
    )
    map_concurrently(
        spark,
        lambda build: build(warehouse, bronze),
        [build_sales_tables, build_master_tables],
    )
    build_gold(warehouse)
    build_star(warehouse)
    return compute_member_totals(warehouse)


def documented_table(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the weekly KPI table, with its catalog comments, and return its data dictionary."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = "gold_weekly_kpis"
    warehouse.replace(table, weekly_kpis(spark, source), GOLD_DOCS[table])
    return inventory.build_data_dictionary(warehouse, [table])


def rate_snapshot_export(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    currencies: Sequence[str] | None = None,
    period: Period = RATE_PERIOD,
) -> DataFrame:
    """Export the feed's published rates as one CSV snapshot per currency, and read the snapshots back."""
    location = location or create_scratch_folder(spark, "rate-snapshots")
    export_snapshots(
        open_marketplace(spark, source).read("rate_feed_files"),
        location,
        currencies,
        period,
    )
    return read_snapshots(spark, location)
