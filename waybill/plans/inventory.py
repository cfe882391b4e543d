"""Warehouse inventory: summary metrics for each stored table, used in run logs and handover reports."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.operators.stacking import explode_records, union_all
from waybill.sources.exports import PROVENANCE_COLUMNS
from waybill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TableMetric = Callable[[DataFrame], Column]

# The name of the EUR revenue column depends on the table's grain.
REVENUE_COLUMNS = ("price_eur", "order_value_eur", "revenue_eur")


def describe_tables(
    warehouse: Warehouse, tables: Sequence[str], *metrics: TableMetric
) -> DataFrame:
    """Return each table's name, row count and the given metrics from a single scan, excluding provenance columns."""

    def describe_table(table: str) -> DataFrame:
        df = warehouse.read(table).drop(*PROVENANCE_COLUMNS)
        table_name = F.lit(table).alias("table_name")
        row_count = F.count("*").alias("row_count")
        return df.agg(table_name, row_count, *[metric(df) for metric in metrics])

    return union_all(map(describe_table, tables))


def build_data_dictionary(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return one row per table column, with its data type, catalog comments and non-null count."""

    def describe_columns(table: str) -> DataFrame:
        df = warehouse.read(table)
        table_comment = warehouse.comment(table)
        counts_df = df.agg(
            F.count("*").alias("_rows"),
            *[F.count(column).alias(column) for column in df.columns]
        )
        return counts_df.select(
            explode_records(
                {
                    "table_name": table,
                    "table_comment": F.lit(table_comment).cast("string"),
                    "column_name": field.name,
                    "data_type": field.dataType.simpleString(),
                    "column_comment": F.lit(field.metadata.get("comment")).cast(
                        "string"
                    ),
                    "filled_rows": F.col(field.name),
                    "total_rows": F.col("_rows"),
                }
                for field in df.schema
            )
        )

    return union_all(map(describe_columns, tables))


def log_row_counts(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Log each table's row count. Counting is skipped unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for table, row_count in describe_tables(warehouse, tables).collect():
            log.info("%s: %d rows", warehouse.name(table), row_count)


def column_count(rows: DataFrame) -> Column:
    """Count the columns."""
    return F.lit(len(rows.columns)).alias("column_count")


def commented_columns(rows: DataFrame) -> Column:
    """Count the columns that have a catalog comment."""
    return F.lit(sum("comment" in field.metadata for field in rows.schema)).alias(
        "commented_columns"
    )


def null_values(rows: DataFrame) -> Column:
    """Count the null values across all columns."""
    non_null_count = reduce(add, [F.count(column) for column in rows.columns])
    return (F.count("*") * len(rows.columns) - non_null_count).alias("null_values")


def text_length(rows: DataFrame) -> Column:
    """Sum the string lengths of all values, in code points."""
    return reduce(
        add, [F.zeroifnull(F.sum(F.length(column))) for column in rows.columns]
    ).alias("text_length")


def revenue_eur(rows: DataFrame) -> Column:
    """Sum the table's EUR revenue, or return null if it has no revenue column."""
    revenue_col = next(
        (column for column in REVENUE_COLUMNS if column in rows.columns), F.lit(None)
    )
    return money.total(revenue_col).alias("revenue_eur")
