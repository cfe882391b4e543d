"""Shared test helpers for Spark session setup, data directories, test tables and result comparison."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.session import build_session
from waybill.sources.inputs import INPUT_SCHEMAS, input_location
from waybill.sources.warehouse import Warehouse

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def start_session(folder):
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Lets tests reproduce a large cluster's approximate shuffle statistics with a few dozen partitions.
            "spark.shuffle.minNumPartitionsToHighlyCompress": "20",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples in schema order, or from dicts whose missing columns become null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_input_df(spark, table, rows):
    return create_df(spark, INPUT_SCHEMAS[table], rows)


def write_inputs(folder, **tables):
    """Write the input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(table, [])),
            input_location(folder, table),
        )
    return str(folder)


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def index_by_key(result, *key_cols):
    rows = result.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def run_duckdb(folder, sql):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(input_location(folder, table)).create_view(table)
    relation = connection.sql(sql)
    spark_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, spark_types)), relation.fetchall()


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, folder, sql):
    expected_dtypes, expected_rows = run_duckdb(folder, sql)
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result.collect(), expected_rows)


def final_plan(result):
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(result):
    """Run the query and return the total shuffle bytes written, excluding shuffles that populate a cache."""

    def sum_shuffle_bytes(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return sum_shuffle_bytes(result._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_by_table():
    """Yield a dict that records the shuffle bytes for each table replaced within the context."""
    bytes_by_table = {}
    original_replace = Warehouse.replace

    def measure_and_replace(warehouse, table, df, *args, **kwargs):
        bytes_by_table[table] = measure_shuffle_bytes(df)
        original_replace(warehouse, table, df, *args, **kwargs)

    with mock.patch.object(Warehouse, "replace", measure_and_replace):
        yield bytes_by_table


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
