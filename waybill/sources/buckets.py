"""Read and write bucketed Parquet directories without a permanent catalog table.

Spark supports bucketing only through its catalog, so each directory is temporarily registered as a table.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.files import TABLE_COMPRESSION, StoragePath

# Up to this many buckets, writing one file per bucket from every task is cheaper than a shuffle.
MAX_FILES_PER_TASK = 32


def write_buckets(
    df: DataFrame, location: str, bucket_col: str, num_buckets: int
) -> None:
    """Write bucketed Parquet to an empty directory. A skewed bucket is still written by multiple tasks."""
    spark = df.sparkSession
    bucket_id = F.pmod(F.hash(bucket_col), F.lit(num_buckets))
    if num_buckets > MAX_FILES_PER_TASK:
        df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    writer = df.write.option("compression", TABLE_COMPRESSION)
    with _temp_table_name(spark) as name:
        writer.bucketBy(num_buckets, bucket_col).saveAsTable(
            name, "parquet", path=StoragePath(spark, location).absolute()
        )


def read_buckets(
    spark: SparkSession, location: str, schema: str, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed Parquet directory so that a join on ``bucket_col`` doesn't shuffle its rows."""
    with _temp_table_name(spark) as name:
        bucket_clause = f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS"
        path = StoragePath(spark, location).absolute()
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION :path",
            {"path": path},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and DataFrames remain valid."""
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
