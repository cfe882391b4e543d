"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from waybill.session import session_settings
from waybill.sources.files import NewFolder, StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, NewFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the session's checkpoint directory. It is deleted when the application exits."""
    return _new_folder(spark, prefix).location


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the lineage, makes any sampling stable across actions, and gives the planner an accurate size.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, prefix)
    location = f"{folder.location}/rows"
    rows.write.parquet(location, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames raise KeyError."""
    for df in materialized_dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block and unpersist it on exit. Lineage is preserved."""
    # By default, even a tiny cached result keeps all its shuffle partitions and is written as that many small files.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_folder(spark: SparkSession, prefix: str) -> NewFolder:
    folder = NewFolder(StoragePath(spark, _get_checkpoint_root(spark)), prefix)
    folder.remove_at_exit()
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )
