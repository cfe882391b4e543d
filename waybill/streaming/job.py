"""Base class and helpers for streaming jobs: storage layout, default configuration and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.session import session_settings
from waybill.sources.files import StoragePath
from waybill.sources.keyed_table import KeyedTable

_STREAMING = "org.apache.spark.sql.execution.streaming"

# State store defaults, applied at query start unless already set on the session.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    # Keeping an exact row count for the metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several shell commands per file rename.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains.

    The checkpoint and tables are stored under ``folder`` on shared storage. Restarting with the same folder resumes
    from the checkpoint without losing or duplicating rows. With a trigger ``interval`` such as "5 minutes", the query
    runs until stopped; otherwise it processes all available data and terminates. ``state_partitions`` sets the number
    of state store partitions independently of the session's shuffle partitions and cannot change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder).absolute()
        self.interval = interval
        self.state_partitions = state_partitions

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def _keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, expires=True
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. Spark copies the session config at query start, so overrides are only set temporarily."""
        defaults = STATE_DEFAULTS | (
            MOUNTED_FOLDER_DEFAULTS if self.folder.startswith("file:") else {}
        )
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def _mirror(
        self,
        aggregated_df: DataFrame,
        table: KeyedTable,
        delete_if: Column | None = None,
    ) -> StreamingQuery:
        """Start a query that syncs a streaming aggregate to ``table`` by upserting each batch's updated rows."""
        writer = aggregated_df.writeStream.outputMode("update")
        return self._launch(
            writer.foreachBatch(
                lambda df, batch_id: upsert_batch(table, batch_id, df, delete_if)
            )
        )


def upsert_batch(
    table: KeyedTable, batch_id: int, df: DataFrame, delete_if: Column | None = None
) -> None:
    """Idempotently upsert one micro-batch of a stateful query.

    A batch written just before a crash is replayed on restart. The duplicate write is skipped, but the batch must
    still be evaluated to update the query's state store.
    """
    if batch_id == table.last_batch():
        df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_id, df, delete_if)
