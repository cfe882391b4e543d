"""Streaming ingestion of export files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.sources.exports import with_provenance
from waybill.streaming.job import StreamJob


class BronzeIngest(StreamJob):
    """Appends every record to a bronze table exactly once: the Parquet sink logs which files each batch committed."""

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start the query on a file stream, recording each row's source file name as its provenance."""
        writer = (
            with_provenance(records)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/bronze")
        )
        return self._launch(writer)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/bronze")
