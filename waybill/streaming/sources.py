"""Streaming readers for landing folders."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.exports import CSV_DIALECT, may_span_lines
from waybill.sources.inputs import EXPORT_COLUMNS, INPUT_SCHEMAS, export_schema

# Files may land in subfolders. Cap the batch size so that a backlog is processed incrementally.
LANDING_OPTIONS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 32 * 2**30}


def read_export_stream(
    spark: SparkSession, folder: str, export: str, **options: str | bool | int
) -> DataFrame:
    """Read an export's CSV files as a stream, using its declared all-string schema.

    Both LF and CRLF line endings are supported, and line breaks inside fields are preserved. A stream can't inspect its
    files in advance, so columns are matched by position, and a trailing CR in the last field is treated as part of the
    line ending unless the field contains a delimiter or another line break. With an explicit ``lineSep`` for all files,
    that CR is preserved and a header mismatch fails the query. With ``multiLine=False``, large files are splittable.
    """
    reader = spark.readStream.schema(export_schema(export)).options(
        **CSV_DIALECT | LANDING_OPTIONS | options
    )
    if "lineSep" in options or not may_span_lines(options):
        return reader.csv(folder, multiLine=may_span_lines(options))
    last_col = EXPORT_COLUMNS[export][-1]
    delimiter = options.get("sep", ",")
    # Set lineSep explicitly, because auto-detection would normalize a CRLF inside a field to LF.
    records = reader.csv(folder, multiLine=True, lineSep="\n", enforceSchema=True)
    ends_in_crlf = F.col(last_col).rlike(r"\A[^\r\n]*+\r\z") & ~F.col(
        last_col
    ).contains(delimiter)
    without_cr = F.nullif(F.replace(last_col, F.lit("\r")), F.lit(""))
    return records.withColumn(
        last_col, F.when(ends_in_crlf, without_cr).otherwise(F.col(last_col))
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, **options: str | bool | int
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .options(**LANDING_OPTIONS)
        .options(**options)
        .parquet(folder)
    )


def change_stream(
    spark: SparkSession, folder: str, **options: str | bool | int
) -> DataFrame:
    """Read the order changes as a stream."""
    return read_table_stream(spark, folder, "order_changes", **options)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Nulls compare equal.

    Streaming ``dropDuplicates`` has no map-side aggregation and would shuffle all duplicates of a row to one task.
    To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
