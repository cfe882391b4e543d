"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

Spark can't split a multiline CSV file, because a task starting mid-file can't tell whether it is inside a quoted field.
Embedded quotes are escaped by doubling, so only the first and last lines of a multiline record have an odd number of
quotes. A running count of those lines from the start of the file identifies which record each line belongs to.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.csv_text import ends_in_quoted_field, is_complete_record
from waybill.sources.scratch import materialize

_FILE = ("path", "file_name")
_BLOCK = (*_FILE, "block")


def is_one_line_record(line_col: str, separator: str) -> Column:
    """Check whether Spark's line-based reader, which also splits on a bare CR, reads the line as a single record."""
    return is_complete_record(line_col, separator) & ~F.col(line_col).rlike(r"\r(?!\z)")


def reassemble_multiline_records(
    text_df: DataFrame, schema: StructType, options: Mapping[str, str | bool]
) -> tuple[DataFrame, list[str]]:
    """Parse an LF-delimited text scan. Return the records (``file_name``, ``fields``) and the skipped file paths.

    Each aggregation group holds only the lines of one record. A file is skipped if its quote counts are unreliable
    (e.g. a stray quote) or its header doesn't match the schema. All input files are large, which bounds the list.
    """
    lines_df = _with_odd_line_counts(text_df)
    line = F.col("value")
    separator = options["sep"]
    fields = F.from_csv(
        F.regexp_replace(line, r"\r\z", ""), schema.toDDL(), dict(options)
    )
    ends_quoted = F.col("odd_lines") % 2 == 1
    starts_quoted = ends_quoted != (F.col("is_odd") == 1)
    normalized_line = F.when(starts_quoted, F.concat(F.lit('"'), line)).otherwise(line)
    is_valid = (
        F.when(
            F.col("is_header"),
            fields.eqNullSafe(
                F.struct(*[F.lit(name).alias(name) for name in schema.names])
            ),
        )
        .when(ends_quoted, ends_in_quoted_field(normalized_line, separator))
        .otherwise(is_complete_record(normalized_line, separator))
    )
    files_df = lines_df.groupBy("path").agg(
        (F.bool_and(is_valid) & (F.sum("is_odd") % 2 == 0)).alias("is_regular")
    )
    skipped = [path for path, _ in files_df.filter("NOT is_regular").collect()]

    lines_df = lines_df.filter(~F.col("path").isin(skipped) & ~F.col("is_header"))
    is_multiline = ends_quoted | starts_quoted
    sorted_lines = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    by_record = lines_df.filter(is_multiline).groupBy(
        *_FILE, F.ceil(F.col("odd_lines") / 2)
    )
    multiline_df = by_record.agg(
        F.array_join(sorted_lines["value"], "\n").alias("value")
    ).select("file_name", "value")
    records_df = (
        lines_df.filter(~is_multiline & ~line.isin("", "\r"))
        .select("file_name", "value")
        .union(multiline_df)
    )
    return records_df.select("file_name", fields.alias("fields")), skipped


def _with_odd_line_counts(text_df: DataFrame) -> DataFrame:
    """Add ``odd_lines``, each file's inclusive running count of lines with an odd quote count, computed per block."""
    numbered_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (
            (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'))))
            % 2
        ).alias("is_odd"),
        "value",
    )
    # Materialize because a second scan might split the file at different block boundaries.
    lines_df = materialize(numbered_df, "csv-lines")
    prior_blocks_window = (
        Window.partitionBy(*_FILE)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = lines_df.groupBy(*_BLOCK).agg(
        F.sum("is_odd").alias("odd"), F.min("line").alias("first_line")
    )
    offsets_df = blocks_df.withColumn(
        "odd_before", F.zeroifnull(F.sum("odd").over(prior_blocks_window))
    )
    running_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines_df.join(offsets_df, list(_BLOCK)).withColumns(
        {
            "odd_lines": F.col("odd_before") + F.sum("is_odd").over(running_window),
            "is_header": (F.col("block") == 0) & (F.col("line") == F.col("first_line")),
        }
    )
