"""Ingestion of landed exchange-rate responses and their fallback CSV snapshots.

Each response is one row whose ``payload`` is a small CSV document. Validation and parsing are row-local, so reading
the feed needs no shuffle.
"""

import logging
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.csv_text import split_fields, split_lines
from waybill.functions.parsing import parse_date, parse_finite
from waybill.sources.exports import CSV_DIALECT
from waybill.sources.files import scanned_files
from waybill.sources.inputs import FEED_SCHEMA, RATE_SCHEMA, empty_dataframe
from waybill.sources.scratch import cached

log = logging.getLogger(__name__)

# The service's header names for the date and the rate (currency units per 1 EUR).
DAY_COLUMN = "TIME_PERIOD"
RATE_COLUMN = "OBS_VALUE"

MAX_LOGGED_REJECTIONS = 200


def read_responses(spark: SparkSession, *locations: str) -> DataFrame:
    """Read landed responses from Parquet files or directories."""
    return (
        spark.read.schema(FEED_SCHEMA).parquet(*locations)
        if locations
        else empty_dataframe(spark, FEED_SCHEMA)
    )


def readable_responses(
    spark: SparkSession, location: str
) -> tuple[DataFrame, list[str]]:
    """Return the responses from fully readable files and the paths of unreadable files, which are also logged."""
    files = scanned_files(read_responses(spark, location))
    unreadable = _find_unreadable_files(spark, files)
    return (
        read_responses(
            spark, *(sorted({*files} - {*unreadable}) if unreadable else [location])
        ),
        unreadable,
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per numeric rate in the valid responses. Overlapping responses produce duplicate dates."""
    valid_records = F.when(F.isnull("reason"), F.col("records"))
    rates_df = _validate_responses(responses_df).select(
        "file_name", "fetched_at", "currency", F.inline(valid_records)
    )
    return rates_df.filter(F.isnotnull("rate_per_eur"))


def rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses rejected in full, each with its rejection reason."""
    reason = F.explode(F.when(F.isnotnull("reason"), F.array("reason"))).alias("reason")
    return _validate_responses(responses_df).select(
        "file_name", "fetched_at", "currency", reason
    )


def log_rejections(responses_df: DataFrame) -> int:
    """Log the most recent rejected responses with their reasons and return the total rejection count."""
    with cached(rejected_responses(responses_df)) as rejected_df:
        latest = rejected_df.orderBy(F.desc("fetched_at"), "file_name").take(
            MAX_LOGGED_REJECTIONS
        )
        total = rejected_df.count()
    for response in latest:
        log.warning("rejected rate file %s: %s", response.file_name, response.reason)
    if total > len(latest):
        log.warning(
            "%d older rate files were rejected too; the query rate_feed_rejects lists all",
            total - len(latest),
        )
    return total


def write_snapshots(rates: DataFrame, location: str) -> None:
    """Write one date-sorted CSV file per currency, overwriting that currency's previous snapshot.

    ``rates`` must have one row per currency and day, so each file's size is bounded by the date range.
    """
    (
        rates.select(
            "rate_date", "currency", "rate_per_eur", F.col("currency").alias("series")
        )
        .repartition("series")
        .sortWithinPartitions("series", "rate_date")
        .write.partitionBy("series")
        .options(**CSV_DIALECT, partitionOverwriteMode="dynamic")
        .csv(location, mode="overwrite")
    )


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read typed rates from a snapshot file, or from all snapshots under a directory."""
    reader = spark.read.schema(RATE_SCHEMA).options(
        **CSV_DIALECT, recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.csv(location)


def _find_unreadable_files(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Find unreadable files by reading all at once and bisecting on failure. Errors unrelated to a file propagate."""
    try:
        read_responses(spark, *files).write.format("noop").mode("append").save()
        return []
    except (Py4JJavaError, PySparkException) as error:
        error_match = re.search(r"FAILED_READ_FILE[.\w]*", str(error))
        if not error_match:
            raise
    if len(files) == 1:
        log.warning(
            "rejected rate file %s: it can't be read (%s)", files[0], error_match[0]
        )
        return list(files)
    return _find_unreadable_files(
        spark, files[: len(files) // 2]
    ) + _find_unreadable_files(spark, files[len(files) // 2 :])


def _validate_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response with its parsed ``records`` and a rejection ``reason``, which is null if it is valid.

    A null or blank payload has no records but isn't rejected. Select from the result with a generator, not a filter:
    Spark would inline these expressions into the filter and split the payload again for every record.
    """
    split_df = responses_df.withColumn(
        "lines", F.transform(split_lines("payload"), split_fields)
    )
    header = F.get("lines", 0)
    indexed_df = split_df.withColumns(
        {
            "day_at": F.array_position(header, DAY_COLUMN),
            "rate_at": F.array_position(header, RATE_COLUMN),
        }
    )
    parsed_df = indexed_df.withColumn(
        "records",
        F.transform(F.slice("lines", 2, F.array_size("lines")), _parse_record),
    )
    missing = F.concat_ws(
        " and ",
        F.when(F.col("day_at") == 0, DAY_COLUMN),
        F.when(F.col("rate_at") == 0, RATE_COLUMN),
    )
    reason = F.when(missing != "", F.concat(F.lit("header lacks "), missing)).when(
        F.exists("records", lambda record: record["rate_date"].isNull()),
        f"{DAY_COLUMN} is not a date",
    )
    return parsed_df.select(
        "file_name",
        "fetched_at",
        F.upper("currency").alias("currency"),
        "records",
        reason.alias("reason"),
    )


def _parse_record(line: Column) -> Column:
    day, rate = (
        F.get(line, F.col(position_col).cast("int") - 1)
        for position_col in ("day_at", "rate_at")
    )
    return F.struct(
        parse_date(day).alias("rate_date"), parse_finite(rate).alias("rate_per_eur")
    )
