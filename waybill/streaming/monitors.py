"""Streaming monitors for review scores and data quality."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.measures import rounded_ratio
from waybill.functions.parsing import parse_timestamp
from waybill.model import fields
from waybill.model.changes import parse_changes
from waybill.operators.stacking import explode_records
from waybill.quality.standard import row_level_order_checks
from waybill.settings import COMPLAINT_MAX_SCORE
from waybill.sources.keyed_table import KeyedTable
from waybill.streaming.job import StreamJob
from waybill.streaming.sources import deduplicate_stream


class ComplaintWindows(StreamJob):
    """Computes the complaint rate of deduplicated reviews over seven-day sliding windows starting each midnight."""

    @cached_property
    def _windows(self) -> KeyedTable:
        schema = "window_start date, reviews bigint, scored_reviews bigint, complaints bigint, complaint_rate double"
        return self._keyed_table("windows", schema, ["window_start"])

    def start(self, raw_reviews: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw reviews, dropping those without a parseable answer timestamp."""
        answered_ts = parse_timestamp("review_answer_timestamp").alias("answered_ts")
        reviews = raw_reviews.select(
            *fields.cast_fields(fields.REVIEW_FIELDS), answered_ts
        ).filter(F.isnotnull("answered_ts"))
        windows = (
            deduplicate_stream(reviews)
            .groupBy(
                F.window("answered_ts", "7 days", "1 day")["start"]
                .cast("date")
                .alias("window_start")
            )
            .agg(
                F.count("*").alias("reviews"),
                F.count("score").alias("scored_reviews"),
                F.count_if(F.col("score") <= COMPLAINT_MAX_SCORE).alias("complaints"),
            )
            .withColumn("complaint_rate", rounded_ratio("complaints", "scored_reviews"))
        )
        return self._mirror(windows, self._windows)

    def result(self) -> DataFrame:
        return self._windows.read()


class ChangeChecks(StreamJob):
    """Runs row-level order checks on deduplicated changes, excluding deletes, and counts failures per arrival date."""

    @cached_property
    def _results(self) -> KeyedTable:
        schema = "arrival_date date, check_id int, failed_rows bigint, total_rows bigint, passed boolean"
        return self._keyed_table("results", schema, ["arrival_date", "check_id"])

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw order changes."""
        checks = {
            f"check_{check.check_id}": check for check in row_level_order_checks()
        }
        # Duplicate changes have identical check results, so the deduplication state can omit the order columns.
        failure_flags = (
            parse_changes(changes)
            .filter("NOT is_deleted")
            .select(
                "change_id",
                F.col("arrived_ts").cast("date").alias("arrival_date"),
                *[check.fails.alias(column) for column, check in checks.items()],
            )
        )
        daily_df = (
            deduplicate_stream(failure_flags)
            .groupBy("arrival_date")
            .agg(
                F.count("*").alias("total_rows"),
                *[F.count_if(column).alias(column) for column in checks],
            )
        )
        counts = explode_records(
            {"check_id": check.check_id, "failed_rows": F.col(column)}
            for column, check in checks.items()
        )
        results = daily_df.select("arrival_date", counts, "total_rows").withColumn(
            "passed", F.col("failed_rows") == 0
        )
        return self._mirror(results, self._results)

    def result(self) -> DataFrame:
        return self._results.read()
