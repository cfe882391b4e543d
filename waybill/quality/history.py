"""Check result history: record runs, compute quality scores and detect regressions."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.sources.inputs import HISTORY_SCHEMA
from waybill.sources.warehouse import Warehouse

HISTORY_TABLE = "dq_results"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, keeping microseconds to distinguish back-to-back runs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_time(run_ts: datetime) -> Column:
    """Convert a run timestamp to the history's UTC ``timestamp_ntz`` format. Naive datetimes are assumed to be UTC."""
    if run_ts.tzinfo:
        run_ts = run_ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(run_ts.isoformat()).cast("timestamp_ntz")


def with_run_timestamp(results: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Prepend a constant ``run_ts`` column to the check results, defaulting to the current time."""
    return results.select(run_time(run_ts or utc_now()).alias("run_ts"), "*")


def record_run(
    warehouse: Warehouse, results: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Append check results to the history and return the rows stored for this run. Earlier runs are unchanged."""
    run_ts = run_ts or utc_now()
    warehouse.create_if_absent(HISTORY_TABLE, HISTORY_SCHEMA)
    single_partition_results = with_run_timestamp(results, run_ts).repartition("run_ts")
    warehouse.append(HISTORY_TABLE, single_partition_results)
    return warehouse.read(HISTORY_TABLE).filter(F.col("run_ts") == run_time(run_ts))


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return all rows of the most recent run."""
    return history.filter(F.col("run_ts") == history.select(F.max("run_ts")).scalar())


def compute_run_scores(history: DataFrame) -> DataFrame:
    """Compute each run's row-level pass rate. A data row counts once per check."""
    runs = history.groupBy("run_ts").agg(
        F.count("*").alias("checks"),
        F.sum("failed_rows").alias("failed_rows"),
        F.sum("total_rows").alias("checked_rows"),
    )
    return runs.withColumn("dq_score", 1 - F.try_divide("failed_rows", "checked_rows"))


def find_regressions(history: DataFrame) -> DataFrame:
    """Return results whose failure rate increased since the check's previous run, ignoring runs on empty tables."""
    results = (
        history.groupBy("run_ts", "check_id")
        .agg(F.sum("failed_rows").alias("failed"), F.sum("total_rows").alias("total"))
        .filter("total > 0")
    )
    previous = F.lag(F.struct("run_ts", "failed", "total")).over(
        Window.partitionBy("check_id").orderBy("run_ts")
    )
    # Cross-multiply, because failure rates on very large tables can differ by less than double precision can resolve.
    is_regression = _to_decimal("failed") * _to_decimal("previous.total") > _to_decimal(
        "previous.failed"
    ) * _to_decimal("total")
    return (
        results.withColumn("previous", previous)
        .filter(is_regression)
        .select(
            "run_ts",
            "check_id",
            F.col("previous.run_ts").alias("previous_run_ts"),
            F.try_divide("failed", "total").alias("failed_share"),
            F.try_divide("previous.failed", "previous.total").alias("previous_share"),
            (F.col("previous.failed") == 0).alias("newly_failing"),
        )
    )


def _to_decimal(count_column: str) -> Column:
    return F.col(count_column).cast("decimal(19,0)")
