"""Export anomaly detection that needs no expected values: missing days, distribution drift and restated KPIs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from waybill.model.kpis import purchase_month
from waybill.operators.stacking import explode_records
from waybill.settings import EXPORT_DAY

# A day's baseline is the median for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 5

# A day is flagged if its deviation exceeds both this many Poisson standard deviations and this fraction of the median.
# The first avoids false positives from random noise at low volume, and the second from normal variation at high volume.
VOLUME_SIGMAS = 4
VOLUME_SHARE = 0.25

# The conventional population stability index (PSI) threshold, above which a distribution is considered shifted.
MAX_STABILITY_INDEX = 0.25


def detect_volume_anomalies(
    orders: DataFrame, export_day: date = EXPORT_DAY
) -> DataFrame:
    """Return daily order counts from the first order to the export, with a ``signal`` of "low", "normal" or "high".

    Days without orders are included. The export is taken at the start of ``export_day``, so no orders are expected on
    or after that date; any such day with orders gets the signal "after export".
    """
    dated_orders = orders.filter(F.isnotnull("purchase_date"))
    daily_counts = dated_orders.groupBy(F.col("purchase_date").alias("day")).agg(
        F.count("*").alias("orders")
    )
    before_export = F.col("day") < export_day
    last_day = F.lit(export_day - timedelta(days=1))
    days = F.sequence(F.min(F.when(before_export, F.col("day"))), last_day)
    calendar = daily_counts.agg(days.alias("days")).select(
        F.explode("days").alias("day")
    )
    baseline_window = (
        Window.partitionBy(F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baseline = F.col("usual_orders")
    delta = F.col("orders") - F.col("usual_orders")
    threshold = F.greatest(
        VOLUME_SIGMAS * F.sqrt(baseline + 1), VOLUME_SHARE * baseline
    )
    signal = (
        F.when(~before_export, "after export")
        .when(delta > threshold, "high")
        .when(delta < -threshold, "low")
    )
    return (
        calendar.join(daily_counts, "day", "full")
        .fillna({"orders": 0})
        .withColumn(
            "usual_orders",
            F.when(before_export, F.percentile("orders", 0.5).over(baseline_window)),
        )
        .withColumn("signal", signal.otherwise("normal"))
    )


def compute_monthly_drift(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's month-over-month distribution drift by purchase month.

    ``stability_index`` is the population stability index over log2 bins. Nulls get their own bin, so parsing failures
    are detected as well as unit changes. ``has_shifted`` corrects for the sampling noise that inflates the index in
    low-volume months. A month that follows an empty month is omitted.
    """
    bins = explode_records(
        {"measure": name, "bin": _log2_bin(name)} for name in measures
    )
    dated_rows = df.filter(F.isnotnull("purchase_date"))
    histograms = (
        dated_rows.select(purchase_month(), bins)
        .groupBy("measure", "month", "bin")
        .count()
    )
    current_month = {"month": F.col("month"), "now": F.col("count"), "before": 0}
    next_month = {"month": F.add_months("month", 1), "now": 0, "before": F.col("count")}
    current_share = _smoothed_share("now")
    previous_share = _smoothed_share("before")
    sampling_noise = F.count("*") * (
        F.try_divide(F.lit(1), F.sum("now")) + F.try_divide(F.lit(1), F.sum("before"))
    )
    return (
        histograms.select(
            "measure", "bin", explode_records([current_month, next_month])
        )
        .groupBy("measure", "month", "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn(
            "shift",
            (current_share - previous_share) * F.ln(current_share / previous_share),
        )
        .groupBy("measure", "month")
        .agg(
            F.sum("now").alias("month_rows"),
            F.sum("before").alias("previous_rows"),
            F.sum("shift").alias("stability_index"),
            (F.sum("shift") - sampling_noise > MAX_STABILITY_INDEX).alias(
                "has_shifted"
            ),
        )
        .filter("month_rows > 0 AND previous_rows > 0")
    )


def find_restatements(
    reported: DataFrame, restated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per value that differs between two versions of a KPI table. Missing values appear as null."""
    measures = [
        field.name
        for field in reported.drop(*keys).schema
        if isinstance(field.dataType, NumericType)
    ]

    def unpivot_measures(df: DataFrame, version: str) -> DataFrame:
        return df.unpivot(
            list(keys),
            [F.col(name).cast("double").alias(name) for name in measures],
            "kpi",
            version,
        )

    return (
        unpivot_measures(reported, "reported")
        .unionByName(unpivot_measures(restated, "restated"), allowMissingColumns=True)
        .groupBy(*keys, "kpi")
        .agg(F.max("reported").alias("reported"), F.max("restated").alias("restated"))
        .filter(~F.equal_null("reported", "restated"))
    )


def _log2_bin(column: str) -> Column:
    """Return the signed log2 bin: 0 for (-1, 1), 1 for [1, 2), 2 for [2, 4) and so on, mirrored for negative values."""
    magnitude = F.abs(column).cast("bigint")
    return F.when(magnitude == 0, 0).otherwise(
        F.sign(column).cast("int") * F.length(F.bin(magnitude))
    )


def _smoothed_share(count_column: str) -> Column:
    """Return each bin's share with additive smoothing of 0.5, so the logarithm is defined for empty bins."""
    return (F.col(count_column) + 0.5) / F.sum(F.col(count_column) + 0.5).over(
        Window.partitionBy("measure", "month")
    )
