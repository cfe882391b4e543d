"""Delivery reports on on-time performance, causes of delay and order backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.measures import rounded_ratio
from waybill.functions.periods import Period
from waybill.model.dimensions import with_customer_state, with_seller_state
from waybill.model.kpis import delivery_measures, purchase_month, purchase_week
from waybill.operators.joins import lookup
from waybill.operators.quantiles import quantile, with_cumulative_counts
from waybill.operators.stacking import explode_records
from waybill.operators.timeseries import compute_daily_running_totals
from waybill.settings import ANALYSIS_PERIOD


def find_worst_weeks(
    order_facts: DataFrame, period: Period = ANALYSIS_PERIOD, count: int = 1
) -> DataFrame:
    """Return the weeks in a period with the lowest on-time delivery rate, breaking ties by earliest week."""
    weeks = (
        order_facts.groupBy(purchase_week())
        .agg(*delivery_measures())
        .filter(period.contains("week_start"))
    )
    ranked = weeks.filter(F.isnotnull("customer_otd")).orderBy(
        "customer_otd", "week_start"
    )
    return ranked.select("week_start", "orders", "customer_otd", "late_orders").limit(
        count
    )


def count_late_orders_by_cause(
    order_facts: DataFrame, item_facts: DataFrame
) -> DataFrame:
    """Count late orders by month and cause: supplier (late handover), carrier, or unclear (missing data)."""
    is_late = F.col("delivery_on_time") == 0
    handovers = (
        item_facts.filter(is_late)
        .groupBy("order_id")
        .agg(
            F.min("handover_on_time").alias("worst"),
            F.bool_and(F.isnotnull("handover_on_time")).alias("all_known"),
        )
    )
    cause = (
        F.when(F.col("worst") == 0, "supplier")
        .when(F.col("all_known"), "carrier")
        .otherwise("unclear")
    )
    counts_by_cause = (
        order_facts.filter(is_late)
        .join(handovers, "order_id", "left")
        .groupBy(purchase_month(), cause.alias("cause"))
        .agg(
            F.count("*").alias("late_orders"),
            F.sum("days_late").alias("total_days_late"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    monthly_late_orders = F.sum("late_orders").over(Window.partitionBy("month"))
    return counts_by_cause.withColumn(
        "share_of_late", F.col("late_orders") / monthly_late_orders
    )


def compute_lane_metrics(
    order_facts: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute volume, freight, on-time rate and exact lead-time quantiles per lane (supplier state to customer state).

    Quantiles are computed from a histogram with one row per lane and lead time, regardless of order volume.
    """
    lane_keys = ["seller_state", "customer_state"]
    shipments = (
        with_seller_state(items, sellers)
        .groupBy("order_id", "seller_state")
        .agg(F.count("*").alias("items"), F.sum("freight_brl").alias("freight"))
    )
    histogram = (
        lookup(
            shipments, with_customer_state(order_facts, customers), "order_id", "inner"
        )
        .groupBy(*lane_keys, "lead_time_days")
        .agg(
            F.sum("items").alias("items"),
            F.sum("freight").alias("freight"),
            F.count("*").alias("orders"),
            F.sum("delivery_on_time").alias("on_time"),
            F.count("delivery_on_time").alias("measured"),
        )
    )
    return (
        with_cumulative_counts(histogram, lane_keys, "lead_time_days", "orders")
        .groupBy(lane_keys)
        .agg(
            F.sum("items").alias("order_items"),
            money.total_or_zero("freight").alias("freight_brl"),
            F.sum("orders").alias("orders"),
            rounded_ratio(F.sum("on_time"), F.sum("measured")).alias("customer_otd"),
            quantile("lead_time_days", 50).alias("median_lead_days"),
            quantile("lead_time_days", 90).alias("p90_lead_days"),
        )
    )


def compute_daily_backlog(
    order_facts: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Count open and overdue orders at the end of each day in a period.

    Canceled orders and delivered orders with no delivery date are excluded because they would never close.
    """
    missing_delivery_date = F.col("is_delivered").eqNullSafe(1) & F.isnull(
        "delivered_date"
    )
    orders = order_facts.filter(
        F.isnotnull("purchase_date")
        & ~F.col("is_canceled").eqNullSafe(1)
        & ~missing_delivery_date
    )
    due_date = F.when(
        F.isnotnull("estimated_delivery_date"),
        F.greatest("purchase_date", "estimated_delivery_date"),
    )
    intervals = orders.select(
        explode_records(
            [
                {
                    "since": F.col("purchase_date"),
                    "open": 1,
                    "overdue": 0,
                    "value": F.col("order_value_eur"),
                },
                {"since": due_date, "open": 0, "overdue": 1, "value": 0},
            ]
        ),
        F.col("delivered_date").alias("until"),
    ).filter("since IS NOT NULL AND (until IS NULL OR until > since)")
    events = intervals.select(
        "*",
        explode_records(
            [{"day": F.col("since"), "sign": 1}, {"day": F.col("until"), "sign": -1}]
        ),
    )
    deltas = events.filter(F.col("day") <= period.end).select(
        F.greatest("day", F.lit(period.start)).alias("day"),
        *[
            (F.col("sign") * F.col(metric)).alias(metric)
            for metric in ("open", "overdue", "value")
        ],
    )
    period_bounds = order_facts.sparkSession.range(1).select(
        explode_records([{"day": period.start}, {"day": period.end}])
    )
    return compute_daily_running_totals(
        deltas.unionByName(period_bounds, allowMissingColumns=True), [], "day"
    ).select(
        "day",
        F.zeroifnull("open").alias("open_orders"),
        F.zeroifnull("overdue").alias("overdue_orders"),
        money.zero_if_null("value").alias("open_value_eur"),
    )


def estimate_delivery_survival(order_facts: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each month's orders delivered within ``days`` days.

    Mean lead time is biased low for recent months because slow orders have not arrived yet. Orders still open at the
    start of ``as_of`` are therefore right-censored at their observed duration. Canceled orders and those with an invalid
    delivery time are excluded. Returns one row per month and duration at which an order was delivered or censored.
    """
    is_open = F.isnull("delivered_date") & ~F.col("is_delivered").eqNullSafe(1)
    is_eligible = (is_open | F.isnotnull("lead_time_days")) & ~F.col(
        "is_canceled"
    ).eqNullSafe(1)
    days_observed = F.date_diff(F.lit(as_of), "purchase_date") - 1
    has_arrived = (F.col("lead_time_days") <= days_observed).eqNullSafe(True)
    counts = (
        order_facts.filter(is_eligible & (days_observed >= 0))
        .groupBy(
            purchase_month(), F.least("lead_time_days", days_observed).alias("days")
        )
        .agg(
            F.count_if(has_arrived).alias("delivered"),
            F.count_if(~has_arrived).alias("still_open"),
        )
    )
    month_window = Window.partitionBy("month")
    at_risk = F.sum(F.col("delivered") + F.col("still_open")).over(
        month_window.orderBy(F.desc("days"))
    )
    hazard = F.col("delivered") / F.col("at_risk")
    share = F.when(hazard == 1, 1.0).otherwise(
        1 - F.exp(F.sum(F.log1p(-hazard)).over(month_window.orderBy("days")))
    )
    curves = counts.select(
        "month", "days", at_risk.alias("at_risk"), "delivered", "still_open"
    )
    return curves.withColumn("delivered_share", share)


def build_control_chart(
    order_facts: DataFrame,
    customers: DataFrame,
    baseline_weeks: int = 8,
    sigmas: int = 3,
) -> DataFrame:
    """Build a p-chart of weekly on-time delivery per customer state, using its preceding weeks as the baseline."""
    weeks = (
        with_customer_state(
            order_facts.dropna(subset=["purchase_date", "delivery_on_time"]), customers
        )
        .groupBy("customer_state", purchase_week())
        .agg(
            F.count("*").alias("measured_orders"),
            F.sum("delivery_on_time").alias("on_time"),
        )
    )
    baseline_window = Window.partitionBy("customer_state").orderBy(
        F.unix_date("week_start")
    )
    baseline_window = baseline_window.rangeBetween(-7 * baseline_weeks, -7)
    counts = weeks.withColumns(
        {
            "base_measured": F.sum("measured_orders").over(baseline_window),
            "base_on_time": F.sum("on_time").over(baseline_window),
        }
    )
    otd = F.col("on_time") / F.col("measured_orders")
    baseline = F.col("base_on_time") / F.col("base_measured")
    sigma = F.sqrt(baseline * (1 - baseline) / F.col("measured_orders"))
    is_outside_limits = F.coalesce(
        _is_outside_control_limits(sigmas), F.abs(otd - baseline) > sigmas * sigma
    )
    signal = (
        F.when(~is_outside_limits, "normal")
        .when(otd < baseline, "low")
        .when(otd > baseline, "high")
    )
    metrics = {"otd": otd, "baseline_otd": baseline, "sigma": sigma, "signal": signal}
    return counts.withColumns(metrics).drop("on_time", "base_measured", "base_on_time")


def _is_outside_control_limits(sigmas: int) -> Column:
    """Test the control limits with exact integer arithmetic, so a week exactly on a limit is not flagged.

    With k of n on time against a baseline of K of N, the week is outside when (kN - Kn)^2 > sigmas^2 K (N - K) n.
    Returns null if either side overflows 38 digits.
    """
    on_time, measured, base_on_time, base_measured = (
        F.col(name).cast("decimal(18,0)")
        for name in ("on_time", "measured_orders", "base_on_time", "base_measured")
    )
    scaled_diff = on_time * base_measured - base_on_time * measured
    scaled_variance = base_on_time * (base_measured - base_on_time)
    return F.try_multiply(scaled_diff, scaled_diff) > F.try_multiply(
        scaled_variance, measured * sigmas**2
    )
