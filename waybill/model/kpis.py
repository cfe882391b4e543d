"""KPI tables. Customer metrics aggregate the order fact, and supplier metrics aggregate the item fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.measures import flag_rate, mean, misses
from waybill.functions.periods import Period, start_of_month, start_of_week
from waybill.operators.joins import null_safe_join
from waybill.settings import ANALYSIS_PERIOD

SCORECARD_SCHEMA = (
    f"seller_id string, month date, order_items bigint, revenue_eur {money.TOTAL_TYPE}, supplier_otd double, "
    "late_handovers bigint, avg_seller_processing_days double, complaint_rate double"
)

MAX_WEEKS_IN_MONTH = 6


def purchase_week() -> Column:
    """Return the ``week_start`` column: the Monday of the purchase week."""
    return start_of_week("purchase_date").alias("week_start")


def purchase_month() -> Column:
    """Return the ``month`` column: the first day of the purchase month."""
    return start_of_month("purchase_date").alias("month")


def delivery_measures() -> list[Column]:
    """Return aggregate expressions for order count, cancellation rate and delivery performance."""
    return [
        F.count("*").alias("orders"),
        flag_rate("is_canceled").alias("cancellation_rate"),
        flag_rate("delivery_on_time").alias("customer_otd"),
        misses("delivery_on_time").alias("late_orders"),
        mean("lead_time_days").alias("avg_lead_time_days"),
    ]


def sales_measures() -> list[Column]:
    """Return aggregate expressions for item count and EUR revenue, excluding freight and including canceled orders."""
    return [
        F.count("*").alias("order_items"),
        money.total("price_eur").alias("revenue_eur"),
    ]


def handover_measures() -> list[Column]:
    """Return aggregate expressions for on-time carrier handover and seller processing time."""
    return [
        flag_rate("handover_on_time").alias("supplier_otd"),
        misses("handover_on_time").alias("late_handovers"),
        mean("seller_processing_days").alias("avg_seller_processing_days"),
    ]


def complaint_rate() -> Column:
    """Return an aggregate expression for the complaint rate among reviewed rows."""
    return flag_rate("is_complaint").alias("complaint_rate")


def compute_weekly_customer_kpis(order_facts: DataFrame) -> DataFrame:
    """Aggregate customer KPIs by purchase week."""
    return order_facts.groupBy(purchase_week()).agg(
        *delivery_measures(), complaint_rate()
    )


def compute_weekly_supplier_kpis(
    item_facts: DataFrame, monthly_kpis: DataFrame | None = None
) -> DataFrame:
    """Aggregate supplier KPIs by purchase week.

    The distinct supplier count shuffles an id for nearly every item. If the :func:`compute_monthly_supplier_kpis`
    result for the same items is already available, pass it as ``monthly_kpis`` to avoid most of that shuffle.
    """
    by_week = item_facts.groupBy(purchase_week())
    measures = [
        *sales_measures(),
        money.total("price_brl").alias("revenue_brl"),
        *handover_measures(),
    ]
    if monthly_kpis is None:
        return by_week.agg(
            *measures, F.count_distinct("seller_id").alias("active_suppliers")
        )
    return null_safe_join(
        by_week.agg(*measures), _count_active_suppliers(monthly_kpis), ["week_start"]
    )


def weekly_kpis(
    order_facts: DataFrame,
    item_facts: DataFrame,
    analysis_period: Period = ANALYSIS_PERIOD,
    monthly_kpis: DataFrame | None = None,
) -> DataFrame:
    """Join weekly customer and supplier KPIs. Null weeks don't match, so undated orders and items get separate rows."""
    joined = compute_weekly_customer_kpis(order_facts).join(
        compute_weekly_supplier_kpis(item_facts, monthly_kpis), "week_start", "full"
    )
    return joined.withColumn(
        "is_analysis_period", analysis_period.contains("week_start")
    )


def supplier_scorecard(item_facts: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate KPIs by supplier and month. The complaint rate is at item grain, so orders are weighted by item count."""
    return item_facts.groupBy("seller_id", purchase_month()).agg(
        *sales_measures(), *handover_measures(), complaint_rate(), *extra_measures
    )


def compute_monthly_supplier_kpis(item_facts: DataFrame) -> DataFrame:
    """Build the scorecard with ``active_weeks``, a bitmask of the month's weeks with sales. Undated sales set bit 0."""
    week_index = F.zeroifnull(
        F.date_diff("purchase_date", start_of_week(start_of_month("purchase_date"))) / 7
    ).cast("int")
    return supplier_scorecard(
        item_facts,
        F.bit_or(F.call_function("shiftleft", F.lit(1), week_index)).alias(
            "active_weeks"
        ),
    )


def _count_active_suppliers(monthly_kpis: DataFrame) -> DataFrame:
    """Count active suppliers per week. Only weeks spanning two months can have duplicates and need a distinct count."""
    week_indexes = F.filter(
        F.lit(list(range(MAX_WEEKS_IN_MONTH))),
        lambda week: F.getbit("active_weeks", week) == 1,
    )
    week_start = F.date_add(start_of_week("month"), F.col("week") * 7)
    supplier_weeks = monthly_kpis.withColumn("week", F.explode(week_indexes)).select(
        "seller_id", week_start.alias("week_start")
    )
    in_one_month = start_of_month("week_start").eqNullSafe(
        start_of_month(F.date_add("week_start", 6))
    )
    seller_id = F.col("seller_id")
    supplier_count = F.count(F.when(in_one_month, seller_id)) + F.count_distinct(
        F.when(~in_one_month, seller_id)
    )
    return supplier_weeks.groupBy("week_start").agg(
        supplier_count.alias("active_suppliers")
    )
