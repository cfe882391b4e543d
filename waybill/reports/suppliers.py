"""Supplier reports: handover performance, revenue rankings and concentration."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.measures import misses, rounded_ratio
from waybill.model.dimensions import with_category
from waybill.model.kpis import purchase_month
from waybill.operators.ordering import with_running_totals, top_per_group


def late_handover_pareto(item_facts: DataFrame) -> DataFrame:
    """Rank suppliers by late handovers and flag those that together account for 80 percent of the total."""
    is_late = F.col("handover_on_time") == 0
    late_suppliers = (
        item_facts.filter(F.isnotnull("seller_id"))
        .groupBy("seller_id")
        .agg(
            misses("handover_on_time").alias("late_handovers"),
            F.count("handover_on_time").alias("measured_items"),
            money.total_or_zero(F.when(is_late, F.col("price_eur"))).alias(
                "late_revenue_eur"
            ),
        )
        .filter("late_handovers > 0")
    )
    prior_total = F.col("total_before")
    grand_total = F.col("grand_total")
    return with_running_totals(
        late_suppliers, [F.desc("late_handovers"), F.asc("seller_id")], "late_handovers"
    ).select(
        *late_suppliers.columns,
        "position",
        ((prior_total + F.col("late_handovers")) / grand_total).alias(
            "cumulative_share"
        ),
        (prior_total * 100 < grand_total * 80).alias("in_top_80"),
    )


def handover_trend(item_facts: DataFrame) -> DataFrame:
    """Compare each supplier's trailing three months with the prior three, for every month from first to last sale."""
    aggs = {
        "order_items": F.count("*"),
        "revenue": F.sum("price_eur"),
        "on_time": F.sum("handover_on_time"),
        "measured": F.count("handover_on_time"),
    }
    active_months = (
        item_facts.dropna(subset=["seller_id", "purchase_date"])
        .groupBy("seller_id", purchase_month())
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    supplier_window = Window.partitionBy("seller_id").orderBy("month")
    gap_end_month = F.coalesce(
        F.add_months(F.lead("month").over(supplier_window), -1), "month"
    )
    filled_months = (
        active_months.withColumn(
            "until_next", F.sequence("month", gap_end_month, F.expr("INTERVAL 1 MONTH"))
        )
        .select(
            "seller_id",
            F.posexplode("until_next").alias("quiet_months", "month"),
            *aggs,
        )
        .withColumns(
            {
                name: F.when(F.col("quiet_months") == 0, F.col(name)).otherwise(0)
                for name in aggs
            }
        )
    )
    recent_window = supplier_window.rowsBetween(-2, 0)
    prior_window = supplier_window.rowsBetween(-5, -3)
    trend = filled_months.select(
        "seller_id",
        "month",
        "order_items",
        money.zero_if_null(F.sum("revenue").over(recent_window)).alias(
            "revenue_eur_3m"
        ),
        _on_time_rate(recent_window).alias("otd_3m"),
        _on_time_rate(prior_window).alias("otd_prior_3m"),
    )
    return trend.withColumn("is_declining", F.col("otd_3m") < F.col("otd_prior_3m"))


def top_suppliers_by_category(
    item_facts: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top suppliers by revenue for each category and month, with their revenue share."""
    keys = ["category", "month"]
    revenues = _supplier_revenues(item_facts, products)
    totals = revenues.groupBy(keys).agg(
        F.sum("revenue_eur").alias("market_eur"), F.count("*").alias("suppliers")
    )
    top_suppliers = top_per_group(
        revenues, keys, [F.desc("revenue_eur"), F.asc("seller_id")], top_n
    )
    share = F.col("revenue_eur").cast("double") / F.col("market_eur")
    return top_suppliers.join(totals, keys).select(
        *keys,
        "position",
        "seller_id",
        "revenue_eur",
        share.alias("revenue_share"),
        "suppliers",
    )


def concentration(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute supplier revenue concentration for each category and month.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared revenue shares. Its inverse, ``effective_suppliers``,
    is the number of equal-sized suppliers that would give the same concentration.
    """
    revenue = F.col("revenue_eur").cast("double")
    hhi = F.sum(revenue * revenue) / F.pow(F.sum(revenue), 2)
    return (
        _supplier_revenues(item_facts, products)
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("suppliers"),
            money.total("revenue_eur").alias("revenue_eur"),
            hhi.alias("hhi"),
            (1 / hhi).alias("effective_suppliers"),
        )
    )


def _supplier_revenues(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    sales = item_facts.dropna(subset=["seller_id", "purchase_date"]).filter(
        "price_eur > 0"
    )
    return (
        with_category(sales, products)
        .groupBy("category", purchase_month(), "seller_id")
        .agg(money.total("price_eur").alias("revenue_eur"))
    )


def _on_time_rate(window: WindowSpec) -> Column:
    return rounded_ratio(F.sum("on_time").over(window), F.sum("measured").over(window))
