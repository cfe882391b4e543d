"""Revenue reports by period and currency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.periods import Period
from waybill.model.dimensions import with_category
from waybill.model.kpis import (
    delivery_measures,
    purchase_month,
    purchase_week,
    sales_measures,
)
from waybill.model.rates import (
    RATE_KEY,
    daily_sales_rates,
    forward_fill_rates,
    with_rate,
)
from waybill.settings import ANALYSIS_PERIOD, BASE_PERIOD, CURRENT_PERIOD, RATE_PERIOD


def period_totals(item_facts: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Return one row with total revenue and revenue within ``period``, in BRL and EUR."""
    return item_facts.agg(
        money.total("price_brl").alias("revenue_brl"),
        money.total("price_eur").alias("revenue_eur"),
        _sum_in_period(period, "price_brl").alias("period_revenue_brl"),
        _sum_in_period(period, "price_eur").alias("period_revenue_eur"),
    )


def revenue_growth(
    item_facts: DataFrame, base: Period = BASE_PERIOD, current: Period = CURRENT_PERIOD
) -> DataFrame:
    """Return one row with period-over-period revenue growth in BRL and EUR, and the gap in percentage points."""
    totals = _filter_to_periods(item_facts, base, current).agg(
        _sum_in_period(base, "price_brl").alias("base_brl"),
        _sum_in_period(current, "price_brl").alias("current_brl"),
        _sum_in_period(base, "price_eur").alias("base_eur"),
        _sum_in_period(current, "price_eur").alias("current_eur"),
    )
    growth_brl = _percent_change("base_brl", "current_brl")
    growth_eur = _percent_change("base_eur", "current_eur")
    return totals.withColumns(
        {
            "growth_brl_pct": growth_brl,
            "growth_eur_pct": growth_eur,
            "gap_points": growth_brl - growth_eur,
        }
    )


def build_revenue_bridge(
    item_facts: DataFrame,
    products: DataFrame,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Decompose each category's EUR revenue change between two periods into six components that reconcile to the cent.

    Products sold in only one period count as discontinued or introduced. For the rest, units, BRL price and exchange
    rate are changed from base to current values in that order. Items priced at or below zero are not treated as sales,
    so the change in their total is reported separately as ``credits_eur``.
    """
    is_sale = F.expr("price_brl > 0 AND price_eur >= 0")
    aggs = []
    for name, period in {"base": base, "current": current}.items():
        is_period_sale = is_sale & period.contains("purchase_date")
        aggs += [
            F.count_if(is_period_sale).alias(f"{name}_units"),
            _sum_in_period(period, "price_eur").alias(f"{name}_all"),
        ]
        aggs += [
            money.total(F.when(is_period_sale, F.col(f"price_{currency}"))).alias(
                f"{name}_{currency}"
            )
            for currency in ("brl", "eur")
        ]
    product_sales = (
        _filter_to_periods(item_facts, base, current).groupBy("product_id").agg(*aggs)
    )
    credits = {
        name: F.zeroifnull(f"{name}_all") - F.zeroifnull(f"{name}_eur")
        for name in ("base", "current")
    }
    base_eur = F.col("base_eur")
    current_eur = F.col("current_eur")
    at_base_prices = money.prorate(
        base_eur, F.nullifzero("current_units"), "base_units"
    )
    at_base_rates = money.prorate(base_eur, "current_brl", "base_brl")
    components = {
        "base_eur": F.col("base_all"),
        "discontinued_eur": F.when(current_eur.isNull(), -base_eur),
        "introduced_eur": F.when(base_eur.isNull(), current_eur),
        "volume_effect_eur": at_base_prices - base_eur,
        "price_effect_eur": at_base_rates - at_base_prices,
        "rate_effect_eur": current_eur - at_base_rates,
        "credits_eur": credits["current"] - credits["base"],
        "current_eur": F.col("current_all"),
    }
    totals = [
        money.total_or_zero(component).alias(name)
        for name, component in components.items()
    ]
    return with_category(product_sales, products).groupBy("category").agg(*totals)


def average_rates(
    rates: DataFrame, periods: Sequence[Period] = (BASE_PERIOD, CURRENT_PERIOD)
) -> DataFrame:
    """Average the published rates per currency and period. Forward-filled rates would give Fridays triple weight."""
    starts = F.array_compact(
        F.array(
            *[F.when(period.contains("rate_date"), period.start) for period in periods]
        )
    )
    published_rates = rates.filter(~F.isnan("rate_per_eur")).select(
        *RATE_KEY, "rate_per_eur"
    )
    return (
        published_rates.withColumn("period_start", F.explode(starts))
        .distinct()
        .groupBy("currency", "period_start")
        .agg(
            F.count("*").alias("published_days"),
            F.avg("rate_per_eur").alias("avg_rate_per_eur"),
        )
    )


def revenue_by_currency(item_facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly revenue in every currency in ``rates``, converted at the purchase date's rate.

    Items are pre-aggregated by day before conversion, so the cost per currency depends only on the number of days.
    """
    daily_revenue = (
        item_facts.dropna(subset=["purchase_date", "price_eur"])
        .groupBy("purchase_date")
        .agg(F.count("*").alias("items"), F.sum("price_eur").alias("revenue_eur"))
        .withColumn("currencies", rates.select(F.collect_set("currency")).scalar())
    )
    rate = F.col("rate_per_eur")
    valid_rates = (
        forward_fill_rates(rates)
        .filter((rate > 0) & (rate < float("inf")))
        .withColumnRenamed("rate_date", "purchase_date")
    )
    return (
        daily_revenue.withColumn("currency", F.explode("currencies"))
        .join(valid_rates, ["purchase_date", "currency"], "left")
        .groupBy(purchase_month(), "currency")
        .agg(
            F.sum(F.when(rate.isNotNull(), F.col("items")).otherwise(0)).alias(
                "converted_items"
            ),
            F.sum(F.when(rate.isNull(), F.col("items")).otherwise(0)).alias(
                "unconverted_items"
            ),
            F.sum(F.col("revenue_eur") * rate).alias("revenue"),
        )
    )


def revision_impact(
    item_facts: DataFrame,
    rates: DataFrame,
    revisions: DataFrame,
    period: Period = RATE_PERIOD,
) -> DataFrame:
    """Compute the change in monthly EUR revenue if ``revisions`` were upserted into ``rates``."""
    revised_rates = (
        rates.join(revisions, list(RATE_KEY), "left_anti")
        .select(revisions.columns)
        .unionByName(revisions)
    )
    items = with_rate(
        item_facts.dropna(subset=["purchase_date"]),
        daily_sales_rates(revised_rates, period),
        "revised_rate",
    )
    monthly = (
        items.withColumn("restated", money.to_euro("price_brl", "revised_rate"))
        .groupBy(purchase_month())
        .agg(
            F.count("*").alias("order_items"),
            F.count_if(~F.equal_null("restated", "price_eur")).alias("changed_items"),
            money.total_or_zero("price_eur").alias("revenue_eur"),
            money.total_or_zero("restated").alias("restated_eur"),
        )
    )
    return monthly.withColumn(
        "difference_eur",
        (F.col("restated_eur") - F.col("revenue_eur")).cast(money.TOTAL_TYPE),
    )


def revenue_by_rate_age(item_facts: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Aggregate monthly item counts and revenue by the age, in days, of the exchange rate used.

    Rates are up to two days old on weekends and slightly older over holidays. Anything older indicates a gap in the
    feed. The age is null if the rate is missing or zero, since no conversion is possible. ``daily_rates`` is bounded by
    the number of calendar days, so the unpartitioned window and the broadcast are safe.
    """
    published_on = F.max(F.when(~F.col("is_filled"), F.col("rate_date"))).over(
        Window.orderBy("rate_date")
    )
    age = F.when(F.col("rate_per_eur") != 0, F.date_diff("rate_date", published_on))
    rate_ages = daily_rates.select(
        F.col("rate_date").alias("purchase_date"), age.alias("rate_age_days")
    )
    return (
        item_facts.join(F.broadcast(rate_ages), "purchase_date", "left")
        .groupBy(purchase_month(), "rate_age_days")
        .agg(*sales_measures(), money.total("price_brl").alias("revenue_brl"))
    )


def peak_weeks(
    order_facts: DataFrame, item_facts: DataFrame, top_n: int = 1
) -> DataFrame:
    """Return the top weeks by revenue, with order count and on-time delivery rate. Ties go to the earliest week."""
    weekly_sales = (
        item_facts.groupBy(purchase_week())
        .agg(*sales_measures())
        .filter(F.isnotnull("revenue_eur"))
    )
    weekly_metrics = weekly_sales.join(
        order_facts.groupBy(purchase_week()).agg(*delivery_measures()), "week_start"
    )
    ranked = weekly_metrics.orderBy(F.desc("revenue_eur"), "week_start")
    return ranked.select("week_start", "orders", "revenue_eur", "customer_otd").limit(
        top_n
    )


def _filter_to_periods(
    item_facts: DataFrame, base: Period, current: Period
) -> DataFrame:
    """Keep rows in either period. Spark pushes this filter below the fact join, or uses it for partition pruning."""
    return item_facts.filter(
        base.contains("purchase_date") | current.contains("purchase_date")
    )


def _sum_in_period(period: Period, amount_col: str) -> Column:
    return money.total(F.when(period.contains("purchase_date"), F.col(amount_col)))


def _percent_change(base_col: str, current_col: str) -> Column:
    return 100 * F.try_divide(
        (F.col(current_col) - F.col(base_col)).cast("double"),
        F.col(base_col).cast("double"),
    )
