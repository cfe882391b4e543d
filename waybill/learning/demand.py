"""Forecast weekly item demand per category.

Weekly counts are noisy per category but stable in total, so the forecast is top-down: a trend is fitted to the market
total and allocated by each category's recent share. Both steps exclude spikes, such as promotions or bulk orders.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.periods import Period, start_of_week
from waybill.model.dimensions import with_category
from waybill.settings import DEMAND_HISTORY
from waybill.sources.scratch import materialize

# Half-lives of the exponential recency weights, in weeks. Shares drift slowly, so their half-life is longer.
TREND_HALF_LIFE = 8
SHARE_HALF_LIFE = 26

# The trend's slope is multiplied by this factor for each forecast week.
TREND_DAMPING = 0.9

# A week is a spike if its demand exceeds SPIKE_FACTOR times the centred rolling median, plus SPIKE_MIN_ITEMS.
SPIKE_WINDOW_WEEKS = 9
SPIKE_FACTOR = 2
SPIKE_MIN_ITEMS = 20


def forecast_demand(
    item_facts: DataFrame,
    products: DataFrame,
    history: Period = DEMAND_HISTORY,
    horizon_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual demand for the weeks after ``history``, for each category sold during ``history``."""
    if history.start.weekday() != 0 or history.days % 7 or history.days < 14:
        raise ValueError(
            "the history must run from a Monday to a Sunday and cover at least two weeks"
        )
    last_week = history.end - timedelta(days=6)
    sales = item_facts.where(
        Period(history.start, history.end + timedelta(weeks=horizon_weeks)).contains(
            "purchase_date"
        )
    )
    week_offset = (
        (F.date_diff(start_of_week("purchase_date"), F.lit(last_week)) / 7)
        .cast("int")
        .alias("ahead")
    )
    weekly_counts = (
        with_category(sales, products)
        .groupBy("category", week_offset)
        .agg(F.count("*").alias("items"))
    )
    demand = materialize(weekly_counts, "weekly-demand")

    historical_demand = demand.where("ahead <= 0")
    market_demand, spike_weeks = _compute_weekly_market_demand(
        historical_demand, history.days // 7
    )
    return (
        _compute_category_shares(historical_demand, spike_weeks)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
        .join(demand, ["category", "ahead"], "left")
        .select(
            "category",
            F.date_add(F.lit(last_week), F.col("ahead") * 7).alias("week_start"),
            F.zeroifnull("items").alias("actual_items"),
            (
                F.col("share")
                * F.element_at(
                    F.lit(_extrapolate_damped_trend(market_demand, horizon_weeks)),
                    F.col("ahead"),
                )
            ).alias("forecast_items"),
        )
    )


def _compute_weekly_market_demand(
    historical_demand: DataFrame, history_weeks: int
) -> tuple[pd.Series, list[int]]:
    """Return total weekly demand with spikes replaced by the rolling median, and the offsets of the spike weeks."""
    totals = dict(historical_demand.groupBy("ahead").sum("items").collect())
    observed = pd.Series(
        {offset: totals.get(offset, 0) for offset in range(1 - history_weeks, 1)},
        dtype=float,
    )
    rolling_median = observed.rolling(
        SPIKE_WINDOW_WEEKS, center=True, min_periods=1
    ).median()
    is_spike = observed > SPIKE_FACTOR * rolling_median + SPIKE_MIN_ITEMS
    return observed.mask(is_spike, rolling_median), observed.index[is_spike].tolist()


def _compute_category_shares(
    historical_demand: DataFrame, spike_weeks: list[int]
) -> DataFrame:
    weight = F.when(F.col("ahead").isin(spike_weeks), 0).otherwise(
        F.pow(2.0, F.col("ahead") / SHARE_HALF_LIFE)
    )
    volume = F.sum(F.col("items") * weight)
    volumes = historical_demand.groupBy("category").agg(volume.alias("volume"))
    return volumes.select(
        "category",
        F.zeroifnull(
            F.try_divide("volume", historical_demand.select(volume).scalar())
        ).alias("share"),
    )


def _extrapolate_damped_trend(
    market_demand: pd.Series, horizon_weeks: int
) -> list[float]:
    """Fit a recency-weighted least-squares trend to weekly market demand and extrapolate it with a damped slope."""
    week_offsets = market_demand.index.to_numpy()
    slope, level = np.polyfit(
        week_offsets,
        market_demand.to_numpy(),
        1,
        w=np.sqrt(2 ** (week_offsets / TREND_HALF_LIFE)),
    )
    damped_weeks = np.cumsum(TREND_DAMPING ** np.arange(1, horizon_weeks + 1))
    return np.maximum(level + slope * damped_weeks, 0).tolist()
