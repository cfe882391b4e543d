"""Reorder points and safety stock per product, based on demand and lead time variability."""

from collections.abc import Mapping
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.periods import Period
from waybill.operators.stacking import explode_records
from waybill.settings import DEMAND_WINDOW

# Service levels in percent, mapped to their z-scores from the standard normal table.
SERVICE_LEVELS = {90: 1.282, 95: 1.645, 99: 2.326}

# Days of mean demand covered by a restock order.
ORDER_DAYS = 28


def reorder_points(
    sales: DataFrame,
    restocks: DataFrame,
    window: Period = DEMAND_WINDOW,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the reorder point, safety stock and safety stock value for every product ever sold.

    ``service_level`` is the probability of no stockout during the lead time. Products without demand in the window need
    no stock. Products with demand but no restock history have no lead time, so columns derived from it are null.
    """
    profiles = _build_stock_profiles(sales, restocks, window)
    safety_stock = _safety_stock(NormalDist().inv_cdf(service_level))
    return profiles.select(
        "product_id",
        "demand_units",
        "demand_mean",
        F.sqrt("demand_variance").alias("demand_sd"),
        "restocks",
        "lead_mean",
        F.sqrt("lead_variance").alias("lead_sd"),
        safety_stock.alias("safety_stock"),
        _reorder_point(safety_stock, window).alias("reorder_point"),
        "unit_eur",
        (safety_stock * F.col("unit_eur")).alias("safety_stock_eur"),
    )


def simulate_service_levels(
    sales: DataFrame,
    restocks: DataFrame,
    window: Period = DEMAND_WINDOW,
    levels: Mapping[int, float] = SERVICE_LEVELS,
) -> DataFrame:
    """Simulate each product's daily inventory at each service level and report average stock and lost sales.

    Stock starts at the order-up-to level: the reorder point plus four weeks of mean demand. Each day, restocks arrive
    and demand is fulfilled or lost. If the inventory position (on hand plus on order) is then at or below the reorder
    point, an order restores it to the order-up-to level. Restocks arrive after the mean lead time, rounded up. Products
    without demand or without a lead time are excluded.
    """
    scenarios = explode_records(
        {"service_level": level, "z": z} for level, z in levels.items()
    )
    profiles = (
        _build_stock_profiles(sales, restocks, window)
        .filter("demand_units > 0 AND restocks > 0")
        .select("*", scenarios)
    )
    reorder_point = _reorder_point(_safety_stock(F.col("z")), window)
    order_up_to = reorder_point + F.ceil(
        ORDER_DAYS * F.col("demand_units") / window.days
    )
    policy = {
        "point": reorder_point,
        "top_up": order_up_to,
        "lead": F.greatest(F.ceil("lead_mean"), F.lit(1)),
    }
    keys = ["product_id", "service_level", "demand_units"]
    avg_stock = F.col("stock_days") / window.days
    simulated = _simulate_inventory(
        profiles.withColumns(policy).select(*keys, "unit_eur", "demand_days", *policy),
        window.days,
    )
    return simulated.select(
        *keys,
        "lost_units",
        F.col("stockout_days").cast("int"),
        F.col("restocks").cast("int"),
        avg_stock.alias("avg_stock"),
        (avg_stock * F.col("unit_eur")).alias("avg_stock_eur"),
    )


def _simulate_inventory(policies: DataFrame, num_days: int) -> DataFrame:
    """Simulate inventory day by day. Days must run in order, but products are independent and so are vectorized."""
    metric_cols = ["lost_units", "stockout_days", "restocks", "stock_days"]

    def simulate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        reorder_point, order_up_to, lead_time = (
            batch[name].to_numpy() for name in ("point", "top_up", "lead")
        )
        row_idx, (demand, arrivals) = np.arange(len(batch)), np.zeros(
            (2, num_days + 1, len(batch)), np.int64
        )
        day_idx, units = batch["demand_days"].flatten().flatten()
        demand[day_idx, np.repeat(row_idx, batch["demand_days"].value_lengths())] = (
            units
        )
        on_hand = order_up_to.copy()
        inventory_position = order_up_to.copy()
        totals = np.zeros((len(metric_cols), len(batch)), np.int64)
        for day in range(num_days):
            fulfilled = np.minimum(on_hand + arrivals[day], demand[day])
            on_hand += arrivals[day] - fulfilled
            inventory_position -= fulfilled
            order_qty = np.where(
                inventory_position <= reorder_point, order_up_to - inventory_position, 0
            )
            inventory_position += order_qty
            arrivals[np.minimum(day + lead_time, num_days), row_idx] = order_qty
            totals += [
                demand[day] - fulfilled,
                fulfilled < demand[day],
                order_qty > 0,
                on_hand,
            ]
        return pa.record_batch(
            [*batch.columns, *totals], names=[*batch.column_names, *metric_cols]
        )

    schema = ", ".join(
        [policies.schema.toDDL(), *(f"{name} bigint" for name in metric_cols)]
    )
    return policies.mapInArrow(lambda batches: map(simulate_batch, batches), schema)


def _build_stock_profiles(
    sales: DataFrame, restocks: DataFrame, window: Period
) -> DataFrame:
    """Compute each sold product's daily demand in the window, lead times as of the window's end, and mean EUR price.

    ``sales`` holds item facts with the order's ``is_canceled`` flag; canceled items are excluded from demand. Days
    without sales contribute zero to the sum of squares, so no rows need to be generated for them.
    """
    is_demand = window.contains("purchase_date") & ~F.col("is_canceled").eqNullSafe(1)
    daily_sales = (
        sales.filter(F.isnotnull("product_id"))
        .groupBy(
            "product_id",
            F.when(is_demand, F.date_diff("purchase_date", F.lit(window.start))).alias(
                "day"
            ),
        )
        .agg(
            F.count_if(is_demand).alias("units"),
            F.sum("price_eur").alias("eur"),
            F.count("price_eur").alias("n"),
        )
    )
    demand_stats = daily_sales.groupBy("product_id").agg(
        F.sum("units").alias("demand_units"),
        (F.sum("units") / window.days).alias("demand_mean"),
        _variance(F.col("units"), F.lit(window.days)).alias("demand_variance"),
        F.try_divide(F.sum("eur").cast("double"), F.sum("n")).alias("unit_eur"),
        F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "units"))).alias(
            "demand_days"
        ),
    )
    lead_time = F.date_diff("received_date", "ordered_date")
    received_restocks = restocks.filter(
        (lead_time >= 0) & (F.col("received_date") <= window.end)
    ).distinct()
    lead_time_stats = received_restocks.groupBy("product_id").agg(
        F.count("*").alias("restocks"),
        F.sum(lead_time).alias("lead_days"),
        F.avg(lead_time).alias("lead_mean"),
        _variance(lead_time, F.count("*")).alias("lead_variance"),
    )
    return demand_stats.join(lead_time_stats, "product_id", "left").fillna(
        {"restocks": 0}
    )


def _safety_stock(z: Column | float) -> Column:
    """Compute safety stock from stock profile columns as ``z`` standard deviations of lead time demand."""
    variance = F.col("lead_mean") * F.col("demand_variance") + F.col(
        "demand_mean"
    ) ** 2 * F.col("lead_variance")
    return F.when(F.col("demand_units") == 0, 0.0).otherwise(z * F.sqrt(variance))


def _reorder_point(safety_stock: Column, window: Period) -> Column:
    """Compute the reorder point from stock profile columns as mean lead time demand plus safety stock, rounded up."""
    # Use a single division of integers so floating-point error can't make ceil round up an exact integer result.
    lead_time_demand = (
        F.col("demand_units") * F.col("lead_days") / (F.col("restocks") * window.days)
    )
    return F.when(F.col("demand_units") == 0, 0).otherwise(
        F.ceil(lead_time_demand + safety_stock)
    )


def _variance(int_values: Column, count: Column) -> Column:
    """Return an aggregate for the population variance of integers that is exactly zero when all values are equal."""
    values = int_values.cast("decimal(12,0)")
    count = count.cast("bigint")
    return (
        (count * F.sum(values * values) - F.sum(values) * F.sum(values)).cast("double")
        / count
        / count
    )
