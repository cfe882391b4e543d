"""Detect order items whose price, freight or timing is an outlier within their peer group.

Each measure is log-scaled and given a robust z-score from the peer group's median and interquartile range, which are
insensitive to the outliers being detected. Measures are discretized into bins about 1 percent wide, so a peer group of
any size aggregates to a small histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waybill.functions.flags import seconds_between
from waybill.model.dimensions import with_customer_state, with_seller_state
from waybill.model.silver import UNBUCKETED
from waybill.operators.joins import lookup
from waybill.operators.layout import Layout
from waybill.operators.quantiles import quantile, with_cumulative_counts
from waybill.operators.stacking import explode_records
from waybill.sources.scratch import materialize

# Maps each measure to the column that defines its peer group.
PEER_GROUP_KEYS = {
    "price": "product_id",
    "freight": "parcel_class",
    "shipping_limit": "seller_id",
    "handover": "seller_id",
    "transit": "lane",
}

# Peer groups with less total sample weight than this (about 1 per order) fall back to the global baseline.
MIN_PEERS = 5

# Absolute z-score above which an item is flagged as an anomaly.
ANOMALY_THRESHOLD = 5.0

_BINS_PER_LOG_UNIT = 100
_MIN_SPREAD_BINS = 10
_IQR_IN_SIGMAS = 1.349


def score_items(
    items: DataFrame,
    orders: DataFrame,
    product_weights: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    layout: Layout = UNBUCKETED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each order line with a signed z-score per measure, or null where the measure is missing.

    ``anomaly_score`` is the largest absolute score and ``main_reason`` is the corresponding measure.
    ``product_weights`` provides each product's ``weight_g``.
    """
    weighted_orders = _with_sample_weights(items).join(
        with_customer_state(orders, customers), "order_id", "left"
    )
    lines = layout.lookup(items, weighted_orders).fillna({"vote": 0.0})
    item_measures = materialize(
        _compute_measures(with_seller_state(lines, sellers), product_weights),
        "item-measures",
    )
    baselines = materialize(_compute_peer_baselines(item_measures), "item-norms")
    global_baselines = {
        row.measure: row for row in baselines.filter(F.isnull("peer")).collect()
    }

    scored = item_measures
    for key in dict.fromkeys(PEER_GROUP_KEYS.values()):
        scored = lookup(
            scored,
            _pivot_baselines(
                baselines,
                key,
                [name for name in PEER_GROUP_KEYS if PEER_GROUP_KEYS[name] == key],
            ),
            key,
        )
    scores = {
        name: (
            _robust_z_score(name, global_baselines[name])
            if name in global_baselines
            else F.lit(None).cast("double")
        )
        for name in PEER_GROUP_KEYS
    }
    scored = scored.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        *[scores[name].alias(f"{name}_score") for name in PEER_GROUP_KEYS],
    )
    top_measure = F.greatest(
        *[
            F.struct(F.abs(f"{name}_score").alias("size"), F.lit(name).alias("name"))
            for name in PEER_GROUP_KEYS
        ]
    )
    max_score = F.zeroifnull(top_measure["size"])
    return scored.withColumns(
        {
            "anomaly_score": max_score,
            "main_reason": F.when(max_score > 0, top_measure["name"]),
            "is_anomaly": max_score > threshold,
        }
    )


def _with_sample_weights(items: DataFrame) -> DataFrame:
    """Compute each order's per-line sample weight (``vote``), totalling about 1 so bulk orders can't skew a baseline.

    Weights are powers of two, so their floating-point sums don't depend on summation order.
    """
    return items.groupBy("order_id").agg(
        F.pow(0.5, F.floor(F.log2(F.count("*")))).alias("vote")
    )


def _compute_measures(lines: DataFrame, product_weights: DataFrame) -> DataFrame:
    weight_bands = product_weights.groupBy("product_id").agg(
        F.floor(F.log2(F.max("weight_g"))).alias("weight_band")
    )
    measures = {
        "price": F.col("price_brl"),
        # Ignore zero freight: free shipping is a promotion, not an error.
        "freight": F.nullifzero("freight_brl"),
        "shipping_limit": _fractional_days_between("purchase_ts", "shipping_limit_ts"),
        "handover": _fractional_days_between("purchase_ts", "delivered_carrier_ts"),
        "transit": _fractional_days_between(
            "delivered_carrier_ts", "delivered_customer_ts"
        ),
    }
    return lookup(lines, weight_bands, "product_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "vote",
        F.concat("weight_band", F.lit(" to "), "customer_state").alias("parcel_class"),
        F.concat("seller_state", F.lit(" to "), "customer_state").alias("lane"),
        # Unlike a logarithm, the inverse hyperbolic sine is defined for zero and negative values too.
        *[
            F.rint(F.asinh(value) * _BINS_PER_LOG_UNIT).cast("int").alias(name)
            for name, value in measures.items()
        ],
    )


def _fractional_days_between(start: str, end: str) -> Column:
    return seconds_between(start, end) / 86_400


def _compute_peer_baselines(item_measures: DataFrame) -> DataFrame:
    """Compute total weight, median and spread per measure and peer group. A null peer marks the global baseline."""
    unpivoted = item_measures.select(
        "vote",
        explode_records(
            {"measure": name, "peer": F.col(key), "value": F.col(name)}
            for name, key in PEER_GROUP_KEYS.items()
        ),
    )
    histograms = (
        unpivoted.filter(F.isnotnull("value"))
        .groupingSets(
            [["measure", "value", "peer"], ["measure", "value"]],
            "measure",
            "value",
            "peer",
        )
        .agg(F.sum("vote").alias("votes"), F.grouping("peer").alias("is_market"))
        .filter("is_market = 1 OR peer IS NOT NULL")
    )
    spread = (quantile("value", 75) - quantile("value", 25)) / _IQR_IN_SIGMAS
    return (
        with_cumulative_counts(histograms, ["measure", "peer"], "value", "votes")
        .groupBy("measure", "peer")
        .agg(
            F.sum("votes").alias("votes"),
            quantile("value", 50).alias("median"),
            spread.alias("spread"),
        )
        .filter(F.isnull("peer") | (F.col("votes") >= MIN_PEERS))
    )


def _pivot_baselines(
    baselines: DataFrame, peer_key: str, measures: Sequence[str]
) -> DataFrame:
    baseline = F.struct("votes", "median", "spread")
    return (
        baselines.filter(F.col("measure").isin(measures))
        .groupBy(F.col("peer").alias(peer_key))
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, baseline)).alias(f"{name}_norm")
                for name in measures
            ]
        )
    )


def _robust_z_score(name: str, global_baseline: Row) -> Column:
    """Compute a measure's robust z-score, shrinking the peer group's spread toward the global spread.

    A small group can have a low spread by chance, so the global spread is weighted as one additional peer.
    """
    peer_weight, spread = (
        F.zeroifnull(f"{name}_norm.{field}") for field in ("votes", "spread")
    )
    pooled_spread = F.sqrt(
        (peer_weight * spread**2 + global_baseline.spread**2) / (peer_weight + 1)
    )
    median = F.coalesce(f"{name}_norm.median", F.lit(global_baseline.median))
    return (F.col(name) - median) / F.greatest(pooled_spread, F.lit(_MIN_SPREAD_BINS))
