"""Predict an order's lead time and late-delivery risk at purchase time.

A delivery has two legs: supplier handover and carrier transit. Both models use the same features, based on the promised
lead time and the historical duration of those legs for the order's suppliers, lane and destination.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import seconds_between
from waybill.model.dimensions import with_customer_state, with_seller_state
from waybill.operators.joins import null_safe_join, lookup
from waybill.settings import TRAINING_CUTOFF
from waybill.sources.scratch import materialize

FEATURES = (
    "promise",
    "destination_delay",
    "supplier_delay",
    "lane_delay",
    "crosses_state",
)

# Target encoding pseudocount, which shrinks keys with few deliveries toward the global mean.
PRIOR_DELIVERIES = 5

_SECONDS_PER_DAY = 86_400


def order_features(
    deliveries: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Build one feature row per order delivered before the cutoff (``is_training``) or placed on or after it.

    Target encodings use only training orders, so the outcomes of later orders can't leak into the features.
    """
    is_new = F.col("purchase_date") >= cutoff
    is_training = ~is_new & (F.col("delivered_date") < cutoff)
    orders = with_customer_state(
        deliveries.filter(F.isnotnull("order_id") & (is_new | is_training)), customers
    ).select(
        "order_id",
        "customer_state",
        "lead_time_days",
        (1 - F.col("delivery_on_time")).alias("is_late"),
        is_training.alias("is_training"),
        _log_days(F.date_diff("estimated_delivery_date", "purchase_date")).alias(
            "promise"
        ),
        F.when(
            is_training, _log_days_between("purchase_ts", "delivered_carrier_ts")
        ).alias("handover"),
        F.when(
            is_training,
            _log_days_between("delivered_carrier_ts", "delivered_customer_ts"),
        ).alias("transit"),
    )
    orders = _mean_center(
        materialize(orders, "orders"), ["promise", "handover", "transit"]
    )

    shipments = with_seller_state(
        items.select("order_id", "seller_id").dropna().distinct(), sellers
    )
    shipments = materialize(lookup(shipments, orders, "order_id", "inner"), "shipments")
    encoded_shipments = _with_target_encoding(
        shipments, shipments, ["seller_id"], "handover", "supplier_delay"
    )
    encoded_shipments = _with_target_encoding(
        encoded_shipments,
        shipments,
        ["seller_state", "customer_state"],
        "transit",
        "lane_delay",
    )
    shipment_features = encoded_shipments.groupBy("order_id").agg(
        F.max("supplier_delay").alias("supplier_delay"),
        F.max("lane_delay").alias("lane_delay"),
        F.max(F.col("seller_state") != F.col("customer_state"))
        .cast("double")
        .alias("crosses_state"),
    )
    encoded_orders = _with_target_encoding(
        orders, orders, ["customer_state"], "transit", "destination_delay"
    )
    features = encoded_orders.join(shipment_features, "order_id", "left").fillna(
        0.0, list(FEATURES)
    )
    return materialize(
        features.select(
            "order_id", "is_training", "is_late", "lead_time_days", *FEATURES
        ),
        "features",
    )


def predict_late_risk(features: DataFrame) -> DataFrame:
    """Predict each new order's probability of missing its promised delivery date using logistic regression."""
    train_df, inference_df = _split(features, "is_late")
    train_count, late_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_late") == 1)
    ).first()
    if 0 < late_count < train_count:
        inference_df = (
            LogisticRegression(labelCol="is_late", regParam=1 / train_count, tol=1e-5)
            .fit(train_df)
            .transform(inference_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((late_count + 1) / (train_count + 2))
    return inference_df.select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def predict_lead_times(features: DataFrame) -> DataFrame:
    """Predict each new order's median and p90 lead time from a regression on log days plus its residual quantiles."""
    train_df, inference_df = _split(
        features.withColumn("label", _log_days(F.col("lead_time_days"))), "label"
    )
    if train_df.isEmpty():
        median = p90 = F.lit(0.0)
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        # Rounding leaves at most a few thousand distinct residuals, so exact quantiles are cheap and deterministic.
        residual = F.round(F.col("label") - F.col("prediction"), 3)
        residual_quantiles = (
            model.transform(train_df).agg(F.percentile(residual, [0.5, 0.9])).first()[0]
        )
        median, p90 = (
            F.greatest(F.expm1(F.col("prediction") + offset), F.lit(0.0))
            for offset in residual_quantiles
        )
        inference_df = model.transform(inference_df)
    return inference_df.select(
        "order_id", "lead_time_days", median.alias("median_days"), p90.alias("p90_days")
    )


def _log_days(days: Column) -> Column:
    return F.when(days >= 0, F.log1p(days))


def _log_days_between(start: str, end: str) -> Column:
    return _log_days(seconds_between(start, end) / _SECONDS_PER_DAY)


def _mean_center(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract the training mean from each column, so that filling nulls with 0 is mean imputation."""
    means = (
        orders.filter("is_training")
        .agg(*[F.zeroifnull(F.avg(column)) for column in columns])
        .first()
    )
    return orders.withColumns(
        {column: F.col(column) - mean for column, mean in zip(columns, means)}
    )


def _with_target_encoding(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Add the smoothed leave-one-out mean of ``target_col`` per key. Including a row's own value would leak its label."""
    key_stats = history.groupBy(*keys).agg(
        F.sum(target_col).alias("_sum"), F.count(target_col).alias("_count")
    )
    loo_sum = F.col("_sum") - F.zeroifnull(target_col)
    loo_count = F.col("_count") - F.isnotnull(target_col).cast("int")
    encoded = null_safe_join(df, key_stats, keys).withColumn(
        output_col, loo_sum / (loo_count + PRIOR_DELIVERIES)
    )
    return encoded.drop("_sum", "_count")


def _split(features: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    assembled = features.withColumn("features", array_to_vector(F.array(*FEATURES)))
    return assembled.filter(
        F.col("is_training") & F.isnotnull(label_col)
    ), assembled.filter("NOT is_training")
