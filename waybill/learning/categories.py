"""Impute missing product categories with Gaussian naive Bayes.

The prior is the category distribution of the product's main supplier, since suppliers specialise. The features are the
product's weight, price and freight, each assumed to be log-normal within a category.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import lookup
from waybill.settings import TRAINING_CUTOFF, UNKNOWN
from waybill.sources.scratch import materialize

FEATURES = ("weight", "price", "freight")

# Pseudocount that smooths a supplier's category distribution toward the global distribution.
PRIOR_PSEUDOCOUNT = 1.0

# Per-category feature variances are shrunk toward a prior variance, weighted as this many products.
PRIOR_VARIANCE_WEIGHT = 10
PRIOR_VARIANCE = 0.4


def predict_categories(
    item_facts: DataFrame, products: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the category of each sold product that has none or was first sold on or after the cutoff.

    Collected arrays and maps have one entry per category, so the manually maintained translation list bounds their size.
    """
    features = materialize(
        _build_product_features(item_facts, products), "product-profiles"
    )
    is_training = F.isnotnull("known_category") & (F.col("first_sale") < cutoff)
    train_df = features.filter(is_training)
    category_stats = train_df.groupBy("known_category").agg(
        F.count("*").alias("products"), *map(_gaussian_params, FEATURES)
    )
    model = category_stats.select(
        F.struct(
            F.collect_list(F.struct("*")).alias("categories"),
            F.sum("products").alias("size"),
        )
    )
    supplier_category_counts = (
        train_df.groupBy("seller_id", "known_category")
        .agg(F.count("*").alias("products"))
        .groupBy("seller_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("known_category", "products"))
            ).alias("supplier_range")
        )
    )
    inference_df = lookup(
        features.filter(~is_training), supplier_category_counts, "seller_id"
    ).withColumn("model", model.scalar())
    prediction = F.array_min(F.transform("model.categories", _negative_log_posterior))[
        "category"
    ]
    return inference_df.select(
        "product_id", "known_category", prediction.alias("predicted_category")
    )


def _build_product_features(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    product_seller_stats = (
        item_facts.dropna(subset=["product_id", "purchase_date"])
        .groupBy("product_id", "seller_id")
        .agg(
            F.min("purchase_date").alias("first_sale"),
            F.count("seller_id").alias("units"),
            F.avg(F.ln("price_brl")).alias("price"),
            F.avg(F.ln("freight_brl")).alias("freight"),
        )
    )
    product_stats = product_seller_stats.groupBy("product_id").agg(
        F.min("first_sale").alias("first_sale"),
        F.max(F.struct("units", "seller_id"))["seller_id"].alias("seller_id"),
        F.avg("price").alias("price"),
        F.avg("freight").alias("freight"),
    )
    product_attributes = products.groupBy("product_id").agg(
        F.nullif(F.min("category"), F.lit(UNKNOWN)).alias("known_category"),
        F.avg(F.ln("weight_g")).alias("weight"),
    )
    return product_stats.join(product_attributes, "product_id", "left")


def _gaussian_params(trait: str) -> Column:
    sum_of_squares = (
        F.count(trait) * F.zeroifnull(F.var_pop(trait))
        + PRIOR_VARIANCE_WEIGHT * PRIOR_VARIANCE
    )
    variance = sum_of_squares / (F.count(trait) + PRIOR_VARIANCE_WEIGHT)
    return F.struct(F.avg(trait).alias("mean"), variance.alias("variance")).alias(trait)


def _negative_log_posterior(category: Column) -> Column:
    """Return a (negative log posterior, category) struct for the current product. Null features are ignored."""
    name = category["known_category"]
    prior = F.zeroifnull(F.col("supplier_range")[name]) + PRIOR_PSEUDOCOUNT * category[
        "products"
    ] / F.col("model.size")
    deviance_terms = []
    for feature in FEATURES:
        mean = category[feature]["mean"]
        variance = category[feature]["variance"]
        deviance_terms.append(
            F.coalesce(
                (F.col(feature) - mean) ** 2 / variance + F.ln(variance), F.lit(0.0)
            )
        )
    return F.struct(
        (reduce(add, deviance_terms) / 2 - F.ln(prior)).alias("surprise"),
        name.alias("category"),
    )
