"""Estimate complaint drivers and classify complaints from review text."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.flags import is_at_most
from waybill.functions.parsing import parse_int, parse_timestamp
from waybill.operators.joins import lookup
from waybill.settings import COMPLAINT_MAX_SCORE, TRAINING_CUTOFF
from waybill.sources.scratch import materialize

REGRESSION_TERMS = ("intercept", "is_late", "days_overdue", "undelivered", "log_items")

# Delays are capped at two weeks; additional days are assumed to have no effect.
MAX_DAYS_OVERDUE = 14

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def estimate_odds_ratios(order_facts: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return odds ratios from a ridge logistic regression of complaints on lateness, non-delivery and order size.

    The predictors are discrete, so Spark aggregates all orders into a contingency table that gives an exact fit. The
    table has at most 16 rows per order size, and n items yield fewer than sqrt(2n) + 1 distinct sizes.
    """
    days_overdue = F.least(F.greatest("days_late", F.lit(0)), F.lit(MAX_DAYS_OVERDUE))
    contingency_table = (
        order_facts.filter(F.isnotnull("is_complaint"))
        .groupBy(days_overdue, F.isnull("delivered_date"), "item_count")
        .agg(F.count("*"), F.sum("is_complaint"))
        .collect()
    )
    overdue, undelivered, items, orders, complaints = (
        np.array(sorted(contingency_table), dtype=float).reshape(-1, 5).T
    )
    terms, coefficients = (), np.empty(0)
    if 0 < complaints.sum() < orders.sum():
        design_matrix = np.column_stack(
            [np.ones_like(overdue), overdue > 0, overdue, undelivered, np.log1p(items)]
        )
        terms = REGRESSION_TERMS
        coefficients = _fit_logistic(design_matrix, orders, complaints, penalty)
    odds_ratios = pa.table(
        {"term": pa.array(terms, pa.string()), "odds_ratio": np.exp(coefficients)}
    )
    return order_facts.sparkSession.createDataFrame(odds_ratios).withColumn(
        "orders", F.lit(orders.sum()).cast("bigint")
    )


def predict_text_complaints(
    raw_reviews: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the complaint probability of each review comment outside the training set.

    Naive Bayes is trained on scored comments from before the cutoff. Words are deduplicated per comment so that one long
    comment doesn't outweigh many short ones. Word weights are joined as a table, so the vocabulary needs no size limit.
    """
    is_complaint = is_at_most(parse_int("review_score"), COMPLAINT_MAX_SCORE)
    is_before_cutoff = parse_timestamp("review_answer_timestamp").cast("date") < cutoff
    # Uppercasing first also case-folds letters with multiple lowercase forms, such as the Greek sigma.
    text = F.lower(F.upper("review_comment_message"))
    comments = raw_reviews.filter(F.isnotnull("review_comment_message")).select(
        "review_id",
        "order_id",
        is_complaint.alias("is_complaint"),
        (is_complaint.isNotNull() & is_before_cutoff)
        .eqNullSafe(True)
        .alias("is_training"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)).alias(
            "words"
        ),
    )
    train_df = comments.filter("is_training")
    inference_df = comments.filter("NOT is_training")
    train_count, complaint_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_complaint") == 1)
    ).first()
    log_odds = F.lit(
        math.log((complaint_count + 1) / (train_count - complaint_count + 1))
    )
    if 0 < complaint_count < train_count:
        inference_df = inference_df.withColumn("wording", F.xxhash64("words"))
        tokens = inference_df.select(
            "wording", F.explode_outer("words").alias("word")
        ).distinct()
        weight_sums = (
            lookup(tokens, _fit_word_weights(train_df), "word", "inner")
            .groupBy("wording")
            .agg(F.sum("weight"))
        )
        inference_df = lookup(
            inference_df, weight_sums.toDF("wording", "evidence"), "wording"
        )
        log_odds += F.zeroifnull("evidence")
    probability = 1 / (1 + F.exp(-log_odds))
    return inference_df.select(
        "review_id",
        "order_id",
        "is_complaint",
        probability.alias("complaint_probability"),
    )


def _fit_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute each word's complaint log-likelihood ratio, as a decimal so that sums don't depend on row order."""
    class_filters = {
        "complaints": F.col("is_complaint") == 1,
        "others": F.col("is_complaint") == 0,
    }
    tokens = train_df.select(
        "is_complaint", F.explode_outer("words").alias("word")
    ).dropna()
    smoothed_counts = [
        (F.count_if(condition) + 1).alias(label)
        for label, condition in class_filters.items()
    ]
    counts = materialize(tokens.groupBy("word").agg(*smoothed_counts), "word-counts")
    complaint_likelihood, other_likelihood = (
        F.col(label) / counts.select(F.sum(label)).scalar() for label in class_filters
    )
    return counts.select(
        "word",
        F.ln(complaint_likelihood / other_likelihood)
        .cast("decimal(18,12)")
        .alias("weight"),
    )


def _fit_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression to grouped outcomes by Newton's method. The first column is the unpenalised intercept."""
    ridge = np.diag([0.0] + [penalty] * (design_matrix.shape[1] - 1))
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(500):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        gradient = design_matrix.T @ (trials * probs - successes) + ridge @ coefficients
        step = np.linalg.solve(
            (design_matrix.T * (trials * probs * (1 - probs))) @ design_matrix + ridge,
            gradient,
        )
        max_logit_change = np.abs(design_matrix @ step).max()
        # A step that changes each log-odds by at most 1 always lowers the loss, so no line search is needed.
        coefficients -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-7:
            return coefficients
    raise ArithmeticError("the logistic regression did not converge")
