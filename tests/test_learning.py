"""Test exact models against dense solvers, and predictive models for held-out accuracy and data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.rows import make_item, order, make_review
from tests.support import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    create_df,
    create_input_df,
    write_inputs,
)
from waybill.learning import (
    categories,
    complaints,
    delivery,
    demand,
    effects,
    queries,
    segments,
)
from waybill.model.marketplace import Marketplace
from waybill.settings import DEMAND_HISTORY, TRAINING_CUTOFF


def roc_auc(labels, scores):
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    return (1 + np.sign(positives[:, None] - negatives).mean()) / 2


def build_order_features(market):
    return delivery.order_features(
        market.deliveries, market.lines, market.sellers, market.customers
    )


@pytest.fixture(scope="module")
def features(spark, folders):
    return build_order_features(Marketplace(spark, folders["sample"]))


def test_late_risk_ranks_new_orders_well_and_is_calibrated(features):
    risks = delivery.predict_late_risk(features).toPandas()
    assert risks.late_probability.between(0, 1).all() and risks.is_late.isna().any()
    labelled = risks.dropna()
    assert roc_auc(labelled.is_late, labelled.late_probability) > 0.75
    assert 0.5 < labelled.late_probability.mean() / labelled.is_late.mean() < 2


def test_lead_time_predictions_beat_median_baseline_and_p90_is_calibrated(features):
    baseline_median = (
        features.where("is_training").agg(F.median("lead_time_days")).first()[0]
    )
    predictions = delivery.predict_lead_times(features).toPandas()
    assert predictions.median_days.between(0, predictions.p90_days).all()
    days, median, p90 = (
        predictions.dropna()[name]
        for name in ("lead_time_days", "median_days", "p90_days")
    )
    assert (days - median).abs().mean() < 0.9 * (days - baseline_median).abs().mean()
    assert 0.85 < (days <= p90).mean() < 0.95


def test_p90_stays_calibrated_for_long_lead_times(features):
    predictions_df = delivery.predict_lead_times(
        features.withColumn("lead_time_days", F.col("lead_time_days") * 8)
    ).dropna()
    assert (
        0.84
        < predictions_df.agg(F.avg(F.expr("int(lead_time_days <= p90_days)"))).first()[
            0
        ]
        < 0.96
    )


def test_large_vocabulary_retains_rare_tokens(spark):
    filler = " ".join(f"w{i}" for i in range(270_000))
    training = [
        make_review("r1", "o", "1", f"{filler} rare"),
        make_review("r2", "o", "5", filler),
    ]
    unlabelled = [
        make_review(comment, "o", None, comment) for comment in ("rare", "unheard")
    ]
    predictions = index_by_key(
        complaints.predict_text_complaints(
            create_input_df(spark, "raw_order_reviews", training + unlabelled)
        ),
        "review_id",
    )
    assert [
        predictions[word].complaint_probability for word in ("rare", "unheard")
    ] == pytest.approx([2 / 3, 1 / 2], 1e-4)


def test_iterative_solver_raises_on_non_convergence(spark, folders, monkeypatch):
    monkeypatch.setattr(effects, "MAX_SWEEPS", 1)
    market = Marketplace(spark, folders["sample"])
    with pytest.raises(ArithmeticError, match="did not converge"):
        effects.estimate_adjusted_lead_times(
            market.deliveries, market.lines, market.customers, max_direct_states=0
        )


def test_features_do_not_leak_held_out_order_outcomes(spark, folders, features):
    masked_market = Marketplace(spark, folders["sample"])
    is_before_cutoff = F.col("purchase_ts").cast("date") < TRAINING_CUTOFF
    outcome_columns = [
        "order_status",
        "approved_ts",
        "delivered_carrier_ts",
        "delivered_customer_ts",
    ]
    masked_market.orders = masked_market.orders.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_columns}
    )
    columns = ["order_id", *delivery.FEATURES]
    assert_same_rows(
        build_order_features(masked_market).select(columns).collect(),
        features.select(columns).collect(),
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [order("old")],
        [order("old"), order("slow", delivered="2018-04-01 10:00:00")],
    ],
)
def test_cold_start_orders_get_predictions(spark, tmp_path, history):
    new_orders = [
        order(order_id, purchased="2018-05-01 00:00:00", promised=None, customer=None)
        for order_id in ("bare", "strange")
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_orders=history + new_orders,
        raw_order_items=[make_item("strange", seller="unseen")],
    )
    features_df = build_order_features(Marketplace(spark, data_dir))
    predictions = index_by_key(
        delivery.predict_late_risk(features_df).join(
            delivery.predict_lead_times(features_df), "order_id"
        ),
        "order_id",
    )
    assert predictions.keys() == {"bare", "strange"}
    assert all(
        0 < row.late_probability < 1 and 0 <= row.median_days <= row.p90_days
        for row in predictions.values()
    )


@pytest.mark.parametrize("max_direct_states", [10, 0])
def test_adjusted_lead_times_match_dense_ridge_solution(spark, max_direct_states):
    rng, states = random.Random(8), ["XA", "XB", None]
    pairs = [(rng.randrange(5), rng.randrange(3)) for _ in range(80)]
    days = np.array([seller + 4 * state + rng.randrange(3) for seller, state in pairs])
    design = np.array(
        [np.eye(8)[seller] + np.eye(8)[5 + state] for seller, state in pairs]
    )
    solution = np.linalg.solve(
        design.T @ design + 10 * np.eye(8), design.T @ (days - days.mean())
    )

    orders = [(i, state, int(days[i])) for i, (_, state) in enumerate(pairs)] + [
        (-1, 0, None)
    ]
    items = [(i, seller) for i, (seller, _) in enumerate(pairs)] * 2 + [
        (0, None),
        (-1, 0),
        (-2, 0),
    ]
    adjusted_df = effects.estimate_adjusted_lead_times(
        create_df(spark, "order_id int, customer_id int, lead_time_days int", orders),
        create_df(spark, "order_id int, seller_id int", items),
        create_df(spark, "customer_id int, state string", enumerate(states)),
        max_direct_states=max_direct_states,
    )
    estimates = [
        row.adjusted_lead_days for row in adjusted_df.orderBy("seller_id").collect()
    ]
    assert estimates == pytest.approx(days.mean() + solution[:5], abs=1e-8)


def test_odds_ratios_match_row_level_logistic_regression(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        days_late, delivered_date = rng.choice([None, -5, 0, 1, 6, 40]), rng.choice(
            [None, date(2018, 1, 1)]
        )
        rows.append(
            (
                int(rng.random() < 0.2 + (days_late or 0) / 60),
                days_late,
                delivered_date,
                rng.randrange(4),
            )
        )
    schema = "is_complaint int, days_late int, delivered_date date, item_count bigint"
    ratios = index_by_key(
        complaints.estimate_odds_ratios(
            create_df(spark, schema, [*rows, (None, 9, None, 1)])
        ),
        "term",
    )

    examples = [
        (
            label,
            [
                float((days_late or 0) > 0),
                min(max(days_late or 0, 0), 14),
                float(delivered_date is None),
                np.log1p(item_count),
            ],
        )
        for label, days_late, delivered_date, item_count in rows
    ]
    training_df = create_df(spark, "label int, x array<double>", examples).withColumn(
        "features", array_to_vector("x")
    )
    model = LogisticRegression(
        regParam=1 / len(rows), standardization=False, tol=1e-12
    ).fit(training_df.coalesce(1))
    expected = np.exp([model.intercept, *model.coefficients])
    assert [
        ratios[term].odds_ratio for term in complaints.REGRESSION_TERMS
    ] == pytest.approx(expected, rel=1e-5)
    assert {row.orders for row in ratios.values()} == {len(rows)}
    assert complaints.estimate_odds_ratios(
        create_df(spark, schema, [(1, 2, None, 1)])
    ).isEmpty()


def test_complaints_are_recognised_in_held_out_comments(spark, folders):
    predictions = queries.review_text_complaints(spark, folders["sample"]).toPandas()
    assert roc_auc(predictions.is_complaint, predictions.complaint_probability) > 0.9


def test_complaint_probability_uses_full_text_and_ignores_case_and_unseen_tokens(spark):
    # Synthetic review comments.
    training = [
        make_review("a", "a", "1", "broken größe"),
        make_review("b", "b", "5", "lovely lamp"),
    ] * 3
    messages = [
        "broken größe",
        "BROKEN GRÖSSE",
        "filler " * 20_000 + "broken größe",
        "lovely",
        " ",
        "unheard of",
    ]
    unlabelled = [
        make_review(str(i), None, "?", message) for i, message in enumerate(messages)
    ]
    predictions_df = complaints.predict_text_complaints(
        create_input_df(spark, "raw_order_reviews", training + unlabelled)
    )
    lowercase, uppercase, padded, praise, blank, unseen = (
        row.complaint_probability for row in sorted(predictions_df.collect())
    )
    assert lowercase == uppercase == padded > blank == unseen > praise


def test_forecast_follows_trend_without_leaking_future_data(spark):
    sales = [
        (product, DEMAND_HISTORY.start + timedelta(weeks=week, days=6))
        for week in range(86)
        for product, share in {"lamp": 3, None: 1}.items()
        for _ in range(share * (10 + week))
    ]
    products_df = create_df(
        spark,
        "product_id string, category string",
        [("lamp", "lamps"), ("novelty", "toys")],
    )
    sales += [("novelty", date(2018, 7, 2)), ("lamp", None)]
    items_df = create_df(spark, "product_id string, purchase_date date", sales)
    forecast_df = demand.forecast_demand(items_df, products_df)
    weeks = index_by_key(forecast_df, "category", "week_start")
    assert len(weeks) == 16 and weeks["unknown", date(2018, 7, 2)].actual_items == 88
    assert all(
        week.forecast_items == pytest.approx(week.actual_items, rel=0.05)
        for week in weeks.values()
    )
    history_only_forecast_df = demand.forecast_demand(
        items_df.where(DEMAND_HISTORY.contains("purchase_date")), products_df
    )
    assert_same_rows(
        *[
            df.drop("actual_items").collect()
            for df in (history_only_forecast_df, forecast_df)
        ]
    )


@pytest.mark.parametrize("weeks_before_the_end", [0, 3])
def test_forecast_is_robust_to_single_outlier_order(spark, weeks_before_the_end):
    baseline_sales = [
        ("lamp", DEMAND_HISTORY.start + timedelta(weeks=week)) for week in range(78)
    ] * 30
    outlier_sales = [
        ("rug", DEMAND_HISTORY.end - timedelta(weeks=weeks_before_the_end))
    ] * 2000
    products_df = create_df(
        spark,
        "product_id string, category string",
        [("lamp", "lamps"), ("rug", "rugs")],
    )
    forecast_df = demand.forecast_demand(
        create_df(
            spark,
            "product_id string, purchase_date date",
            baseline_sales + outlier_sales,
        ),
        products_df,
    )
    assert to_multiset(
        forecast_df.select("category", F.round("forecast_items", 6))
    ) == {("lamps", 30): 8, ("rugs", 0): 8}


def test_new_product_categories_are_predicted_without_label_leakage(spark, folders):
    market = Marketplace(spark, folders["sample"])
    predictions = categories.predict_categories(
        market.sales, market.products
    ).toPandas()
    labelled = predictions.dropna()
    assert predictions.predicted_category.notna().all()
    assert (labelled.known_category == labelled.predicted_category).mean() > 0.5
    masked_category = F.when(
        F.col("product_id").isin(list(labelled.product_id)), "unknown"
    ).otherwise(F.col("category"))
    masked_predictions_df = categories.predict_categories(
        market.sales, market.products.withColumn("category", masked_category)
    )
    assert dict(masked_predictions_df.drop("known_category").collect()) == dict(
        zip(predictions.product_id, predictions.predicted_category)
    )


def test_segments_are_compact_and_suppliers_map_to_nearest_centroid(spark, folders):
    suppliers = queries.supplier_segments(spark, folders["sample"]).toPandas()
    points = suppliers[list(segments.FEATURES)].assign(
        volume=np.log(suppliers.order_items)
    )
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(suppliers.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((points - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.volume.is_monotonic_decreasing
    )
    assert (distances.idxmin(axis=1) == suppliers.segment).mean() > 0.97
    assert distances.min(axis=1).sum() < 0.5 * (points**2).to_numpy().sum()


def test_identical_suppliers_share_a_segment_and_incomplete_ones_are_excluded(spark):
    schema = "seller_id string, handover_on_time int, seller_processing_days int, is_complaint int"
    rows = [("a", 1, 2, 0), ("b", 1, 2, 0), ("unreviewed", 1, 2, None), (None, 0, 9, 1)]
    segments_df = segments.segment_suppliers(create_df(spark, schema, rows))
    assert dict(segments_df.select("seller_id", "segment").collect()) == {
        "a": 0,
        "b": 0,
    }


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = random.Random(10)
    normal_items = [
        make_item(
            f"o{i}", price=f"{price * rng.uniform(0.9, 1.1):.2f}", product=product
        )
        for i, (product, price) in enumerate([("cheap", 20), ("dear", 200)] * 100)
    ]
    # Synthetic anomalies. The anomalous price would be normal for the other product.
    anomalous_items = [
        make_item("price", price="200.00", product="cheap"),
        make_item("freight", price="20.00", product="cheap", freight="800.00"),
        make_item(
            "shipping_limit",
            price="20.00",
            product="cheap",
            limit="2020-03-06 00:00:00",
        ),
        make_item("transit", price="20.00", product="cheap"),
    ]
    orders = [order(row[0]) for row in normal_items + anomalous_items[:-1]] + [
        order("transit", delivered="2018-09-09 16:00:00")
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_orders=orders,
        raw_order_items=[*normal_items, *anomalous_items, (None,) * 7],
    )
    scores = index_by_key(queries.item_anomaly_scores(spark, data_dir), "order_id")
    reasons = {
        order_id: row.main_reason for order_id, row in scores.items() if row.is_anomaly
    }
    assert reasons == {order_id: order_id for order_id, *_ in anomalous_items}
    assert (len(scores), scores[None].anomaly_score) == (205, 0)


def test_bulk_order_does_not_skew_price_baseline(spark, tmp_path):
    normal_items = [make_item(f"o{i}", price="20.00") for i in range(10)]
    bulk_items = [make_item("bulk", str(i), price="200.00") for i in range(100)]
    scores_df = queries.item_anomaly_scores(
        spark, write_inputs(tmp_path, raw_order_items=normal_items + bulk_items)
    )
    assert to_multiset(scores_df.where("is_anomaly").select("order_id")) == {
        ("bulk",): 100
    }
