"""Compare the sketch-based reports against exact values computed in pure Python."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.support import index_by_key, create_df
from waybill.model.fields import MILESTONES
from waybill.reports import estimates


def test_active_counts_stay_within_five_percent_at_every_grain(spark):
    rng = random.Random(6)
    rows = [
        (
            date(2018, 12, 20) + timedelta(rng.randrange(20)),
            rng.choice(["", "s1", "s2", None]),
            f"p{rng.randrange(40_000)}",
            None,
        )
        for _ in range(60_000)
    ]
    items_by_period = defaultdict(list)
    for day, *ids in rows:
        period_starts = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "year": date(day.year, 1, 1),
        }
        for period in period_starts.items():
            items_by_period[period].append(ids)
    schema = "purchase_date date, seller_id string, product_id string, buyer string"
    counts = estimates.estimate_active_counts(
        create_df(spark, schema, [*rows, (None, "s3", "p", "b")]).repartition(4)
    )
    counts = index_by_key(counts, "grain", "period_start")
    assert counts.keys() == items_by_period.keys()
    for period, items in items_by_period.items():
        expected_product_count = pytest.approx(
            len({product for _, product, _ in items}), rel=0.05
        )
        assert counts[period][2:] == (len(items), 3, expected_product_count, 0)


def test_stage_quantiles_are_observed_durations_within_rank_tolerance(spark):
    rng = random.Random(7)
    start = datetime(2018, 3, 31, 23)
    durations = sorted(rng.sample(range(10**6), 20_000))
    rows = [
        (start, start + timedelta(seconds=duration), None, None)
        for duration in rng.sample(durations, len(durations))
    ]
    rows += [
        (start, start - timedelta(seconds=1), None, start),
        (None, start, start, start),
    ]
    orders_df = create_df(
        spark, ", ".join(f"{name} timestamp_ntz" for name in MILESTONES), rows
    ).repartition(4)
    quantiles_by_stage = index_by_key(estimates.stage_quantiles(orders_df), "stage")
    assert quantiles_by_stage.keys() == {"approval", "total"}
    assert tuple(quantiles_by_stage["total"]) == (date(2018, 3, 1), "total", 1, 0, 0, 0)
    assert quantiles_by_stage["approval"].measured_orders == len(durations)
    for percentile in estimates.PERCENTILES:
        rank = (
            durations.index(quantiles_by_stage["approval"][f"p{percentile}_seconds"])
            + 1
        )
        assert rank / len(durations) == pytest.approx(percentile / 100, abs=0.005)
