"""Test the generic operators against brute-force reference implementations in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df
from waybill.operators.components import connected_components
from waybill.operators.dedupe import first_per_key, latest_per_key, find_duplicate_rows
from waybill.operators.joins import null_safe_join, lookup, lookup_in_place
from waybill.operators.layout import Layout
from waybill.operators.ordering import with_running_totals, top_per_group
from waybill.operators.quantiles import quantile, with_cumulative_counts
from waybill.operators.runs import collapse_runs
from waybill.operators.timeseries import (
    calendar_spine,
    compute_daily_running_totals,
    forward_fill,
)

few_examples = settings(max_examples=6, deadline=None, database=None)
KEYS = st.sampled_from(["a", "B", "é", "", None])


def day(offset):
    return date(2020, 2, 20) + timedelta(offset)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@few_examples
@given(
    st.lists(
        st.tuples(KEYS, KEYS, st.none() | st.integers(-2, 2)), min_size=10, max_size=30
    )
)
def test_first_per_key_sorts_nulls_last(spark, rows):
    expected = [
        (key, *min(versions, key=lambda row: [(value is None, value) for value in row]))
        for key, versions in group_by_key(rows).items()
    ]
    df = create_df(spark, "key string, text string, number int", rows).repartition(3)
    assert to_multiset(first_per_key(df, ["key"])) == to_multiset(expected)


def test_latest_per_key_keeps_full_row_and_ranks_null_version_lowest(spark):
    df = create_df(
        spark,
        "key int, text string, version int",
        [(1, "old", 1), (1, None, 2), (1, "seed", None)],
    )
    assert to_multiset(latest_per_key(df, ["key"], ["version"])) == to_multiset(
        [(1, None, 2)]
    )


def test_find_duplicate_rows_returns_all_but_one_row_per_key(spark):
    rows = [("copied", 1)] * 4 + [
        ("edited", 1),
        ("edited", 2),
        (None, 1),
        (None, None),
        ("single", 1),
    ]
    duplicates = to_multiset(
        find_duplicate_rows(
            create_df(spark, "key string, number int", rows).repartition(3), ["key"]
        )
    )
    assert duplicates <= to_multiset(rows)
    assert Counter(
        key for key, _ in (to_multiset(rows) - duplicates).elements()
    ) == Counter(group_by_key(rows).keys())


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert to_multiset(lookup(df, lookup_df, "key")) == to_multiset(
        [(1, "one"), (2, None), (None, None)]
    )
    assert to_multiset(lookup(df, lookup_df, "key", "left_anti")) == to_multiset(
        [(2,), (None,)]
    )
    assert to_multiset(null_safe_join(df, lookup_df, ["key"])) == to_multiset(
        [(1, "one"), (None, "none")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_lookup_strategies_return_same_rows(spark, how):
    df = create_df(spark, "line int, key int", enumerate([1, 2, 4, None] * 10))
    lookup_df = create_df(
        spark,
        "key int, name string",
        [(1, "one"), (3, "unused"), (4, "four"), (None, "none")],
    )
    expected = to_multiset(lookup(df, lookup_df, "key", how))
    assert to_multiset(lookup_in_place(df, lookup_df, "key", how)) == expected
    for hot_keys in ({1, 2, None}, {None}, {1}):
        assert (
            to_multiset(
                Layout("key", 8, frozenset(hot_keys)).lookup(df, lookup_df, how)
            )
            == expected
        )


@few_examples
@given(
    st.dictionaries(
        st.tuples(KEYS, st.integers(0, 15)),
        st.sampled_from([None, math.nan, 0.0, 1.5]),
        min_size=8,
    )
)
def test_forward_fill_covers_date_range_of_each_series(spark, observations):
    rows = [(key, offset, value) for (key, offset), value in observations.items()]
    expected = []
    for key, series in group_by_key(rows).items():
        values, last_value = dict(series), None
        for offset in range(min(values), max(values) + 1):
            is_filled = values.get(offset) is None or math.isnan(values[offset])
            last_value = last_value if is_filled else values[offset]
            expected.append((day(offset), key, last_value, is_filled))
    df = create_df(
        spark,
        "key string, day date, value double",
        [(key, day(n), value) for key, n, value in rows] * 2,
    )
    assert to_multiset(forward_fill(df, ["key"], "day", "value")) == to_multiset(
        expected
    )
    assert to_multiset(calendar_spine(df, ["key"], "day")) == to_multiset(
        (key, row_date) for row_date, key, *_ in expected
    )


def test_daily_running_totals_carry_forward_between_deltas(spark):
    deltas = [("a", day(0), 2), ("a", day(0), 1), ("a", day(3), -3), ("b", day(1), 7)]
    totals_df = compute_daily_running_totals(
        create_df(spark, "key string, day date, stock int", deltas), ["key"], "day"
    )
    expected = [("a", day(offset), stock) for offset, stock in enumerate([3, 3, 3, 0])]
    assert to_multiset(totals_df) == to_multiset([*expected, ("b", day(1), 7)])


def test_running_totals_continue_across_partitions_with_ties(spark):
    rows = [(f"id{i:03}", 1 if i % 3 else i) for i in range(300)]
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    prefix_sums = list(accumulate((amount for _, amount in ranked), initial=0))
    totals_df = with_running_totals(
        create_df(spark, "id string, amount int", rows),
        [F.desc("amount"), F.asc("id")],
        "amount",
        7,
    )
    assert to_multiset(
        totals_df.select("id", "position", "total_before", "grand_total")
    ) == to_multiset(
        (row[0], position + 1, prefix_sums[position], prefix_sums[-1])
        for position, row in enumerate(ranked)
    )


def test_top_per_group_handles_groups_smaller_than_limit(spark):
    df = create_df(
        spark, "key string, size int", [("a", 1), ("a", 3), ("a", 2), (None, 9)]
    )
    assert to_multiset(top_per_group(df, ["key"], [F.desc("size")], 2)) == to_multiset(
        [("a", 3, 1), ("a", 2, 2), (None, 9, 1)]
    )


def test_quantiles_use_nearest_rank_method(spark):
    rows = [("a", None, 50), ("a", 1, 5), ("a", 2, 4), ("a", 30, 1), ("b", None, 2)]
    histogram_df = with_cumulative_counts(
        create_df(spark, "key string, days int, n int", rows), ["key"], "days", "n"
    )
    quantiles_df = histogram_df.groupBy("key").agg(
        *[quantile("days", percent) for percent in (50, 51, 90, 91)]
    )
    assert to_multiset(quantiles_df) == to_multiset(
        [("a", 1, 2, 2, 30), ("b", None, None, None, None)]
    )


@pytest.mark.parametrize("max_window_rows", [1000, 20])
def test_collapse_runs_is_unaffected_by_hot_key_splitting(spark, max_window_rows):
    choose = random.Random(1).choice
    histories = {
        "busy": [choose(["x", "x", "y", None]) for _ in range(150)]
        + ["z"] * 120
        + [None] * 40,
        None: [None] * 60,
        "short": [None, None, "x", None],
    }
    rows = [
        (key, step // 50, step, value)
        for key, values in histories.items()
        for step, value in enumerate(values)
    ]
    expected = []
    for key, values in histories.items():
        runs = [(value, len(list(run))) for value, run in groupby(values)]
        starts = [
            step // 50
            for step in accumulate((size for _, size in runs[:-1]), initial=0)
        ] + [None]
        expected += [
            (key, i + 1, *run, starts[i], starts[i + 1]) for i, run in enumerate(runs)
        ]
    df = create_df(
        spark, "key string, time int, step int, value string", rows + rows[::3]
    )
    assert to_multiset(
        collapse_runs(df, "key", ["time", "step"], "value", max_window_rows, slices=9)
    ) == to_multiset(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(1999, leaf) for leaf in range(1000, 1300)]
    edges += [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_df(
        spark, "one int, other int", [*edges, *edges[:5], (7000, 7000), (7001, None)]
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
