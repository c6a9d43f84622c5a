"""Test the operators that split large groups against pure Python reference implementations."""

import random
import statistics
from datetime import timedelta
from functools import partial
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, nullif, when

from tabletrend.operators.columns import with_constant
from tabletrend.operators.components import connected_components
from tabletrend.operators.ranking import exact_median, with_ranks
from tabletrend.operators.similarity import find_similar_sets
from tabletrend.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    find_skewed_sites,
    apply_by_skew,
)
from tabletrend.operators.timeline import SlicedTimeline, Timeline
from tabletrend.session import setting
from tests.support import utc_timestamp, to_tuples


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return time-ordered readings for one null-keyed unit, with bursts, isolated readings and tied timestamps."""
    rng = random.Random(3)
    timestamp = utc_timestamp("00:00")
    value = 0
    rows = []
    for order in range(900):
        timestamp += timedelta(
            seconds=rng.choice([0, 0, 1, 30, 60, 60, 120, 600, 3600])
        )
        value = (
            rng.randrange(3) if rng.random() < (0.7 if order < 450 else 0.03) else value
        )
        rows.append((None, timestamp, order, value))
    return rows


@pytest.fixture(scope="module")
def frame(spark, readings):
    return spark.createDataFrame(
        readings[::-1], "key string, captured_at timestamp, row_order int, value int"
    )


@pytest.fixture(params=[Timeline, SlicedTimeline])
def timeline(request):
    return request.param(("key",), ("captured_at", "row_order"))


def test_neighbours_returns_lag_and_lead_values(timeline, frame, readings):
    values = [None, None, *(row[-1] for row in readings), None]
    result_df = timeline.neighbours(frame, before=("value", -2), after=("value", 1))
    assert to_tuples(result_df, "before", "after", order="row_order") == list(
        zip(values, values[3:])
    )


@pytest.mark.parametrize("seconds", [60, 7200])
def test_value_ago_returns_as_of_value(timeline, frame, readings, seconds):
    lookback = timedelta(seconds=seconds)
    expected = [
        (
            next(
                (
                    prior[-1]
                    for prior in readings[::-1]
                    if prior[1] <= row[1] - lookback
                ),
                None,
            ),
        )
        for row in readings
    ]
    assert (
        to_tuples(
            timeline.value_ago(frame, "ago", "value", seconds * 10**6),
            "ago",
            order="row_order",
        )
        == expected
    )


def test_runs_groups_consecutive_equal_values(timeline, frame, readings):
    runs = [list(rows) for _, rows in groupby(readings, lambda row: row[-1])]
    next_starts = [run[0][1] for run in runs[1:]] + [None]
    expected = [
        (n + 1, run[0][-1], len(run), run[0][1], run[-1][1], next_starts[n])
        for n, run in enumerate(runs)
    ]
    columns = "run_no", "value", "length", "first_at", "last_at", "next_at"
    assert (
        to_tuples(timeline.runs(frame, "value"), *columns, order="run_no") == expected
    )


def test_skewed_site_ranks_match_window_ranks(spark):
    df = spark.range(3000).select(
        "id",
        when(col("id") < 2900, "hot").otherwise("calm").alias("site"),
        (col("id") % 7).alias("x"),
    )
    with setting(spark, SKEW_THRESHOLD_SETTING, 1000):
        skewed_sites_df = find_skewed_sites(df)
    assert to_tuples(skewed_sites_df) == [("hot",)]
    orderings = {
        "tied": [desc("x")],
        "unique": [nullif("x", lit(3)).asc_nulls_last(), "id"],
    }
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ranked_df = with_ranks(df, ["site"], skewed_sites_df, **orderings)
    assert to_tuples(ranked_df, order="id") == to_tuples(
        with_ranks(df, ["site"], None, **orderings), order="id"
    )


def test_all_skewed_sites_are_split_regardless_of_count(spark):
    df = spark.range(5000).select((col("id") % 3000).cast("string").alias("site"))
    with setting(spark, SKEW_THRESHOLD_SETTING, 1):
        transforms = (
            partial(with_constant, name="plan", value=plan)
            for plan in ("whole", "sliced")
        )
        result_df = apply_by_skew(df, find_skewed_sites(df), *transforms)
    assert dict(to_tuples(result_df.groupBy("plan").count())) == {
        "whole": 1000,
        "sliced": 4000,
    }


def test_exact_median(spark):
    rng = random.Random(5)
    groups = {
        size: [
            rng.choice([-2.0, 0.0, 1.0, 1.0001, rng.random(), 1e9]) for _ in range(size)
        ]
        for size in range(1, 40)
    }
    df = spark.createDataFrame(
        [(size, value) for size, values in groups.items() for value in values],
        "size int, x double",
    )
    assert dict(to_tuples(exact_median(df, ["size"], "x"))) == {
        size: statistics.median(values) for size, values in groups.items()
    }


@pytest.mark.parametrize("max_edges", [40, 10**6])
def test_connected_components_of_long_chains_and_stars(spark, max_edges):
    edges = [(f"chain-{n:04}", f"chain-{n + 1:04}") for n in range(500)]
    edges += [(f"star-{n}", "star-hub") for n in range(500)]
    edges += [("loop-a", "loop-a"), ("pair-a", "pair-b"), ("pair-b", "pair-a")]
    labels = to_tuples(
        connected_components(
            spark.createDataFrame(edges, "left string, right string"), max_edges
        )
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in labels}) == 4
    assert all(
        node.split("-")[0] == component.split("-")[0] for node, component in labels
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        spark.createDataFrame([], "left string, right string")
    ).isEmpty()


@pytest.mark.parametrize("miss_rate, allowed_misses", [(1e-6, 0), (0.001, 0.01)])
def test_find_similar_sets(spark, miss_rate, allowed_misses):
    rng = random.Random(7)
    base_sets = [rng.sample(range(120), rng.choice([5, 15, 30])) for _ in range(12)]
    sets = {
        f"{n:03}": {str(item) for item in rng.choice(base_sets) if rng.random() < 0.85}
        | {"all"}
        for n in range(150)
    }
    sets_df = spark.createDataFrame(
        [(owner, list(items)) for owner, items in sets.items()],
        "owner string, items array<string>",
    )
    expected = {
        (x, y, len(a & b), len(a & b) / len(a | b))
        for (x, a), (y, b) in combinations(sets.items(), 2)
    }
    expected = {pair for pair in expected if pair[-1] >= 0.6}
    actual = to_tuples(find_similar_sets(sets_df, 0.6, miss_rate, tile_side=4))
    false_negatives = expected - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(false_negatives) <= allowed_misses * len(expected) and all(
        pair[-1] < 1 for pair in false_negatives
    )
