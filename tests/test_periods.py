"""Test the period operators against brute-force evaluation at every instant."""

from collections import defaultdict
from itertools import groupby
from random import Random

from grantscope.operators.periods import (
    EARLIEST,
    LATEST,
    period_as_timestamps,
    temporal_join,
    compute_temporal_reachability,
    merge_periods,
)
from tests.support.results import create_df, rows

INSTANTS = range(12)


def generate_period(rng):
    return sorted(rng.choices(range(len(INSTANTS) + 1), k=2))


def find_value_runs(values_by_instant):
    """Yield (start, exclusive end, value) for each run of consecutive equal values, skipping None."""
    for value, instants in groupby(INSTANTS, values_by_instant.get):
        instants = list(instants)
        if value is not None:
            yield instants[0], instants[-1] + 1, value


def test_merge_periods_merges_overlaps_and_splits_on_flag_change(spark):
    rng = Random(1)
    periods = [
        (rng.choice([None, *range(40)]), *generate_period(rng), rng.random() < 0.3)
        for _ in range(150)
    ] * 2
    flags = defaultdict(dict)
    for key, since, until, flag in periods:
        flags[key] |= {
            instant: flag or flags[key].get(instant, False)
            for instant in range(since, until)
        }
    df = create_df(spark, periods, "key int, since long, until long, flag boolean")
    assert rows(merge_periods(df, "flag")) == {
        (key, *run) for key in flags for run in find_value_runs(flags[key])
    }
    expected_without_flag = {
        (key, *run[:2])
        for key in flags
        for run in find_value_runs(dict.fromkeys(flags[key], True))
    }
    assert rows(merge_periods(df.drop("flag"))) == expected_without_flag


def test_temporal_join_intersects_periods_and_open_bounds_become_null(spark):
    left_df = create_df(
        spark,
        [(1, EARLIEST, 5_000_000), (1, 7_000_000, LATEST)],
        "key int, since long, until long",
    )
    right_df = create_df(
        spark,
        [(1, EARLIEST, LATEST), (1, 5_000_000, 7_000_000)],
        "key int, since long, until long",
    )
    assert rows(
        temporal_join(left_df, right_df, ["key"]).select(*period_as_timestamps())
    ) == {(None, 5.0), (7.0, None)}


def test_temporal_reachability_requires_all_path_edges_to_be_active(spark):
    rng = Random(2)
    edges = [
        (graph, *rng.choices(range(7), k=2), *generate_period(rng))
        for graph in range(15)
        for _ in range(25)
    ]
    edges += [(99, node, node + 1, node % 3, 12 - node % 2) for node in range(20)]
    expected = defaultdict(dict)
    for instant in INSTANTS:
        paths = active_edges = {
            edge[:3] for edge in edges if edge[3] <= instant < edge[4]
        }
        while (
            new_paths := {
                (g, a, d)
                for g, a, b in paths
                for h, c, d in active_edges
                if (g, b) == (h, c)
            }
            - paths
        ):
            paths = paths | new_paths
        for path in paths:
            expected[path][instant] = True
    paths_df = compute_temporal_reachability(
        create_df(
            spark, edges, "graph int, source int, target int, since long, until long"
        )
    )
    assert rows(merge_periods(paths_df)) == {
        (*path, *run[:2])
        for path in expected
        if path[1] != path[2]
        for run in find_value_runs(expected[path])
    }
