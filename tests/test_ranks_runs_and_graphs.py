"""Check distributed ranking, run-collapsing and graph operators against pure Python references."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pyarrow as pa
import pytest

from isopleth.operators.graphs import connected_components, sum_descendants
from isopleth.operators.ranking import (
    ascending,
    descending,
    ordinal_rank,
    skip_rows,
    sort_missing_last,
    top_k_per_group,
)
from isopleth.operators.runs import collapse_runs
from isopleth.operators.stars import local_stars
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def scores():
    rng = Random(0)
    groups = ["A", "A", "B", None]
    values = [None, *range(9)]
    return [(rng.choice(groups), rng.choice(values)) for _ in range(400)]


def rank_scores(scores, grouped):
    row_counts = Counter()
    sorted_scores = sorted(
        scores, key=lambda row: (row[1] is None, -(row[1] or 0), row[0] or "Z")
    )
    for group, score in sorted_scores:
        row_counts[group if grouped else 0] += 1
        yield group, score, row_counts[group if grouped else 0]


@pytest.mark.parametrize("by", [(), "g"])
def test_ordinal_ranks_are_unique_and_consecutive_with_ties_and_nulls(
    table, scores, by
):
    df = table("g string, score int", scores).repartition(5)
    assert_rows_equal(
        ordinal_rank(df, [descending("score"), ascending("g")], by),
        rank_scores(scores, by),
    )


def test_ordinal_rank_handles_empty_input(table):
    assert_rows_equal(ordinal_rank(table("score int", []), [descending("score")]), [])


@pytest.mark.parametrize("threshold", [1000, 5])
def test_top_k_per_group_with_and_without_window_group_limit(
    spark, table, scores, threshold
):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_k_df = top_k_per_group(
            table("g string, score int", scores), 30, "g", [descending("score")]
        )
        assert_rows_equal(
            top_k_df, [row for row in rank_scores(scores, True) if row[2] <= 30]
        )


def test_nulls_sort_last_in_both_directions(table):
    df = table("a int, b int", [(None, 1), (1, None), (1, 2), (0, 0), (1, 3)])
    sorted_df = sort_missing_last(df, ["a", "b"], descend="b")
    assert collect_rows(sorted_df) == [(0, 0), (1, 3), (1, 2), (1, None), (None, 1)]


@pytest.mark.parametrize("n", [0, 2, 9])
def test_skip_rows_drops_first_n_rows(table, n):
    rows = [(-5,), (10,), (11,), (40,)]
    assert_rows_equal(skip_rows(table("seq int", rows[::-1]), n), rows[n:])


@pytest.mark.parametrize("max_key_rows", [500_000, 50])
def test_collapse_runs_matches_reference_for_normal_and_skewed_keys(
    table, max_key_rows
):
    rng = Random(0)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    rows = [
        (rng.choice(keys), rng.randrange(60), seq, rng.choice([None, 1, 1, 2]))
        for seq in range(300)
    ]
    expected = []
    for key in set(keys):
        timeline = sorted(row[1:] for row in rows if row[0] == key)
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        for version, (run, next_run) in enumerate(pairwise([*runs, [(None,)]]), 1):
            expected.append(
                (key, version, run[0][2], run[0][0], next_run[0][0], len(run))
            )
    df = table("k string, t int, seq int, value int", rows)
    assert_rows_equal(
        collapse_runs(df, "k", "t", "seq", max_key_rows=max_key_rows), expected
    )


def test_local_stars_links_each_node_to_lowest_hash_node_in_component():
    edges = pa.record_batch(
        {"a": [*"abx"], "b": [*"bcy"], "ha": [5, 9, 2], "hb": [9, 1, 3]}
    )
    star_edges = pa.Table.from_batches(local_stars(iter([edges]), 10))
    assert_rows_equal(
        star_edges, [("a", "c"), ("b", "c"), ("c", "c"), ("x", "x"), ("y", "x")]
    )


@pytest.mark.parametrize("edges_per_task", [3, 1000])
def test_connected_components_on_path_star_and_cycle_graphs(table, edges_per_task):
    path = range(500)
    star = range(1000, 1200)
    cycle = range(2000, 2005)
    edges = [
        *pairwise(path),
        *((star[0], n) for n in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(1, 0), (3000, 3000), (4000, None)]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(table("a int, b int", edges), edges_per_task)
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(path),
        list(star),
        list(cycle),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("circles", [False, True])
def test_sum_descendants_counts_each_node_once_per_ancestor(table, circles):
    rng = Random(0)
    parents = {n: n + 1 for n in range(20)} | {
        n: rng.randrange(n) for n in range(21, 60)
    }
    parents |= {70: 70, 71: 70, 72: None}
    if circles:
        parents |= {20: 14, 80: 81, 81: 80, 82: 81}
    amounts = {n: float(n) for n in [*rng.sample(range(60), 30), 0, 70, 71, 72, 80, 82]}
    totals = defaultdict(lambda: (0, 0.0, 0))
    for descendant, amount in amounts.items():
        path = [descendant]
        while (parent := parents.get(path[-1])) not in (None, *path):
            count, total, depth = totals[parent]
            totals[parent] = count + 1, total + amount, max(depth, len(path))
            path.append(parent)
    edges_df = table("node int, parent int", parents.items())
    result_df = sum_descendants(
        edges_df, table("node int, amount double", amounts.items())
    )
    assert_rows_equal(
        result_df, [(node, *aggregates) for node, aggregates in totals.items()]
    )
