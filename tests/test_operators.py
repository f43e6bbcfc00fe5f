"""Tests for the schema-agnostic operators against brute-force references."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.operators.counts import (
    apply_count_deltas,
    count_with_subtotals,
    sort_descending,
)
from blotter.operators.hot_keys import HotKeys
from blotter.operators.latest import earliest_per_key, latest_per_key
from blotter.operators.sequences import collapse_runs
from blotter.operators.sketches import frequent_values
from blotter.reports.maps import label_regions
from blotter.settings import HOT_KEY_ROWS, overridden
from tests.helpers import NO_COALESCING, to_multiset, create_df


def collect_groups(labelled_members):
    members_by_label = {}
    for member, label in labelled_members:
        members_by_label.setdefault(label, set()).add(member)
    return {frozenset(group) for group in members_by_label.values()}


def reference_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_deduplicates_by_key_and_preserves_null_key_rows(spark):
    rows = [("a", 2, 1, "x"), ("a", 2, 2, None), ("a", 1, 3, "y")]
    null_key_rows = [(None, 1, 4, "z"), (None, 1, 5, "z")]
    df = create_df(
        spark, "key string, day int, serial int, value string", rows + null_key_rows
    )
    assert to_multiset(latest_per_key(df, "key", ["day", "serial"])) == to_multiset(
        [rows[1], *null_key_rows]
    )
    assert to_multiset(earliest_per_key(df, "key", ["day", "serial"])) == to_multiset(
        [rows[2], *null_key_rows]
    )


@pytest.mark.parametrize("hot_key_rows", ["100", "100000"])
def test_collapse_runs_matches_reference_with_and_without_hot_keys(spark, hot_key_rows):
    rng = random.Random(1)
    keys = ["hot"] * 30 + ["steady"] * 20 + [f"k{index}" for index in range(30)]
    rows = [
        (key, step, "a" if key == "steady" else rng.choice(["a", "a", "b", None]))
        for step, key in enumerate(rng.choices(keys, k=1500))
    ]
    expected = []
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        run_starts = [
            next(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])
        ]
        next_runs = [*((value, step) for _, step, value in run_starts[1:]), None]
        expected += [(*row, n + 1, next_runs[n]) for n, row in enumerate(run_starts)]
    with overridden(spark, NO_COALESCING | {HOT_KEY_ROWS: hot_key_rows}):
        df = create_df(spark, "key string, step int, value string", rows)
        assert to_multiset(collapse_runs(df, "key", ["step"], "value")) == to_multiset(
            expected
        )


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1040)]
    edges += [tuple(rng.sample(range(2000, 2120), 2)) for _ in range(70)]
    labels_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (7000, 7000)])
    )
    assert collect_groups(labels_df.collect()) == reference_connected_components(
        set(itertools.chain(*edges)), edges
    )


def test_label_regions_uses_eight_connectivity(spark):
    rng = random.Random(3)
    cells = [
        cell
        for cell in itertools.product(range(-9, 9), repeat=2)
        if rng.random() < 0.35
    ]
    adjacent_pairs = [
        (a, b)
        for a in cells
        for b in cells
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
    ]
    labelled_cells = label_regions(
        create_df(spark, "cell_x int, cell_y int", cells)
    ).collect()
    actual = collect_groups(((x, y), region) for x, y, region in labelled_cells)
    assert actual == reference_connected_components(cells, adjacent_pairs)


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    rng = random.Random(4)
    values = [int(rng.paretovariate(0.3)) % 10**12 for _ in range(30_000)]
    exact_counts = Counter(values)
    df = create_df(spark, "n long", [(value,) for value in values])
    estimates = frequent_values(df, F.col("n"), share=0.02, error=0.01).collect()
    assert len(exact_counts) > 2_000
    assert {value for value, count in exact_counts.items() if count >= 900} <= {
        row[0] for row in estimates
    }
    for value, estimate, total in estimates:
        assert (
            exact_counts[value] >= 300
            and abs(estimate - exact_counts[value]) <= 300
            and total == 30_000
        )


def test_skewed_null_key_is_detected_as_hot(spark):
    df = spark.range(90_000).selectExpr("CASE WHEN id >= 30000 THEN id END AS key")
    hot_df, remaining_df = HotKeys.find(df, ["key"]).split(df)
    assert to_multiset(hot_df.groupBy("key").count()) == to_multiset([(None, 30_000)])
    assert not HotKeys.find(remaining_df, ["key"])


def test_subtotals_distinguish_null_groups_from_totals(spark):
    df = create_df(spark, "a string, b string", [("x", None), ("x", "y"), (None, None)])
    assert to_multiset(count_with_subtotals(df, ["a", "b"])) == to_multiset(
        [
            *[(2, "x", None, 1), (2, "x", "y", 1), (2, None, None, 1)],
            *[(1, "x", None, 2), (1, None, None, 1), (0, None, None, 3)],
        ]
    )


def test_apply_count_deltas_handles_updates_inserts_and_deletes(spark):
    counts_df = create_df(spark, "kind string, count long", [("a", 1), (None, 2)])
    changes = [
        ({"kind": "a"}, {"kind": None}),
        (None, {"kind": "b"}),
        ({"kind": None}, None),
    ]
    changes_df = create_df(
        spark, "before struct<kind: string>, after struct<kind: string>", changes
    )
    expected = [("a", 1, 1, 0, 0), (None, 2, 1, 1, 2), ("b", 0, 0, 1, 1)]
    assert to_multiset(apply_count_deltas(counts_df, changes_df)) == to_multiset(
        expected
    )


def test_sort_descending_breaks_ties_by_key(spark):
    counts_df = create_df(
        spark, "kind string, count long", [("c", 1), ("b", 5), ("d", 9), ("a", 5)]
    )
    assert [row.kind for row in sort_descending(counts_df).collect()] == [
        "d",
        "a",
        "b",
        "c",
    ]
