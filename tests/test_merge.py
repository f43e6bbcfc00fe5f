"""Tests for the keyed merge and its joins against a Python reference, for every join strategy."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators.hot_keys import HotKeys
from blotter.operators.joins import (
    ShuffleJoin,
    lookup_join,
    prefilter_by_keys,
    anti_join,
)
from blotter.operators.merge import (
    MergeConflict,
    MergeRules,
    build_source_assignments,
    merge,
    upsert,
)
from blotter.settings import HOT_KEY_ROWS, overridden
from tests.helpers import to_multiset, create_df

KEY_VALUE_SCHEMA = "key int, value string"
ALL_VALUES = build_source_assignments(["key", "value"])
OVERWRITE = MergeRules(["key"], ALL_VALUES, ALL_VALUES)

key_value_rows = st.lists(
    st.tuples(st.none() | st.integers(0, 7), st.sampled_from(["a", "b", None])),
    max_size=8,
)


def reference_merge(target, source):
    """Return the merged rows and each conflicting key with its target and source row counts."""
    target_counts = Counter(key for key, _ in target if key is not None)
    source_counts = Counter(key for key, _ in source if key in target_counts)
    updates = {key: value for key, value in source if key in target_counts}
    rows = [(key, updates.get(key, value)) for key, value in target]
    rows += [row for row in source if row[0] not in target_counts]
    return rows, [
        (key, target_counts[key], count)
        for key, count in source_counts.items()
        if count > 1
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(target=key_value_rows, source=key_value_rows)
def test_upsert_matches_reference(spark, join_route, target, source):
    expected, conflicts = reference_merge(target, source)
    input_dfs = create_df(spark, KEY_VALUE_SCHEMA, target), create_df(
        spark, KEY_VALUE_SCHEMA, source
    )
    if conflicts:
        with pytest.raises(MergeConflict) as exc_info:
            upsert(*input_dfs, OVERWRITE)
        assert to_multiset(exc_info.value.conflicts) == to_multiset(conflicts)
    else:
        assert to_multiset(upsert(*input_dfs, OVERWRITE)) == to_multiset(expected)


def test_merge_reports_action_for_each_row(spark, join_route):
    target = [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")]
    source = [(2, "x"), (3, None), (4, "y"), (4, "y"), (None, "z")]
    result = merge(
        create_df(spark, KEY_VALUE_SCHEMA, target),
        create_df(spark, KEY_VALUE_SCHEMA, source),
        OVERWRITE,
    )
    assert to_multiset(result.rows) == {
        (1, "a", "kept", None): 1,
        (2, "x", "updated", (2, "b")): 1,
        (2, "x", "updated", (2, "c")): 1,
        (3, None, "updated", (3, "d")): 1,
        (4, "y", "inserted", None): 2,
        (None, "e", "kept", None): 2,
        (None, "z", "inserted", None): 1,
    }


def test_upsert_handles_small_source_with_hot_keys(spark):
    target = [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (5, "e"), (5, "e"), (None, "f")]
    source = [(2, "x"), (3, None), (4, "y"), (4, "y"), (None, "z")]
    with overridden(spark, {HOT_KEY_ROWS: "2"}):
        merged_df = upsert(
            create_df(spark, KEY_VALUE_SCHEMA, target),
            create_df(spark, KEY_VALUE_SCHEMA, source),
            OVERWRITE,
        )
    assert to_multiset(merged_df) == to_multiset(reference_merge(target, source)[0])


def test_identical_source_rows_for_existing_key_raise_conflict(spark, join_route):
    target = [(1, "a"), (1, "b"), (2, "c")]
    source = [(1, "x")] * 3 + [(2, "y")]
    with pytest.raises(MergeConflict) as exc_info:
        upsert(
            create_df(spark, KEY_VALUE_SCHEMA, target),
            create_df(spark, KEY_VALUE_SCHEMA, source),
            OVERWRITE,
        )
    assert to_multiset(exc_info.value.conflicts) == to_multiset([(1, 2, 3)])


def test_hash_collisions_do_not_cause_matches_or_conflicts(spark, join_route):
    # Spark's hash skips the nulls in an array, so these different keys all collide.
    schema = "key array<int>, value string"
    target = create_df(spark, schema, [([1], "a"), ([1, None, None], "b")])
    source = create_df(spark, schema, [([1], "x"), ([1, None], "y"), ([None, 1], "z")])
    assert source.union(target).select(F.xxhash64("key")).distinct().count() == 1
    assert to_multiset(
        upsert(target, source, OVERWRITE).select("value")
    ) == to_multiset("xbyz")


def test_composite_key_match_requires_all_columns_equal_and_non_null(spark, join_route):
    target = create_df(
        spark, "a long, b string, n int", [(1, "x", 1), (1, "y", 2), (1, None, 3)]
    )
    source = create_df(
        spark, "b string, a int, n int", [("x", 1, 10), (None, 1, 20), ("x", 2, 30)]
    )
    rules = MergeRules(
        ["a", F.col("b")], {"n": "tgt.n + src.n"}, build_source_assignments(["a", "n"])
    )
    expected = [(1, "x", 11), (1, "y", 2), (1, None, 3), (1, None, 20), (2, None, 30)]
    assert to_multiset(upsert(target, source, rules)) == to_multiset(expected)


def test_rules_can_skip_matches_and_ignore_new_rows(spark, join_route):
    target = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, "b"), (2, "b"), (3, "b"), (4, "b")]
    )
    source = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "d"), (5, "d")],
    )
    skip_conditions = {
        "older": "src.value < tgt.value",
        "no_newer": "src.value <= tgt.value",
    }
    merged_df = merge(
        target, source, MergeRules(["key"], ALL_VALUES, skip=skip_conditions)
    ).rows
    expected = [
        (1, "b", "older"),
        (2, "b", "no_newer"),
        (3, "c", "updated"),
        (4, None, "updated"),
    ]
    assert to_multiset(merged_df.drop("_before")) == to_multiset(expected)


def test_merge_prunes_target_partitions_without_matches(spark, join_route):
    target = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "a"), (3, "b"), (4, None), (None, "c")]
    )
    source = create_df(spark, KEY_VALUE_SCHEMA, [(1, "b"), (4, "a"), (None, "c")])
    result = merge(target, source, OVERWRITE, partition_by="value")
    assert set(result.partitions) == {"a", None}
    expected = [(1, "b"), (2, "a"), (4, "a"), (None, "c")]
    assert to_multiset(result.rows.select("key", "value")) == to_multiset(expected)


def test_upsert_rejects_assignment_to_unknown_column(spark):
    empty_df = create_df(spark, KEY_VALUE_SCHEMA, [])
    with pytest.raises(ValueError, match="valeu"):
        upsert(empty_df, empty_df, MergeRules(["key"], {"valeu": "src.value"}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, join_route, how):
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "a")] * 5 + [(2, "b"), (3, "c")] + [(None, "d"), (4, "e")] * 3,
    )
    lookup_df = create_df(
        spark, "key int, name string", [(1, "one"), (2, None), (9, "nine"), (None, "?")]
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_full_join_with_hot_keys_on_both_sides_matches_builtin_join(spark):
    left = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "a"), (2, "b"), (None, "c")] * 3 + [(3, "d"), (4, "e")],
    )
    right_rows = [
        (1, "one"),
        (3, "three"),
        (8, "eight"),
        *[(9, "nine"), (None, "?")] * 3,
    ]
    right = create_df(spark, "key int, name string", right_rows)
    with overridden(spark, {HOT_KEY_ROWS: "3"}):
        hot_keys = HotKeys.find(left.select("key").union(right.select("key")), ["key"])
    assert len(hot_keys.hashes) == 4
    joined_df = ShuffleJoin(hot_keys).join(left, right, ["key"], "full")
    assert to_multiset(joined_df) == to_multiset(left.join(right, "key", "full"))


def test_anti_join_preserves_duplicates_and_null_keys(spark, join_route):
    target = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    new_rows = [(3, "x"), (3, "x"), (4, "y"), (None, "z"), (None, "z")]
    source = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, "v"), (1, "w"), (2, "w"), *new_rows]
    )
    assert to_multiset(anti_join(source, target, ["key"])) == to_multiset(new_rows)


def test_prefilter_preserves_all_matching_rows(spark, join_route):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), *[(2, "c")] * 18])
    actual = to_multiset(
        prefilter_by_keys(df, 20, create_df(spark, "key int", [(1,), (1,)]), 2)
    )
    assert actual == to_multiset(
        [(1, "a"), (1, "b")] if join_route == "broadcast" else df
    )
