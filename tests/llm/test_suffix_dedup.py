"""Tests that passage deduplication is exact regardless of how suffixes are bucketed."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.suffix_dedup import dedup_passages
from blotter.llm.suffix_sort import Strings, multikey_quicksort
from blotter.settings import overridden
from tests.helpers import to_multiset
from tests.llm.brute_force import expected_passage_removal
from tests.llm.corpora import collect_by_id, documents, generate_text


def assert_matches_brute_force(spark, texts, min_bytes, bucket_rows):
    result_df = dedup_passages(
        documents(spark, texts), min_bytes, bucket_rows
    ).selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept)", "size(spans)", "sha2(kept, 256)"
    )
    assert to_multiset(result_df) == to_multiset(
        expected_passage_removal(list(enumerate(texts)), min_bytes)
    )


@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 7])).map(b"".join))
)
def test_multikey_quicksort_gives_byte_order_and_common_prefixes(values):
    strings = Strings.of(values)
    order = multikey_quicksort(strings)
    assert [values[i] for i in order] == sorted(values)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(values, sorted(values))]
    assert strings.common_prefix(np.arange(len(values)), order).tolist() == expected


def test_duplicate_passage_must_reach_min_bytes_within_one_document(spark):
    at_threshold, too_short, split_passage = (
        generate_text(seed, 100)[:size] for seed, size in enumerate((400, 399, 600))
    )
    texts = [
        f"<{at_threshold}>{too_short}!",
        f"[[{at_threshold}]{too_short}?",
        split_passage[:300],
        split_passage[300:],
        split_passage,
    ]
    results = collect_by_id(
        dedup_passages(documents(spark, [*texts, "x" * 400, "y" * 401, "é" * 201]))
    )
    assert results[0][1:] == (802, [(1, 401)], f"<>{too_short}!".encode())
    assert results[1].spans == [(2, 402)]
    assert [results[doc_id].spans for doc_id in range(2, 8)] == [
        [],
        [],
        [],
        [],
        [(0, 401)],
        [(0, 402)],
    ]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_rows"), [(16, 3000), (40, 150), (100, 30), (100, 9999)]
)
def test_overlapping_duplicates_match_brute_force(spark, min_bytes, bucket_rows):
    rng = random.Random(min_bytes)
    base_text = "".join(rng.choices("ab\0é", k=6 * min_bytes))

    def sample_fragment():
        start = rng.randrange(len(base_text))
        periodic = base_text[start : start + rng.randint(1, 9)] * rng.randint(1, 15)
        return rng.choice(
            [base_text[start : start + rng.randint(1, min_bytes)]] * 4 + [periodic]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 12)))
        for _ in range(120)
    ]
    assert_matches_brute_force(spark, texts, min_bytes, bucket_rows)


@pytest.mark.parametrize("most_tasks", [2, 100])
def test_matches_passages_across_bucket_boundaries(spark, monkeypatch, most_tasks):
    monkeypatch.setattr("blotter.llm.suffix_dedup._MOST_TASKS", most_tasks)
    # The shared passage is shorter than min_bytes, so it is a duplicate only when the preceding
    # text also matches. Those matching pairs are far apart in suffix order.
    shared_passage = generate_text(0, 100)[:380]
    texts = [
        generate_text(1 + n % 250, 9) + shared_passage + generate_text(1000 + n, 70)
        for n in range(300)
    ]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    with overridden(spark, small_batch_conf | {"spark.sql.shuffle.partitions": "2"}):
        assert_matches_brute_force(spark, texts, 400, bucket_rows=60)
