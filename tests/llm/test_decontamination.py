"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.decontamination import OverlapConfig, find_contamination
from blotter.llm.tiling import greedy_tiles, tiles_from_seeds
from tests.helpers import create_df
from tests.llm import brute_force
from tests.llm.corpora import TABLE_SCHEMAS, collect_by_id, documents, generate_text

TOKENS = st.lists(st.integers(0, 2), max_size=25)


def contamination(spark, texts, items, config=OverlapConfig()):
    benchmark_df = create_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(items))
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts), benchmark_df, config)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(text, item, min_match):
    tiles = greedy_tiles(
        np.array(text, np.uint64), np.array(item, np.uint64), min_match
    )
    assert tiles == brute_force.expected_greedy_tiles(text, item, min_match)


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_from_seeds_matches_brute_force(text, item, size):
    def ngrams(tokens):
        return [
            tuple(tokens[start : start + size])
            for start in range(len(tokens) - size + 1)
        ]

    hits = [
        (pos, ngrams(item).index(ngram))
        for pos, ngram in enumerate(ngrams(text))
        if ngram in ngrams(item)
    ]
    positions, offsets = np.array(hits, np.int64).reshape(-1, 2).T
    tiles = tiles_from_seeds(positions, offsets, np.array(item, np.uint64) + 1, size)
    assert tiles == brute_force.expected_greedy_tiles(text, item, size)


def test_detects_reordered_and_partial_copies_but_not_incidental_overlap(spark):
    words = generate_text(1, 40).split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        generate_text(2, 50_000) + " " + "! ".join(reversed(chunks)).upper(),
        " and ".join(chunks[:4]),
        " and ".join(chunks[:3] * 5),
        " ".join(words[:13]),
        " ".join(words[:12]),
        " ".join(reversed(words)),
    ]
    results = contamination(
        spark, texts, ["too short", generate_text(3, 40), *[" ".join(words)] * 2]
    )
    assert [row.coverage for row in results] == [1, 0.5, 0, 13 / 40, 0, 0]
    assert [row.item_id for row in results if row.contaminated] == [2, 2, 2]
    assert results[0].tiles == [
        (50_000 + start, 35 - start, 5) for start in range(0, 40, 5)
    ]


@pytest.mark.parametrize("common_seed_pairs", [0, 10_000])
def test_excluding_common_seeds_from_join_preserves_coverage(spark, common_seed_pairs):
    rng = random.Random(0)
    phrases = [generate_text(seed, rng.randint(4, 6)) for seed in range(25)]

    def make_text(n_phrases):
        return " ".join([phrases[0], *rng.choices(phrases, k=n_phrases)])

    texts = [make_text(5) for _ in range(60)]
    items = [make_text(4) for _ in range(8)]
    config = OverlapConfig(long_match=99, common_seed_pairs=common_seed_pairs)

    def coverage(doc, item):
        return sum(
            tile[2] for tile in brute_force.expected_greedy_tiles(doc, item, 4)
        ) / len(item)

    max_coverages = [
        max(coverage(doc.split(), item.split()) for item in items) for doc in texts
    ]
    expected = [ratio if ratio >= 0.5 else 0 for ratio in max_coverages]
    assert 5 < expected.count(0) < 55
    assert [
        row.coverage for row in contamination(spark, texts, items, config)
    ] == expected


def test_selects_highest_coverage_item_when_many_share_a_passage(spark, as_if_skewed):
    passage = generate_text(1, 14)
    items = [
        f"{passage} {generate_text(seed, 5 if seed == 777 else 20)}"
        for seed in range(100, 1000)
    ]
    texts = [f"{generate_text(2, 50)} {passage}", items[5], generate_text(3, 50)]
    results = contamination(spark, texts, items)
    assert [(row.item_id, row.coverage) for row in results] == [
        (677, 14 / 19),
        (5, 1),
        (None, 0),
    ]
