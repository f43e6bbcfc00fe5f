"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

from blotter.llm.frames import scratch_tables
from blotter.llm.near_dedup import SimilarityConfig, group_near_copies
from blotter.llm.prefix_filter import find_cross_group_candidates
from tests.helpers import to_multiset, create_df
from tests.llm.brute_force import expected_near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def collect_candidate_pairs(spark, rows):
    shingles_df = create_df(
        spark, "doc_id long, shingles array<long>, group long", rows
    )
    with scratch_tables(spark) as store:
        return {
            frozenset(pair)
            for pair in find_cross_group_candidates(shingles_df, 75, store).collect()
        }


def test_groups_pairs_at_similarity_threshold_but_not_below(spark):
    # 104 words yield 100 shingles; the first 79 words yield 75 of them and the first 78 yield 74.
    texts = [
        generate_text(seed, n_words)
        for seed in range(400)
        for n_words in (104, 79 - seed % 2)
    ]
    results = collect_by_id(group_near_copies(documents(spark, texts)))
    assert [results[2 * seed + 1].kept for seed in range(400)] == [False, True] * 200
    assert SimilarityConfig().miss_chance() < 2e-6


def test_chains_variants_and_boilerplate_match_brute_force(spark):
    words = generate_text(1, 500).split()
    template = generate_text(2, 100)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 400, 10)]
    variants = [
        replace_random_words(generate_text(3, 150), seed, 2 + seed % 5)
        for seed in range(200)
    ]
    boilerplate = [
        f"{template} {generate_text(100 + seed, 14 + seed % 20)}" for seed in range(200)
    ]
    texts = chain + variants + boilerplate + [template.upper()] * 50
    random.Random(0).shuffle(texts)
    expected = expected_near_duplicate_groups(list(enumerate(texts)))
    assert to_multiset(group_near_copies(documents(spark, texts))) == to_multiset(
        expected
    )


def test_prefix_filter_finds_all_similar_cross_group_pairs(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(400)]
    groups = [0 if doc_id % 2 else doc_id % 100 for doc_id in range(400)]
    candidates = collect_candidate_pairs(
        spark, zip(range(400), map(list, shingle_sets), groups)
    )
    for a, b in itertools.combinations(range(400), 2):
        if groups[a] == groups[b]:
            assert frozenset((a, b)) not in candidates
        elif 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            assert frozenset((a, b)) in candidates


def test_shared_boilerplate_alone_produces_no_candidate_pairs(spark):
    rows = [(n, [*range(80), *range(100 * n, 100 * n + 20)], n) for n in range(1, 1000)]
    assert not collect_candidate_pairs(spark, rows)
