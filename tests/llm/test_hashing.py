"""Tests for word hashing, shingle hashing and the Bloom filter."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.hashing import (
    WHITESPACE_TABLE,
    WHITESPACE_LOWER_TABLE,
    distinct,
    hash_ngrams,
    hash_words,
    mix64,
)
from blotter.llm.sieve import build_bloom_filter
from tests.helpers import create_df
from tests.llm.brute_force import shingles
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = st.sampled_from(["a", "A", "é", "\0", " ", "\n", "abcdefgh"])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join))


@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    hashes = hash_words([text.encode() for text in texts], WHITESPACE_TABLE)
    assert hashes.counts.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@given(TEXTS)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    word_hashes = hash_words([text.encode() for text in texts], WHITESPACE_LOWER_TABLE)
    hash_sets = distinct(hash_ngrams(word_hashes, 5, pad_short=True))
    for i, left in enumerate(texts):
        assert len(hash_sets[i]) == len(shingles(left))
        for j, right in enumerate(texts):
            assert len({*hash_sets[i]} & {*hash_sets[j]}) == len(
                shingles(left) & shingles(right)
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(mix64(np.arange(20_000, dtype=np.uint64)), 2)
    bloom_filter = build_bloom_filter(
        create_df(spark, "hash long", zip(members.view(np.int64).tolist())), "hash"
    )
    assert bloom_filter.passes(members).all()
    assert bloom_filter.passes(non_members).mean() < 0.005
