"""Tests for quality rules. The low-quality texts and encoding errors are synthetic."""

import itertools
import math
import os
import random
from pathlib import Path

import pytest

from blotter.llm.quality import judge_quality
from blotter.llm.queries import quality_verdicts, read_table
from blotter.llm.vocabulary import read_vocabulary
from tests.helpers import create_df
from tests.llm.corpora import collect_by_id, generate_text


def cyrillic(seed):
    return generate_text(seed, 200).translate(
        str.maketrans("bdklmnrstaeiou", "бдклмнрстаеиоу")
    )


def load_public_vocabulary(filename):
    return read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / filename))


def test_rejects_low_quality_text_with_expected_reason(spark):
    rng = random.Random(0)
    words = generate_text(100, 200).split()
    texts_by_reason = {
        "few_words": " ".join(words[:49]),
        "repeated_words": " ".join(words[:26] * 2 + words[100:148]),
        "byte_fallback": " ".join(
            word + chr(rng.randrange(0x1F700, 0x1F770)) for word in words
        ),
        "chars_per_token": " ".join(
            word + "".join(rng.sample("^~{]|`", 4)) for word in words
        ),
        "token_entropy": " ".join(
            "".join(rng.choices(["ba", "do", "ki"], k=4)) for _ in words
        ),
    }
    valid_rows = [(generate_text(seed, 200), "aa") for seed in range(30)] + [
        (" ".join(words[:50]), "aa")
    ]
    # These texts need far more tokens, but that is typical for their language.
    valid_rows += [(cyrillic(seed), "bb") for seed in range(30)]
    valid_rows += [
        (cyrillic(99), None),
        (cyrillic(98), "aa"),
        (generate_text(99, 200), "rare"),
    ]
    rows = (
        [(text, "aa") for text in texts_by_reason.values()]
        + [(texts_by_reason["chars_per_token"], None)]
        + valid_rows
    )
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_df(spark, "doc_id long, text string, lang string", rows_with_ids)
    results = collect_by_id(judge_quality(docs))
    expected_reasons = [*texts_by_reason, "chars_per_token", *[None] * len(valid_rows)]
    assert [results[doc_id].reason for doc_id in range(len(rows))] == expected_reasons
    assert all(row.kept == (row.reason is None) for row in results.values())
    assert {row.script for row in results.values()} == {"latin", "cyrillic"}


def test_quality_thresholds_agree_with_sample_labels(spark, sample_corpus):
    labels_df = read_table(spark, sample_corpus, "labels")
    labelled_df = (
        quality_verdicts(spark, sample_corpus)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    verdicts_df = labelled_df.selectExpr("quality", "int(kept) AS kept")
    pass_rates = dict(verdicts_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"]
)
def test_measures_token_fertility_for_each_vocabulary_format(name):
    vocabulary = load_public_vocabulary(name)
    metrics = vocabulary.measure("the house is old")
    assert metrics == (4, 4.0, 0.0, 2.0, 1.0, math.log2(6))
    assert vocabulary.measure("\U0001f701\U0001f702" * 20).fallback_share > 0.9
    assert vocabulary.measure("").n_tokens == 0
    assert vocabulary.measure("the" + " the" * 50_000).n_tokens == pytest.approx(
        50_000, rel=0.001
    )
    assert vocabulary.measure("x" * 1_000_000).variety < 0.1


def test_tiktoken_and_json_formats_produce_identical_metrics():
    text = f"{generate_text(1, 3000)} <|endoftext|> {cyrillic(2)}"
    tiktoken_vocab, json_vocab = (
        load_public_vocabulary(f"byte_bpe_50k.{extension}")
        for extension in ("tiktoken", "json")
    )
    assert json_vocab.measure(text) == tiktoken_vocab.measure(text)


def test_collision_entropy_matches_pairwise_token_comparison():
    words = random.Random(0).choices(
        [" the", " house", " is", " old"], [8, 4, 2, 1], k=200
    )
    pair_matches = [
        first == second for first, second in itertools.combinations(words, 2)
    ]
    measure = read_vocabulary().measure
    expected = pytest.approx(math.log2(len(pair_matches) / sum(pair_matches)))
    assert measure("".join(words)).collision_entropy == expected
    assert measure("a").collision_entropy == measure(" the" * 9).collision_entropy == 0


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="is not one of"):
        read_vocabulary("words.txt")
