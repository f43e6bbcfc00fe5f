"""Tests for language identification: training, calibration and held-out accuracy."""

from statistics import mean

import numpy as np
import pytest

from blotter.llm.language import TrainingConfig, train_language_model
from blotter.llm.queries import language_predictions, read_table
from blotter.llm.softmax import FtrlOptimiser, fit_temperature, softmax
from tests.helpers import create_df
from tests.llm.corpora import generate_text


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_corpus):
    labels_df = read_table(spark, sample_corpus, "documents").select("doc_id", "lang")
    held_out_df = language_predictions(spark, sample_corpus).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    accuracy = mean(row.lang == row.lang_pred for row in rows)
    assert accuracy >= 0.97
    assert mean(row.score for row in rows) == pytest.approx(accuracy, abs=0.03)


def test_model_learns_rare_languages_and_does_not_truncate_input(spark):
    # Both languages are synthetic.
    def generate_greek_text(seed, n_words):
        return generate_text(seed, n_words).translate(
            str.maketrans("bdklmnrstaeiou", "βδκλμνρσταειου")
        )

    rows = [
        *((generate_text(seed, 30), "aa") for seed in range(300)),
        *[(generate_greek_text(0, 30), "bb")] * 3,
    ]
    config = TrainingConfig(examples_per_language=20)
    model = train_language_model(
        create_df(spark, "text string, lang string", rows), config
    )
    assert model.languages == ["aa", "bb"]
    assert model.predict(generate_text(999, 30))[0] == "aa"
    assert model.predict(generate_greek_text(999, 30))[0] == "bb"
    assert model.predict("1 " * 100_000 + generate_greek_text(999, 30))[0] == "bb"
    assert model.predict("12 + 3 😀") == model.predict(None) == ("und", 0.0)


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([label, rng.integers(2, 200)]), np.array([1.0, 0.2]), label)
        for label in rng.integers(2, size=500)
    ]
    optimiser = FtrlOptimiser(l1=0.5)
    weights = optimiser.weights(optimiser.learn(np.zeros((200, 2, 2)), examples))
    assert weights[0, 0] > 0 > weights[0, 1] and weights[1, 1] > 0 > weights[1, 0]
    assert not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)
