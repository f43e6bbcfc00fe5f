"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded
sample: shards train in parallel and their updates are averaged after each epoch. Every fifth
example is held out for temperature calibration. Only the fixed-size model is collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import map_texts, slices
from blotter.llm.columns import uniform_draw
from blotter.llm.softmax import FtrlOptimiser, fit_temperature, softmax
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise_measured

UNDETERMINED = "und"

_CALIBRATE_EVERY = 5
_MULTIPLIER = np.uint32(0x9E3779B1)

# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``examples_per_language`` caps the sample of distinct, untruncated texts."""

    examples_per_language: int = 2000
    longest_ngram: int = 3
    feature_bits: int = 17
    epochs: int = 3
    shards: int = 8
    leader: FtrlOptimiser = FtrlOptimiser()
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: ``weights`` has one row per hashed n-gram and a column per language."""

    training: TrainingConfig
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and L2-normalised TF-IDF values for the full text."""
        features, counts = _ngram_counts(text, self.training)
        values = (1 + np.log(counts)) * self.idf[features]
        return features, values / (np.linalg.norm(values) or 1)

    def logits(self, text: str) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        features, values = self.vector(text)
        return values @ self.weights.take(features, axis=0) / self.temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null label or no letters."""
    labelled_docs = labelled_docs.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample, metrics = materialise_measured(
        _sample_per_language(labelled_docs, config), names=F.collect_set("lang")
    )
    languages = sorted(metrics["names"])
    state = np.zeros((1 << config.feature_bits, 2, len(languages)), np.float32)
    model = LanguageModel(
        config, languages, _compute_idf(labelled_docs, config), state[:, 0]
    )
    if not languages:
        return model

    is_holdout = F.col("rank") % _CALIBRATE_EVERY == 0
    for _ in range(config.epochs):
        state = _train_epoch(sample.where(~is_holdout), model, state)
    model = replace(model, weights=config.leader.weights(state))
    return replace(
        model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability as ``score``, using only the text.

    Texts that are null or contain no letters are labelled ``und`` with a score of 0. The same
    applies to all texts if the model had no training data.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: list(zip(*map(model.predict, texts.to_pylist()))),
        "lang_pred string, score double",
    )


def _ngram_counts(text: str, config: TrainingConfig) -> tuple[np.ndarray, np.ndarray]:
    letters = text.lower().encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
    ngram_hashes = [code_points * _MULTIPLIER]
    for offset in range(1, config.longest_ngram):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _MULTIPLIER
        )
    return np.unique(
        np.concatenate(ngram_hashes) >> (32 - config.feature_bits), return_counts=True
    )


def _compute_idf(labelled_docs: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute smoothed inverse document frequencies, using 0 for unseen n-grams."""
    n_features = 1 << config.feature_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last feature holds the total document count.
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for chunk in (chunk for batch in batches for chunk in slices(batch, "text")):
            doc_freqs[n_features] += len(chunk)
            for text in chunk["text"].to_pylist():
                doc_freqs[_ngram_counts(text, config)[0]] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch([seen, doc_freqs[seen]], names=["feature", "holders"])

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(n_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    idf = 1 + np.log((1 + doc_freqs[n_features]) / (1 + doc_freqs[:n_features]))
    return np.where(doc_freqs[:n_features] > 0, idf, 0).astype(np.float32)


def _sample_per_language(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct texts per language in seeded random order, with a one-based ``rank``.

    Rows are prefiltered to about twice the target sample size to keep the shuffle small.
    """
    randomised_docs = labelled_docs.withColumn(
        "draw", uniform_draw(config.seed, "text")
    )
    sample_fraction = 2 * config.examples_per_language / F.approx_count_distinct("draw")
    return (
        lookup_join(
            randomised_docs,
            randomised_docs.groupBy("lang").agg(sample_fraction.alias("share")),
            ["lang"],
        )
        .where(F.col("draw") < F.col("share"))
        .select("lang", "draw", "text")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= config.examples_per_language)
    )


def _train_epoch(
    examples: DataFrame, model: LanguageModel, state: np.ndarray
) -> np.ndarray:
    """Train each shard for one epoch and apply the mean of the non-zero updates per feature."""

    def train_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by([("rank", "ascending"), ("lang", "ascending")]).to_pylist()
        shard_examples = (
            (*model.vector(row["text"]), model.languages.index(row["lang"]))
            for row in rows
        )
        deltas = (model.training.leader.learn(state, shard_examples) - state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    mean_deltas = (
        examples.withColumn("shard", F.col("rank") % model.training.shards)
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .agg(F.avg("change").alias("change"))
        .toArrow()
    )
    state = state.copy()
    state.reshape(-1)[mean_deltas["cell"].to_numpy()] += mean_deltas[
        "change"
    ].to_numpy()
    return state


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    scored_rows = map_texts(
        examples.select("lang", "text"),
        lambda texts: [list(map(model.logits, texts.to_pylist()))],
        "logits array<double>",
    ).collect()
    labels = np.array([model.languages.index(row["lang"]) for row in scored_rows])
    return fit_temperature(np.array([row["logits"] for row in scored_rows]), labels)
