"""Quality filtering based on tokeniser fertility.

A vocabulary trained on ordinary text needs many tokens for symbol-heavy text, falls back to raw bytes
on broken encodings, and yields few distinct tokens for lists and filler. Typical values vary by
language and script, so thresholds are set relative to the corpus-wide medians of each.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import as_bytes, map_texts, use_small_arrow_batches
from blotter.llm.columns import WHITESPACE
from blotter.llm.frames import join_by_document_key, document_key, pack_rows
from blotter.llm.hashing import (
    WHITESPACE_TABLE,
    Ragged,
    hash_ngrams,
    hash_words,
    concat_ranges,
)
from blotter.llm.vocabulary import TokenMetrics, Vocabulary, read_vocabulary
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BANDED_METRICS = ("chars_per_token", "fallback_share", "variety", "collision_entropy")
_METRICS_SCHEMA = (
    "n_words long, n_repeat_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "script string, n_tokens long, chars_per_token double, fallback_share double, "
    "entropy double, variety double, collision_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, and tolerance bands around the medians of a document's peer group.

    ``chars_per_token`` and ``min_variety`` are multiples of the median, and ``fallback_margin`` is
    added to it. Collision entropy may be up to ``collision_margin`` bits below the median: one bit
    means a text's tokens repeat twice as often as usual.

    Peers are the distinct documents of the same language and script that pass the base thresholds.
    With fewer than ``min_peers``, the peer group falls back to documents of the same script. If that
    group is also too small, there is no baseline and only the base thresholds apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token: tuple[float, float] = (0.8, 1.6)
    fallback_margin: float = 0.2
    min_variety: float = 0.86
    collision_margin: float = 1.0
    min_peers: int = 20
    vocabulary_file: str | None = None


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute metrics and apply quality rules to documents with ``doc_id``, ``text`` and ``lang``.

    Returns ``doc_id``, five counts, ``base_failed``, ``kept``, the rejection ``reason``, the dominant
    ``script`` and the fields of ``TokenMetrics``. Words are split on ASCII whitespace.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated trigrams. A null or empty text has counts of 0, has no token
    metrics, and fails the base thresholds. Documents with a null language are evaluated by script.
    """
    result_cols = ("base_failed", "kept", "reason", "script")
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *_COUNT_COLUMNS, *result_cols, *TokenMetrics._fields
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``."""
    join_key = F.struct(document_key().alias("key"), F.col("lang").alias("lang"))
    rejected = _apply_quality_rules(docs, rules).where(~F.col("kept"))
    rejected_keys = rejected.select(F.struct("key", "lang").alias("key"))
    return join_by_document_key(
        pack_rows(docs, join_key), rejected_keys, "key", "left_anti"
    ).select("row.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    vocabulary = read_vocabulary(rules.vocabulary_file)
    texts = docs.select(document_key().alias("key"), "lang", "text")
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    with use_small_arrow_batches(docs.sparkSession):
        metrics = materialise(
            map_texts(
                texts,
                lambda batch: _compute_metrics(batch, vocabulary),
                _METRICS_SCHEMA,
            )
        )
    metrics = metrics.withColumn("base_failed", is_short | is_repetitive)

    peers = metrics.where(~F.col("base_failed")).select(
        "key.digest", "lang", "script", *_BANDED_METRICS
    )
    peers = materialise(peers.distinct())
    for output_col, group_cols in (
        ("by_language", ["lang", "script"]),
        ("by_script", ["script"]),
    ):
        metrics = lookup_join(
            metrics,
            _compute_medians(peers, group_cols, output_col, rules),
            group_cols,
            "left",
        )
    reason = (
        F.when(is_short, "few_words")
        .when(is_repetitive, "repeated_words")
        .otherwise(
            _first_out_of_band_metric(F.coalesce("by_language", "by_script"), rules)
        )
    )
    return metrics.withColumns({"reason": reason, "kept": reason.isNull()})


def _compute_medians(
    peers: DataFrame, group_cols: list[str], output_col: str, rules: QualityRules
) -> DataFrame:
    """Compute exact medians to two decimals. Tasks shuffle one count per rounded value instead of rows."""
    medians = F.struct(
        *(F.median(F.round(metric, 2)).alias(metric) for metric in _BANDED_METRICS)
    )
    group_stats = peers.groupBy(*group_cols).agg(
        medians.alias(output_col), F.count("*").alias("peers")
    )
    return group_stats.where(F.col("peers") >= rules.min_peers).drop("peers")


def _first_out_of_band_metric(medians: Column, rules: QualityRules) -> Column:
    """Return the rejection reason for the first metric outside its tolerance band, or null."""
    low, high = (
        medians["chars_per_token"] * factor for factor in rules.chars_per_token
    )
    max_fallback_share = medians["fallback_share"] + rules.fallback_margin
    min_collision_entropy = medians["collision_entropy"] - rules.collision_margin
    return (
        F.when(F.col("fallback_share") > max_fallback_share, "byte_fallback")
        .when(~F.col("chars_per_token").between(low, high), "chars_per_token")
        .when(
            F.col("variety") < medians["variety"] * rules.min_variety, "token_entropy"
        )
        .when(F.col("collision_entropy") < min_collision_entropy, "collision_entropy")
    )


def _compute_metrics(batch: pa.Array, vocabulary: Vocabulary) -> list:
    encoded = as_bytes(batch)
    words = hash_words(encoded, WHITESPACE_TABLE)
    text_metrics = []
    for data in encoded:
        text = data.decode(errors="replace")
        lines = [line for line in data.split(b"\n") if line.strip()]
        word_chars = len(text) - _count_occurrences(data, WHITESPACE.encode())
        counts = (
            word_chars,
            _count_occurrences(data, _SYMBOLS),
            len(lines) - len(set(lines)),
        )
        text_metrics.append(
            (*counts, _detect_dominant_script(text), *vocabulary.measure(text))
        )
    return [words.counts, _count_repeated_words(words), *zip(*text_metrics)]


def _count_occurrences(data: bytes, target_bytes: bytes) -> int:
    return len(data) - len(data.translate(None, target_bytes))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = hash_ngrams(words, _WINDOW_WORDS)
    salted_hashes = ngrams.values + np.repeat(
        np.arange(len(ngrams), dtype=np.uint64), ngrams.counts
    )
    order = np.argsort(salted_hashes)
    duplicates = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    starts = concat_ranges(words.bounds[:-1], ngrams.counts)[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    covered = np.zeros(len(words.values), np.int64)
    for offset in range(_WINDOW_WORDS):
        covered[starts + offset] = 1
    return words.reduce(np.add, covered)


def _detect_dominant_script(text: str) -> str:
    """Return the most frequent script, based on the first word of each letter's Unicode name.

    A text with no letters defaults to Latin, so it is compared with prose rather than other such texts.
    """
    script_counts = Counter(latin=0)
    if not text.isascii():
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unique_code_points, counts = np.unique(code_points, return_counts=True)
        for char, count in zip(map(chr, unique_code_points.tolist()), counts.tolist()):
            if char.isalpha():
                name = "latin" if char.isascii() else unicodedata.name(char, "other")
                script_counts[name.partition(" ")[0].lower()] += count
    return max(script_counts, key=script_counts.get)
