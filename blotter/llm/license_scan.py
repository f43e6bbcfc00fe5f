"""Licence notice detection using n-gram matching and diagonal voting.

Each n-gram of ``gram_words`` words is hashed and joined to its occurrences in the templates. Each
match votes for a diagonal: its document position minus its template offset. An exact copy puts all
its votes on one diagonal, and an inserted or deleted word shifts the rest to an adjacent one.
Nearby diagonals are merged, and spans with enough votes are verified by word-level edit distance.
A Bloom filter prunes n-grams that are in no template before the join, with no false negatives.

Texts are read once and never shuffled. Spans are verified against a document's *skeleton*, a
dictionary encoding that takes one or two bytes per word and distinguishes only template words.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import as_bytes, map_texts
from blotter.llm.frames import join_by_document_key, select_keyed_texts, stored
from blotter.llm.hashing import (
    ALPHANUMERIC_LOWER_TABLE,
    Ragged,
    hash_ngrams,
    hash_words,
    concat_ranges,
)
from blotter.llm.license_notices import PHRASES, TEMPLATES, Template
from blotter.llm.sieve import BloomFilter, build_bloom_filter
from blotter.operators.joins import lookup_join

_NOTICES_SCHEMA = (
    "notices array<struct<label: string, start: long, stop: long, score: double>>"
)


class _Notice(NamedTuple):
    label: str
    start: int
    stop: int
    score: float


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates, phrases and matching thresholds for a licence scan.

    A notice's score is 1 - (word edit distance / template length) and must reach ``min_score``. At
    most ``max_gap`` consecutive words may be inserted or deleted.
    """

    templates: Sequence[Template] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    gram_words: int = 3
    max_gap: int = 8
    min_score: float = 0.8


class _Lexicon:
    """Maps template word hashes to ids starting at 1. All other words map to 0."""

    def __init__(self, templates: Sequence[Template]):
        words = _hash_text_words(
            [f"{template.name} {template.text}" for template in templates]
        )
        self._hashes = np.unique(np.insert(words.values, 0, 0))
        self._type = np.min_scalar_type(len(self._hashes))

    def skeletons(self, words: Ragged, mask: np.ndarray) -> list[bytes | None]:
        """Encode each text selected by ``mask`` as word ids, with None for the others."""
        word_ids = np.searchsorted(self._hashes, words.values, "right") - 1
        word_ids[self._hashes[word_ids] != words.values] = 0
        encoded = Ragged(word_ids.astype(self._type), words.bounds)
        return [
            ids.tobytes() if is_selected else None
            for ids, is_selected in zip(encoded, mask)
        ]

    def words(self, skeleton: bytes) -> np.ndarray:
        """Decode a skeleton into word hashes."""
        return self._hashes[np.frombuffer(skeleton, self._type)]


def scan_licenses(
    docs: DataFrame, search: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Label each document with its licences. Words are split on non-alphanumeric ASCII characters.

    Returns ``doc_id`` and ``n_words``; the phrase match count ``n_base``, the first and last match
    start (``first_word``, ``last_word``) and the phrases' ``base_labels``; all ``labels``; the best
    notice ``score``, or 0; and the ``notices`` with their zero-based word spans. Labels are distinct,
    sorted and comma-separated, and empty if nothing matches, as for a null or empty text.
    """
    template_words = _hash_text_words([template.text for template in search.templates])
    if (template_words.counts < search.gram_words).any():
        raise ValueError(f"Every template needs at least {search.gram_words} words")
    template_ngrams = _build_template_ngrams(docs.sparkSession, template_words, search)
    scanned = stored(
        _scan_documents(
            select_keyed_texts(docs),
            build_bloom_filter(template_ngrams, "gram"),
            search,
        )
    )
    spans = _find_candidate_spans(scanned, template_ngrams, search)
    verified = _verify_spans(
        join_by_document_key(scanned.drop("gram", "position"), spans, "key"),
        template_words,
        search,
    )

    phrase_cols = [F.col(f"phrase_{index}") for index in range(len(search.phrases))]
    phrase_starts = F.concat(F.array().cast("array<long>"), *phrase_cols)
    matched_labels = (
        F.when(F.size(col) > 0, label)
        for col, label in zip(phrase_cols, search.phrases.values())
    )
    base_labels = F.array(*matched_labels).cast("array<string>")
    notices = F.col("notices")
    return verified.select(
        "key.doc_id",
        "n_words",
        F.size(phrase_starts).cast("long").alias("n_base"),
        F.array_min(phrase_starts).alias("first_word"),
        F.array_max(phrase_starts).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, notices["label"])).alias("labels"),
        F.zeroifnull(F.array_max(notices["score"])).alias("score"),
        notices.alias("notices"),
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _hash_text_words(texts: Sequence[str]) -> Ragged:
    return hash_words([text.encode() for text in texts], ALPHANUMERIC_LOWER_TABLE)


def _max_edit_distance(
    n_words: np.ndarray | int, search: LicenseScanConfig
) -> np.ndarray:
    return np.floor(np.round(n_words * (1 - search.min_score), 9)).astype(np.int64)


def _build_template_ngrams(
    spark: SparkSession, template_words: Ragged, search: LicenseScanConfig
) -> DataFrame:
    """Return each n-gram's ``template`` and ``offset``, with the template's ``length`` and ``min_votes``."""
    ngrams = hash_ngrams(template_words, search.gram_words)
    template_ids = np.repeat(np.arange(len(ngrams)), ngrams.counts)
    # A single edit invalidates at most gram_words n-grams.
    min_votes = ngrams.counts - search.gram_words * _max_edit_distance(
        template_words.counts, search
    )
    columns = {
        "gram": ngrams.values.view(np.int64),
        "template": template_ids,
        "offset": concat_ranges(0, ngrams.counts),
        "length": template_words.counts[template_ids],
        "min_votes": min_votes[template_ids],
    }
    return spark.createDataFrame(pa.table(columns))


def _scan_documents(
    texts: DataFrame, bloom_filter: BloomFilter, search: LicenseScanConfig
) -> DataFrame:
    """Compute each document's word count, skeleton, candidate n-grams and phrase positions."""
    lexicon = _Lexicon(search.templates)
    phrases = [_hash_text_words([phrase]) for phrase in search.phrases]
    phrase_hashes = [
        (len(words.values), hash_ngrams(words, len(words.values))[0])
        for words in phrases
    ]

    def scan_batch(batch: pa.Array) -> list:
        words = hash_words(as_bytes(batch), ALPHANUMERIC_LOWER_TABLE)
        ngrams = {
            size: hash_ngrams(words, size)
            for size in {search.gram_words, *dict(phrase_hashes)}
        }
        phrase_positions = [
            ngrams[size].positions(ngrams[size].values == value)
            for size, value in phrase_hashes
        ]
        probe_ngrams = ngrams[search.gram_words]
        mask = bloom_filter.passes(probe_ngrams.values)
        candidates = probe_ngrams.where(mask)
        arrays = (
            ragged.to_arrow()
            for ragged in (candidates, probe_ngrams.positions(mask), *phrase_positions)
        )
        return [words.counts, lexicon.skeletons(words, candidates.counts > 0), *arrays]

    array_columns = (
        "gram",
        "position",
        *(f"phrase_{index}" for index in range(len(phrases))),
    )
    schema_fields = (
        "n_words long",
        "skeleton binary",
        *(f"{name} array<long>" for name in array_columns),
    )
    return map_texts(texts, scan_batch, ", ".join(schema_fields))


def _find_candidate_spans(
    scanned: DataFrame, template_ngrams: DataFrame, search: LicenseScanConfig
) -> DataFrame:
    """Return each document's word ``spans`` in which a template reaches ``min_votes``."""
    occurrences = F.collect_list(
        F.struct("template", "offset", "length", "min_votes")
    ).alias("places")
    ngrams = scanned.select("key", F.inline(F.arrays_zip("gram", "position")))
    matches = lookup_join(
        ngrams, template_ngrams.groupBy("gram").agg(occurrences), ["gram"]
    )

    group_cols = ("key", "template", "length", "min_votes")
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        matches.select("key", "position", F.inline("places"))
        .groupBy(*group_cols, (F.col("position") - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set("offset").alias("offsets"))
        .withColumn("opens", gap > search.max_gap)
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            F.sum(F.size("offsets")).alias("votes"),
            F.greatest(F.min("diagonal") - search.max_gap, F.lit(0)).alias("start"),
            (F.max("diagonal") + F.col("length") + search.max_gap).alias("stop"),
        )
        .where(F.col("votes") >= F.col("min_votes"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("template", "start", "stop")).alias("spans"))
    )


def _verify_spans(
    candidates: DataFrame, template_words: Ragged, search: LicenseScanConfig
) -> DataFrame:
    """Align each span with its template, keeping the best of overlapping notices with the same label."""
    name_hashes = _hash_text_words([template.name for template in search.templates])
    lexicon = _Lexicon(search.templates)

    def verify_span(
        words: np.ndarray, template: int, start: int, stop: int
    ) -> _Notice | None:
        span = words[start:stop]
        pattern = template_words[template]
        if name_hashes[template].tobytes() not in span.tobytes():
            return None
        distance, end = _find_best_alignment(pattern, span)
        if distance > _max_edit_distance(len(pattern), search):
            return None
        _, length = _find_best_alignment(pattern[::-1], span[:end][::-1])
        if name_hashes[template].tobytes() not in span[end - length : end].tobytes():
            return None
        label = search.templates[template].label
        return _Notice(
            label, start + end - length, start + end, 1 - distance / len(pattern)
        )

    def find_notices(skeleton: bytes | None, spans: list[dict] | None) -> list[_Notice]:
        if not spans:
            return []
        words = lexicon.words(skeleton)
        return _remove_overlaps(
            filter(None, (verify_span(words, **span) for span in spans))
        )

    return map_texts(
        candidates.withColumn(
            "skeleton", F.when(F.isnotnull("spans"), F.col("skeleton"))
        ),
        lambda skeletons, spans: [
            list(map(find_notices, skeletons.to_pylist(), spans.to_pylist()))
        ],
        _NOTICES_SCHEMA,
        reads=("skeleton", "spans"),
    )


def _find_best_alignment(pattern: np.ndarray, span: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the slice of ``span`` that best matches ``pattern``."""
    offsets = np.arange(len(span) + 1)
    distances = np.zeros_like(offsets)
    for word in pattern:
        next_row = distances + 1
        next_row[1:] = np.minimum(next_row[1:], distances[:-1] + (span != word))
        distances = np.minimum.accumulate(next_row - offsets) + offsets
    return int(distances.min()), int(distances.argmin())


def _remove_overlaps(notices: Iterable[_Notice]) -> list[_Notice]:
    selected = []
    for notice in sorted(notices):
        if (
            selected
            and selected[-1].label == notice.label
            and notice.start < selected[-1].stop
        ):
            notice = max(
                selected.pop(), notice, key=lambda n: (n.score, n.stop - n.start)
            )
        selected.append(notice)
    return selected
