"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding with L tables of k minhashes computes L * k minhashes. Here each document gets m
half-keys of k / 2 minhashes, and every pair of half-keys is the key of one table, so m * (m - 1) / 2
tables need roughly the square root of the work (Andoni and Indyk, "Efficient algorithms for substring
near neighbor problem", SODA 2006). Half-keys unique to one document are dropped before pairing.

Documents with identical shingle sets are deduplicated first. Buckets are never expanded into all
pairs: each member is verified against the bucket's centre using the full shingle sets. This resolves
buckets whose members end up in one group. Members of the remaining buckets, regardless of bucket
size, go through the exact check in ``blotter.llm.prefix_filter``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import as_bytes, map_texts, use_small_arrow_batches
from blotter.llm.frames import (
    Materialiser,
    join_by_document_key,
    pack_rows,
    scratch_tables,
)
from blotter.llm.hashing import (
    GOLDEN_RATIO_64,
    WHITESPACE_LOWER_TABLE,
    Ragged,
    distinct,
    hash_ngrams,
    hash_words,
    mix64,
)
from blotter.llm.prefix_filter import find_cross_group_candidates
from blotter.operators.components import connected_components
from blotter.operators.hot_keys import HotKeys
from blotter.operators.joins import ShuffleJoin, lookup_join
from blotter.scratch import materialise


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    The defaults build 190 tables of four minhashes from 40 minhashes. The false negative rate is
    2 in a million for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 20
    hashes_per_half: int = 2

    def miss_chance(self) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half-keys."""
        p_match = (self.min_percent / 100) ** self.hashes_per_half
        n_keys = self.half_keys
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )


def group_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle forms
    one shingle, and a text with no words matches nothing. ``component_id`` is the smallest id in
    the connected component, and that document is ``kept``. Rows with the same id share a group.
    Rows with a null id are excluded from matching: they have no group and are kept.
    """
    texts = docs.select("doc_id", "text")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with scratch_tables(docs.sparkSession) as store, use_small_arrow_batches(
        docs.sparkSession
    ):
        signature_schema = "n_shingles long, fingerprint binary, halves array<long>"
        signatures = store(
            map_texts(
                texts,
                lambda batch: _compute_signatures(batch, similarity),
                signature_schema,
            )
        )
        representatives = store(
            signatures.where(is_eligible)
            .groupBy("fingerprint", "halves")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        representative_ids = representatives.select(
            "fingerprint", F.col("doc_id").alias("b")
        )
        members = signatures.where(is_eligible).select(
            "fingerprint", F.col("doc_id").alias("a")
        )
        exact_edges = lookup_join(members, representative_ids, ["fingerprint"]).select(
            "a", "b"
        )
        groups = connected_components(
            exact_edges.union(
                _build_similarity_edges(texts, representatives, similarity, store)
            )
        )
        min_ids = groups.groupBy("component").agg(F.min("node").alias("component_id"))
        assignments = lookup_join(groups, min_ids, ["component"]).withColumnRenamed(
            "node", "doc_id"
        )
        component_id = F.coalesce("component_id", "doc_id")
        return materialise(
            join_by_document_key(
                signatures, assignments.drop("component"), "doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group and all rows with a null id. For duplicate ids, keep the text that sorts last."""
    ids_to_dedup = materialise(
        group_near_copies(docs, similarity)
        .groupBy(F.col("doc_id").alias("key"), "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    rows = pack_rows(docs, F.col("doc_id"))
    unique_rows = join_by_document_key(
        rows, ids_to_dedup.select("key"), "key", "left_anti"
    )
    duplicate_ids = ids_to_dedup.where("kept").select("key")
    if duplicate_ids.isEmpty():
        return unique_rows.select("row.*")
    max_text_row = F.max_by("row", F.struct("row.text")).alias("row")
    deduped_rows = (
        join_by_document_key(rows, duplicate_ids, "key", "left_semi")
        .groupBy("key")
        .agg(max_text_row)
    )
    return unique_rows.union(deduped_rows).select("row.*")


def _build_shingle_sets(batch: pa.Array, similarity: SimilarityConfig) -> Ragged:
    words = hash_words(as_bytes(batch), WHITESPACE_LOWER_TABLE)
    return distinct(hash_ngrams(words, similarity.shingle_words, pad_short=True))


def _compute_signatures(batch: pa.Array, similarity: SimilarityConfig) -> list:
    """Compute each text's shingle count, 128-bit shingle set fingerprint and half-keys."""
    shingle_sets = _build_shingle_sets(batch, similarity)
    n_keys = similarity.half_keys
    seeds = np.arange(1, n_keys * similarity.hashes_per_half + 1, dtype=np.uint64)
    half_keys = np.zeros((len(shingle_sets), n_keys), np.uint64)
    for index, multiplier in enumerate(mix64(seeds * GOLDEN_RATIO_64) | 1):
        minhashes = shingle_sets.reduce(np.minimum, shingle_sets.values * multiplier)
        half_keys[:, index % n_keys] += mix64(minhashes + multiplier)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
    ]
    bounds = n_keys * np.arange(len(shingle_sets) + 1)
    return [
        shingle_sets.counts,
        fingerprints,
        Ragged(half_keys.ravel(), bounds).to_arrow(),
    ]


def _build_similarity_edges(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    store: Materialiser,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full set of verified pairs."""
    members = store(_assign_lsh_buckets(representatives, store))
    shingle_sets = store(
        map_texts(
            join_by_document_key(
                texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
            ),
            lambda batch: [_build_shingle_sets(batch, similarity).to_arrow()],
            "shingles array<long>",
        ).distinct()
    )
    centre_pairs = members.select(
        F.col("doc_id").alias("a"), F.col("centre").alias("b")
    )
    candidates = store(centre_pairs.where(F.col("a") != F.col("b")).distinct())
    groups = connected_components(_verify_pairs(candidates, shingle_sets, similarity))

    unresolved = store(
        join_by_document_key(
            shingle_sets,
            _find_unresolved_documents(members, candidates, groups),
            "doc_id",
            "inner",
        )
    )
    cross_group_pairs = store(
        find_cross_group_candidates(unresolved, similarity.min_percent, store)
    )
    return groups.toDF("a", "b").union(
        _verify_pairs(cross_group_pairs, unresolved, similarity)
    )


def _assign_lsh_buckets(representatives: DataFrame, store: Materialiser) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``centre`` for buckets with multiple documents.

    The centre is the member with the most frequent half-keys. Among edited copies of a text, it is
    the one closest to the original, and therefore similar to the most members.
    """
    half_keys = representatives.select("doc_id", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().where(F.col("count") > 1)
    bucket_entries = store(
        lookup_join(half_keys, shared_keys, ["half"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("half")).alias("shared"),
            F.sum("count").alias("company"),
        )
    ).select(
        "doc_id", "company", F.explode(_lsh_table_keys(F.col("shared"))).alias("bucket")
    )
    centre_id = F.max(F.struct("company", "doc_id"))["doc_id"]
    centres = (
        bucket_entries.groupBy("bucket")
        .agg(centre_id.alias("centre"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return lookup_join(bucket_entries.drop("company"), centres.drop("size"), ["bucket"])


def _lsh_table_keys(half_keys: Column) -> Column:
    """Build one LSH table key for each pair of a document's half-keys."""

    def pair_with_preceding(half_key: Column, index: Column) -> Column:
        return F.transform(
            F.slice(half_keys, 1, index),
            lambda preceding: F.xxhash64(preceding, half_key),
        )

    return F.flatten(F.transform(half_keys, pair_with_preceding))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""
    join_strategies = {
        side: ShuffleJoin(HotKeys.find(pairs, [side])) for side in ("a", "b")
    }
    for side, strategy in join_strategies.items():
        side_sets = shingle_sets.select("doc_id", "shingles").toDF(side, f"set_{side}")
        pairs = strategy.join(pairs, side_sets, [side], "inner")
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    min_percent = similarity.min_percent
    return pairs.where(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("a", "b")


def _find_unresolved_documents(
    members: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for all documents paired with the centre of a multi-group bucket.

    The centre itself is ignored because it has already been compared with every member. Joining on
    centre takes a few rows per document, whereas joining on bucket would take one per LSH table.
    """

    def add_group(df: DataFrame) -> DataFrame:
        joined = join_by_document_key(df, groups.toDF("doc_id", "group"), "doc_id")
        return joined.withColumn("group", F.coalesce("group", "doc_id"))

    centres = (
        add_group(members.where(F.col("doc_id") != F.col("centre")))
        .groupBy("bucket", "centre")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
        .select("centre")
        .distinct()
    )
    unresolved = lookup_join(
        candidates.toDF("doc_id", "centre"), centres, ["centre"], "left_semi"
    )
    return add_group(unresolved.select("doc_id").distinct())
