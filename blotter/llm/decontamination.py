"""Detect benchmark contamination, including reordered matches, using greedy string tiling.

A *seed* is an n-gram of ``min_match`` words. Documents are prefiltered with a fixed-size Bloom
filter and joined to benchmark items on their seeds. Tiles consist of shared seeds, so these give
an upper bound on a pair's coverage, and only pairs that can reach the threshold are tiled. Tiling
needs only a document's seed positions, so its text is read once and never joined to an item.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import as_bytes, map_texts, use_small_arrow_batches
from blotter.llm.frames import (
    join_by_document_key,
    document_key,
    select_keyed_texts,
    pack_rows,
)
from blotter.llm.hashing import (
    ALPHANUMERIC_LOWER_TABLE,
    Ragged,
    hash_ngrams,
    hash_words,
)
from blotter.llm.sieve import build_bloom_filter
from blotter.llm.tiling import tiles_from_seeds
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise

_TILES_SCHEMA = "tiles array<struct<start: long, item_start: long, length: long>>"

# A seed's benchmark occurrences are split across index rows, with roughly this many per row.
_OCCURRENCES_PER_ROW = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tiles of at least ``min_match`` words must cover ``min_coverage`` of the item and at least
    ``min_words`` words (or the whole item, if shorter). A single tile of ``long_match`` words also
    qualifies. Seeds that generate more than ``common_seed_pairs`` pairs are excluded from the join
    when doing so cannot lose a match.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    long_match: int = 13
    common_seed_pairs: int = 10_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check every document against every item in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id`` and ``contaminated``, plus the ``item_id`` and ``tiles`` (zero-based word
    offsets) of the matching item with the highest ``coverage``. Ties go to the smallest id. Clean
    documents, including those without text, have a coverage of 0 and no tiles. ASCII case and
    punctuation are ignored. Items that are null or shorter than ``min_match`` never match.
    """
    items = _prepare_benchmark_items(benchmark, overlap)
    doc_seeds = _extract_document_seeds(docs, items, overlap)
    return join_by_document_key(
        doc_seeds.select("key"), _find_best_matches(doc_seeds, items, overlap), "key"
    ).select(
        "key.doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.zeroifnull("coverage").alias("coverage"),
        "item_id",
        F.coalesce("tiles", F.array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag."""
    items = _prepare_benchmark_items(benchmark, overlap)
    contaminated = _find_best_matches(
        _extract_document_seeds(docs, items, overlap), items, overlap
    ).select("key")
    return join_by_document_key(
        pack_rows(docs, document_key()), contaminated, "key", "left_anti"
    ).select("row.*")


def _find_best_matches(
    doc_seeds: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``key``, ``item_id``, ``coverage`` and ``tiles`` for each contaminated document."""
    hits = _find_shared_seeds(
        _find_candidate_pairs(doc_seeds, items, overlap), doc_seeds, items
    )
    tiled_pairs = _compute_tiles(
        lookup_join(hits, items.drop("seeds"), ["item"]), overlap
    )

    lengths = F.col("tiles.length")
    n_covered = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    return (
        tiled_pairs.where(
            (n_covered >= _required_word_count(overlap))
            | (F.array_max(lengths) >= overlap.long_match)
        )
        .withColumn("coverage", n_covered / F.col("n_words"))
        .groupBy("key")
        .agg(best_match.alias("best"))
        .select("key", "best.item_id", "best.coverage", "best.tiles")
    )


def _required_word_count(overlap: OverlapConfig) -> Column:
    """Return the minimum number of an item's words that tiles must cover."""
    coverage_words = F.ceil(F.round(F.col("n_words") * overlap.min_coverage, 9))
    return F.greatest(coverage_words, F.least("n_words", F.lit(overlap.min_words)))


def _hash_batch_words(batch: pa.Array) -> Ragged:
    return hash_words(as_bytes(batch), ALPHANUMERIC_LOWER_TABLE)


def _compute_tiles(pairs: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Replace each pair's ``hits`` and item ``wording`` with the ``tiles`` computed from them."""

    def tile_batch(item_texts: pa.Array, hits: pa.Array) -> list:
        hit_arrays = (
            [field.to_numpy() for field in pair_hits.values.flatten()]
            for pair_hits in hits
        )
        inputs = zip(hit_arrays, _hash_batch_words(item_texts))
        return [
            [
                tiles_from_seeds(*arrays, item_words, overlap.min_match)
                for arrays, item_words in inputs
            ]
        ]

    return map_texts(pairs, tile_batch, _TILES_SCHEMA, reads=("wording", "hits"))


def _prepare_benchmark_items(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Deduplicate the benchmark by text and add ``item``, ``wording``, ``n_words`` and ``seeds``."""

    def hash_batch(batch: pa.Array) -> list:
        words = _hash_batch_words(batch)
        return [words.counts, hash_ngrams(words, overlap.min_match).to_arrow()]

    distinct_texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    keyed_texts = distinct_texts.withColumns(
        {"item": F.xxhash64("text"), "wording": F.col("text")}
    )
    return materialise(
        map_texts(keyed_texts, hash_batch, "n_words long, seeds array<long>")
    )


def _extract_document_seeds(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document's ``key``, its Bloom-filtered ``seeds`` and their ``positions``."""
    bloom_filter = build_bloom_filter(
        items.select(F.explode("seeds").alias("seed")), "seed"
    )

    def extract_seeds(batch: pa.Array) -> list:
        seeds = hash_ngrams(_hash_batch_words(batch), overlap.min_match)
        mask = bloom_filter.passes(seeds.values)
        return [seeds.where(mask).to_arrow(), seeds.positions(mask).to_arrow()]

    schema = "seeds array<long>, positions array<long>"
    with use_small_arrow_batches(docs.sparkSession):
        return materialise(map_texts(select_keyed_texts(docs), extract_seeds, schema))


def _find_shared_seeds(
    pairs: DataFrame, doc_seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each pair's ``hits``: every position of a shared seed, with its first item offset."""
    candidate_seeds = (
        lookup_join(pairs, items.select("item", "seeds"), ["item"])
        .select("key", "item", F.posexplode("seeds").alias("offset", "seed"))
        .groupBy("key", "item", "seed")
        .agg(F.min("offset").alias("offset"))
    )
    return (
        doc_seeds.select(
            "key",
            F.inline(F.arrays_zip("seeds", "positions")).alias("seed", "position"),
        )
        .join(candidate_seeds.hint("merge"), ["key", "seed"])
        .groupBy("key", "item")
        .agg(F.collect_set(F.struct("position", "offset")).alias("hits"))
    )


def _find_candidate_pairs(
    doc_seeds: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could meet the match threshold."""
    required_words = (
        F.least(_required_word_count(overlap), F.lit(overlap.long_match))
        .cast("int")
        .alias("needed")
    )
    item_seeds = items.select(
        "item", required_words, F.posexplode("seeds").alias("offset", "seed")
    )
    distinct_seeds = doc_seeds.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    word_offsets = F.flatten(
        F.transform(
            F.collect_set("offset"), lambda offset: _covered_offsets(offset, overlap)
        )
    )
    return (
        _join_on_seed(
            distinct_seeds,
            materialise(_prune_frequent_seeds(item_seeds, distinct_seeds, overlap)),
        )
        .groupBy("key", "item", "needed")
        .agg(F.size(F.array_distinct(word_offsets)).alias("covered"))
        .where(F.col("covered") >= F.col("needed"))
        .select("key", "item")
    )


def _join_on_seed(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on the seed, handling hot keys in the documents, the items or both."""
    n_buckets = F.ceil(F.col("items") / _OCCURRENCES_PER_ROW)
    salt = F.pmod(F.xxhash64("item", "offset"), n_buckets).alias("part")
    occurrences = F.collect_list(F.struct("item", "offset", "needed")).alias("places")
    seed_index = item_seeds.groupBy("seed", salt).agg(occurrences)
    buckets_per_seed = item_seeds.select("seed", n_buckets.alias("parts")).distinct()
    salted_doc_seeds = lookup_join(doc_seeds, buckets_per_seed, ["seed"]).select(
        "key", "seed", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    return lookup_join(salted_doc_seeds, seed_index, ["seed", "part"]).select(
        "key", F.inline("places")
    )


def _covered_offsets(offset: Column, overlap: OverlapConfig) -> Column:
    return F.sequence(offset, offset + overlap.min_match - 1)


def _prune_frequent_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Drop each item's most frequent seeds (e.g. boilerplate) as long as they alone cannot match.

    Every document is assumed to contain the dropped seeds, which lowers the word count ``needed``
    from the remaining ones. ``items`` counts a seed's occurrences across all items.
    """
    item_counts = item_seeds.groupBy("seed").agg(F.count("*").alias("items"))
    seed_counts = doc_seeds.groupBy("seed").count().join(item_counts, "seed")
    pair_count = (F.col("count") * F.col("items")).alias("pairs")
    shared_seeds = lookup_join(
        item_seeds, seed_counts.select("seed", "items", pair_count), ["seed"]
    )
    pair_limit = F.greatest(
        F.element_at("loads", F.col("needed")), F.lit(overlap.common_seed_pairs)
    )
    n_assumed_covered = F.size(
        F.filter("loads", lambda n_pairs: n_pairs > F.col("limit"))
    )
    item_limits = (
        shared_seeds.withColumn(
            "word", F.explode(_covered_offsets(F.col("offset"), overlap))
        )
        .groupBy("item", "needed", "word")
        .agg(F.max("pairs").alias("pairs"))
        .groupBy("item", "needed")
        .agg(F.sort_array(F.collect_list("pairs"), asc=False).alias("loads"))
        .where(F.size("loads") >= F.col("needed"))
        .withColumn("limit", pair_limit)
        .select("item", "limit", (F.col("needed") - n_assumed_covered).alias("needed"))
    )
    seeds_with_limits = lookup_join(shared_seeds.drop("needed"), item_limits, ["item"])
    return seeds_with_limits.where(F.col("pairs") <= F.col("limit"))
