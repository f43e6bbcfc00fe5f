"""Prefix filtering to find all cross-group candidates for a set similarity join without comparing all pairs.

When each set's shingles are sorted by ascending frequency, similar sets must have overlapping prefixes
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008).
Documents that share only boilerplate have prefixes of unique shingles, so they are never paired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import Materialiser
from blotter.operators.hot_keys import HotKeys
from blotter.operators.joins import ShuffleJoin, lookup_join

# Each shingle is salted into enough join keys to have about this many documents per key.
_DOCS_PER_KEY = 256


def find_cross_group_candidates(
    shingle_sets: DataFrame, min_percent: int, store: Materialiser
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` from rows of ``doc_id``, ``shingles`` and ``group``.

    The result includes every cross-group pair with a Jaccard similarity of at least ``min_percent``.
    """
    prefixes = store(_build_prefixes(shingle_sets, min_percent))
    group_stats = prefixes.groupBy("shingle", "group").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("rest").alias("rest"),
    )
    cross_group_shingles = (
        group_stats.groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("holders", "group"))["group"].alias("main_group"),
            F.ceil(F.sum("holders") / _DOCS_PER_KEY).alias("salts"),
            F.min("size").alias("least_size"),
            F.max("rest").alias("most_rest"),
        )
        .where(F.col("groups") > 1)
    )
    candidates = lookup_join(prefixes, cross_group_shingles, ["shingle"]).where(
        _meets_jaccard_threshold(
            F.least("rest", "most_rest"),
            F.col("size") + F.col("least_size"),
            min_percent,
        )
    )
    # Every cross-group pair has a member outside the shingle's largest group, so that group needs no self-join.
    replicated = candidates.where(F.col("group") != F.col("main_group")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted = candidates.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts")))
    total_size = F.col("x.size") + F.col("y.size")
    # A pair only needs to be emitted for its first shared shingle.
    already_paired = F.coalesce(
        F.col("x.previous") == F.col("y.previous"), F.lit(False)
    )
    return (
        replicated.alias("x")
        .join(salted.alias("y").hint("merge"), ["shingle", "salt"])
        .where(
            (F.col("x.group") < F.col("y.group"))
            | (F.col("y.group") == F.col("y.main_group"))
        )
        .where(
            _meets_jaccard_threshold(
                F.least("x.rest", "y.rest"), total_size, min_percent
            )
            & ~already_paired
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return (100 + min_percent) * overlap >= min_percent * total_size


def _build_prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest shared with a similar set in another group.

    ``rest`` counts the set's shingles from that position onward, giving an upper bound on the overlap.
    Shingles found in only one group cannot be part of a cross-group overlap and are dropped up front.
    """
    size = F.size("shingles").cast("long").alias("size")
    doc_shingles = shingle_sets.select("doc_id", "group", size, "shingles").select(
        "doc_id", "group", "size", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = (
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("contested"),
        )
        .where("contested")
        .drop("contested")
    )

    def build_entry(shingle: Column, rank: Column) -> Column:
        previous = F.get("ranked", rank - 1)["shingle"]
        return F.struct(
            shingle.alias("shingle"), rank.alias("rank"), previous.alias("previous")
        )

    max_prefix_rank = F.size("ranked") - F.ceil(F.col("size") * min_percent / 100)
    # The frequency table grows with the text, so it is not worth materialising and sizing for a broadcast.
    return (
        ShuffleJoin(HotKeys.find(doc_shingles, ["shingle"]))
        .join(doc_shingles, doc_frequencies, ["shingle"], "inner")
        .groupBy("doc_id", "group", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        .where(max_prefix_rank >= 0)
        .withColumn("contested", F.size("ranked").cast("long"))
        .select(
            "*",
            F.inline(
                F.transform(
                    F.slice("ranked.shingle", 1, max_prefix_rank + 1), build_entry
                )
            ),
        )
        .withColumn("rest", F.col("contested") - F.col("rank"))
        .select("shingle", "previous", "doc_id", "group", "size", "rest")
    )
