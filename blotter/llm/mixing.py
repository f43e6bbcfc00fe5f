"""Mixing sources to target weights by capped water-filling, with built-in functions only.

Sources share a budget of words by weight. One that would need more than ``max_epochs`` passes is
clamped there, and its excess goes to the others by weight, until no source is above its cap. Each
document is then taken once per whole epoch of its source. For the fraction that remains, documents
are taken in a seeded order for as long as that brings the source nearer to its target, so that a
source misses it by half a document at most. No text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import uniform_draw, word_count
from blotter.llm.frames import pack_rows
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise, materialise_measured


@dataclass(frozen=True)
class MixtureConfig:
    """The mix has ``share`` times the corpus's words, and no document over ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mixture(
    docs: DataFrame, weights: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Say how often the mix takes each document; ``weights`` has ``source`` and ``weight``.

    Returns ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken``, ``source`` and ``copies``. Null is a source like any other. A source without words or
    without a positive weight gives nothing, and if the caps cannot fill the budget, the mix stays
    below it. Rows equal in id and text all count, and are taken or left together.
    """
    sizes = _compute_document_sizes(docs, recipe)
    return lookup_join(
        sizes, _compute_source_quotas(sizes, weights, recipe), ["key"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _copy_count()).alias("taken"),
        "key.source",
        _copy_count().alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """The rows of ``docs``, each as often as planned, with ``epoch`` set to 0, 1, and so on."""
    draw = uniform_draw(recipe.seed, "row.doc_id", "row.text")
    rows = pack_rows(docs, _source_key()).withColumn("draw", draw)
    return (
        lookup_join(
            rows,
            _compute_source_quotas(
                _compute_document_sizes(docs, recipe), weights, recipe
            ),
            ["key"],
        )
        .where(_copy_count() > 0)
        .select(
            "row", F.explode(F.sequence(F.lit(0), _copy_count() - 1)).alias("epoch")
        )
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Give the sources, by code point and with null last, the weights of ``cycle`` in turn.

    Like any table of weights, this has one row per source. Only those rows meet in one task.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(each) for each in cycle]), place % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def _source_key() -> Column:
    """The source within a struct, where null joins with null."""
    return F.struct(F.col("source").alias("source"))


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _compute_document_sizes(docs: DataFrame, recipe: MixtureConfig) -> DataFrame:
    return materialise(
        docs.select(
            "doc_id",
            _source_key().alias("key"),
            word_count(F.col("text")).alias("size"),
            uniform_draw(recipe.seed, "doc_id", "text").alias("draw"),
        )
    )


def _compute_source_quotas(
    sizes: DataFrame, weights: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Per source: its size and target, its whole ``epochs``, and the last draw of the fraction."""
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources, measured = materialise_measured(
        sizes.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("slices"),
        )
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))),
        words=F.zeroifnull(F.sum("source_size")),
    )
    cap = F.col("source_size") * float(recipe.max_epochs)
    level = _solve_words_per_weight(sources, cap, recipe.share * measured["words"])
    targets = (
        sources.withColumn("target", F.least(cap, F.col("weight") * level))
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    quotas = targets.join(_compute_sampling_thresholds(sizes, targets), "key", "left")
    return quotas.select("key", "source_size", "target", "epochs", "last_draw")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """The words per unit of weight at which no further source has to be clamped."""
    level, clamped_before = 0.0, None
    while True:
        clamped = F.col("weight") * level > cap
        n_clamped, clamped_words, free_weight = sources.agg(
            F.count_if(clamped),
            F.zeroifnull(F.sum(F.when(clamped, cap))),
            F.sum(F.when(~clamped, F.col("weight"))),
        ).first()
        if n_clamped == clamped_before or not free_weight:
            return level
        level = max(level, (budget - clamped_words) / free_weight)
        clamped_before = n_clamped


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The draw up to which each source's documents fill the ``room`` after its whole epochs.

    A source of n documents is cut into about sqrt(n) slices by draw. One running sum over the
    slices finds that in which the room ends, and one over that slice finds the document.
    """
    sliced = lookup_join(
        sizes, targets.select("key", "slices", "room"), ["key"]
    ).withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    before = F.sum("size").over(Window.partitionBy("key").orderBy("slice")) - F.col(
        "size"
    )
    last_slices = (
        sliced.groupBy("key", "room", "slice")
        .agg(F.sum("size").alias("size"))
        .withColumn("left", F.col("room") - before)
        .where((F.col("left") > 0) & (F.col("left") <= F.col("size")))
        .select("key", "slice", "left")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("size") / 2
    )
    reached = F.when(midpoint < F.col("left"), F.col("draw")).otherwise(
        F.col("slice_start")
    )
    return (
        lookup_join(sliced, last_slices, ["key", "slice"])
        .groupBy(
            "key",
            "left",
            "draw",
            (F.col("slice") / F.col("slices")).alias("slice_start"),
        )
        .agg(F.sum("size").alias("size"))
        .withColumn("reached", reached)
        .groupBy("key")
        .agg(F.max("reached").alias("last_draw"))
    )
