"""A backoff classifier that predicts from the most specific group with a clearly dominant label.

Training examples are grouped at several levels, from one global group down to fine-grained feature
combinations. A row gets the most frequent label of its most specific group in which that label has
a significant margin, so null and unseen features fall back to a broader group. Training is a single
counting pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join


@dataclass(frozen=True)
class BackoffLevel:
    """A grouping level, defined by expressions over the classifier's feature columns.

    A group is used only if its most frequent label leads the runner-up by at least ``lead``
    standard deviations, under the null hypothesis that the two are equally likely.
    """

    groups: Sequence[Column | str]
    lead: float = 0.0


@dataclass(frozen=True)
class BackoffClassifier:
    """Predicts from the ``features`` columns, using ``levels`` ordered from coarse to fine."""

    features: Sequence[str]
    levels: Sequence[BackoffLevel]

    def fit(self, examples: DataFrame, label_col: str) -> DataFrame:
        """Return ``level``, ``group``, ``prediction`` and ``probability`` per significant group."""
        label_counts = (
            examples.groupBy(*self.features, F.col(label_col).alias("prediction"))
            .count()
            .select(F.inline(self._groups()), "prediction", "count")
            .groupBy("level", "group", "lead", "prediction")
            .agg(F.sum("count").alias("votes"))
        )
        group_window = Window.partitionBy("level", "group")
        rank_window = group_window.orderBy(F.desc("votes"), "prediction")
        ranked = label_counts.withColumns(
            {
                "place": F.row_number().over(rank_window),
                "runner_up": F.lead("votes", default=0).over(rank_window),
                # Laplace smoothing prevents a small single-label group from getting probability 1.
                "probability": (F.col("votes") + 1)
                / (F.sum("votes").over(group_window) + 2),
            }
        )
        top_votes = F.col("votes")
        runner_up_votes = F.col("runner_up")
        is_significant = top_votes - runner_up_votes >= F.col("lead") * F.sqrt(
            top_votes + runner_up_votes
        )
        significant_groups = ranked.where((F.col("place") == 1) & is_significant)
        return significant_groups.select("level", "group", "prediction", "probability")

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, which are null only if the model is empty.

        Each distinct combination of features is looked up once, however many rows share it.
        """
        keyed = df.withColumn("_features", F.struct(*self.features))
        distinct_features = (
            keyed.select("_features").distinct().select("_features", "_features.*")
        )
        candidates = distinct_features.select("_features", F.inline(self._groups()))
        predictions = (
            lookup_join(candidates, model, ["level", "group"])
            .groupBy("_features")
            .agg(
                F.max_by(F.struct("prediction", "probability"), "level").alias(
                    "_answer"
                )
            )
        )
        return lookup_join(keyed, predictions, ["_features"], "left").select(
            *df.columns, "_answer.*"
        )

    def _groups(self) -> Column:
        """Build an array of a row's groups at every level, starting with the global level 0."""
        global_level = BackoffLevel([F.lit("all")])
        return F.array(
            *(
                F.struct(
                    F.lit(level_idx).alias("level"),
                    F.to_json(F.struct(*level.groups)).alias("group"),
                    F.lit(float(level.lead)).alias("lead"),
                )
                for level_idx, level in enumerate([global_level, *self.levels])
            )
        )
