"""Evaluate model predictions on held-out data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.lineage import load_timestamp
from blotter.operators.stacking import create_literal_df
from blotter.scratch import materialise_measured
from blotter.tables.changes import append_compacting
from blotter.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's materialised ``predictions`` and its ``scores`` (None if no rows were scored)."""

    model: str
    predictions: DataFrame
    scores: Mapping[str, float | None]

    def report(self, warehouse: Warehouse) -> None:
        """Log the scores and append them to the ``model_scores`` table for drift monitoring."""
        logger.info("Held-out scores of the %s: %s", self.model, self.scores)
        rows = [(self.model, name, value) for name, value in self.scores.items()]
        scores_df = create_literal_df(
            warehouse.spark, "model string, score string, value double", rows
        )
        table = warehouse.table("models", "model_scores")
        append_compacting(table, scores_df.withColumn("timestamp", load_timestamp()))


def evaluate(
    model_name: str, predictions: DataFrame, **score_exprs: Column
) -> Evaluation:
    """Materialise ``predictions`` once and compute the named aggregates over them."""
    return Evaluation(model_name, *materialise_measured(predictions, **score_exprs))


def accuracy_scores(prediction_col: str, label: Column) -> dict[str, Column]:
    """Return ``checked_rows`` and ``accuracy`` aggregates over rows with a non-null ``label``."""
    is_correct = (F.col(prediction_col) == label).cast("int")
    return {"checked_rows": F.count(label), "accuracy": F.avg(is_correct)}
