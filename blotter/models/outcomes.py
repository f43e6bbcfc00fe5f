"""Predict the most likely outcome of an incident."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.models.backoff import BackoffClassifier, BackoffLevel
from blotter.models.scoring import Evaluation, accuracy_scores, evaluate
from blotter.scratch import persisted
from blotter.street import OPEN_OUTCOME
from blotter.tables.versioned import VersionedTable

FEATURES = ("crime", "force_area", "borough")

# Crime type is the strongest predictor. Force and borough override it only on strong evidence.
_CLASSIFIER = BackoffClassifier(
    FEATURES,
    [
        BackoffLevel(FEATURES[:1]),
        BackoffLevel(FEATURES[:2], lead=2.5),
        BackoffLevel(FEATURES, lead=4.0),
    ],
)


def train_outcome_model(incidents: DataFrame, model_table: VersionedTable) -> None:
    """Train on incidents with a decided outcome and save a new version of ``model_table``."""
    model_table.overwrite(
        _CLASSIFIER.fit(incidents.where(_is_decided()), "latest_outcome")
    )


def predict_outcomes(incidents: DataFrame, model_table: VersionedTable) -> DataFrame:
    """Add ``predicted_outcome`` and its ``probability`` to silver rows."""
    predictions = _CLASSIFIER.predict(model_table.read(), incidents)
    return predictions.withColumnRenamed("prediction", "predicted_outcome")


def backtest_outcomes(
    incidents: DataFrame, model_table: VersionedTable, cutoff: date
) -> Evaluation:
    """Train on offences before ``cutoff``, predict later ones, and score on decided outcomes."""
    scores = accuracy_scores(
        "predicted_outcome", F.when(_is_decided(), F.col("latest_outcome"))
    )
    with persisted(incidents):
        train_outcome_model(incidents.where(F.col("month") < cutoff), model_table)
        predictions = predict_outcomes(
            incidents.where(F.col("month") >= cutoff), model_table
        )
        return evaluate("outcome model", predictions, **scores)


def _is_decided() -> Column:
    return F.col("latest_outcome") != OPEN_OUTCOME
