"""Predict the borough from coordinates for records that have no area name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import has_usable_coordinates, grid_cell
from blotter.models.backoff import BackoffClassifier, BackoffLevel
from blotter.models.scoring import Evaluation, accuracy_scores, evaluate
from blotter.tables.versioned import VersionedTable

# The finest cells are about 1.4 km high. Each coarser grid level doubles the side of a cell.
_CELLS_PER_DEGREE = 80
_GRID_LEVELS = 6
_CELL_COLUMNS = ("cell_x", "cell_y")


def train_borough_model(df: DataFrame, model_table: VersionedTable) -> None:
    """Train on rows with a ``borough`` and usable coordinates, and save to ``model_table``."""
    train_df = _add_grid_cells(df.where(F.col("borough").isNotNull()))
    model_table.overwrite(_build_classifier().fit(train_df, "borough"))


def predict_boroughs(df: DataFrame, model_table: VersionedTable) -> DataFrame:
    """Add ``predicted_borough`` from coordinates alone, dropping rows where they are unusable."""
    predictions = _build_classifier().predict(model_table.read(), _add_grid_cells(df))
    return predictions.select(
        *df.columns, F.col("prediction").alias("predicted_borough")
    )


def backtest_boroughs(
    df: DataFrame, model_table: VersionedTable, cutoff: date
) -> Evaluation:
    """Train on rows that landed before ``cutoff``, then predict later and unlabelled rows."""
    is_training = (F.to_date("landed_at") < cutoff) & F.col("borough").isNotNull()
    train_borough_model(df.where(is_training), model_table)
    predictions = predict_boroughs(df.where(~is_training), model_table)
    scores = accuracy_scores("predicted_borough", F.col("borough"))
    return evaluate("borough model", predictions, **scores)


def _add_grid_cells(df: DataFrame) -> DataFrame:
    return df.where(has_usable_coordinates()).select("*", *grid_cell(_CELLS_PER_DEGREE))


def _build_classifier() -> BackoffClassifier:
    """Build a quadtree classifier that uses the smallest cell with a clearly dominant borough."""
    levels = [
        BackoffLevel(
            [F.shiftright(axis, shift).alias(axis) for axis in _CELL_COLUMNS], lead=1.0
        )
        for shift in reversed(range(_GRID_LEVELS))
    ]
    return BackoffClassifier(_CELL_COLUMNS, levels)
