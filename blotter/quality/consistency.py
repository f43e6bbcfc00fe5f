"""Consistency checks for values that conflict with other records in the same feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import has_usable_coordinates, grid_cell
from blotter.operators.joins import lookup_join
from blotter.plans.cleanse import extract_borough, drop_missing_outcomes

# Merges and reports match these fields exactly, so a spelling variant splits a group.
_MATCHED_FIELDS = (
    "crime_id",
    "falls_within",
    "lsoa_name",
    "crime_type",
    "last_outcome_category",
)

# An LSOA's position is estimated as the centre of the grid cell with the most of its rows.
_CELLS_PER_DEGREE = 10


def find_borough_conflicts(feed: DataFrame) -> DataFrame:
    """Return the LSOA and borough pairs where the borough is not the LSOA's most frequent one."""
    return _find_non_modal_values(
        _select_area_boroughs(feed).dropna(), "borough", within=["lsoa_code"]
    )


def correct_borough_counts(feed: DataFrame) -> DataFrame:
    """Count silver rows per borough after assigning each row to its LSOA's most frequent borough.

    This recovers rows whose LSOA name is missing, misspelt or outdated. ``count_before`` uses the
    names as delivered, and ``count`` is ``count_before - removed + added``.
    """
    modal_borough = F.min_by("borough", F.struct(-F.col("count"), "borough")).alias(
        "usual"
    )
    feed_counts = (
        _select_area_boroughs(feed).dropna().groupBy("lsoa_code", "borough").count()
    )
    silver_counts = (
        _select_area_boroughs(drop_missing_outcomes(feed))
        .groupBy("lsoa_code", "borough")
        .count()
    )
    corrected_borough = F.coalesce("usual", "borough")
    is_before = F.col("side") == "before"
    is_moved = F.col("moved")

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        silver_counts.join(
            feed_counts.groupBy("lsoa_code").agg(modal_borough), "lsoa_code", "left"
        )
        .select(
            "count",
            (~corrected_borough.eqNullSafe(F.col("borough"))).alias("moved"),
            F.col("borough").alias("before"),
            corrected_borough.alias("after"),
        )
        .unpivot(["count", "moved"], None, "side", "borough")
        .groupBy("borough")
        .agg(
            sum_counts_where(is_before).alias("count_before"),
            sum_counts_where(is_before & is_moved).alias("removed"),
            sum_counts_where(~is_before & is_moved).alias("added"),
            sum_counts_where(~is_before).alias("count"),
        )
    )


def find_spelling_variants(feed: DataFrame) -> DataFrame:
    """Return each field's values that differ from a more frequent one only in case or padding."""
    values_df = feed.unpivot([], list(_MATCHED_FIELDS), "field", "value").dropna()
    return _find_non_modal_values(
        values_df, "value", within=["field", F.lower(F.trim("value"))]
    )


def find_misplaced_points(feed: DataFrame, max_degrees: float = 0.5) -> DataFrame:
    """Return the records located more than ``max_degrees`` from their LSOA on either axis.

    ``fault`` is ``swapped`` if swapping longitude and latitude fixes the point, ``unusable`` if
    the coordinates are invalid, and ``distant`` otherwise.
    """
    points = feed.where(
        "lsoa_code IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"
    )

    def is_near(x: str, y: str) -> Column:
        offsets = F.abs(F.col(x) - F.col("area_x")), F.abs(F.col(y) - F.col("area_y"))
        return F.greatest(*offsets) <= max_degrees

    fault = (
        F.when(is_near("latitude", "longitude"), "swapped")
        .when(~has_usable_coordinates(), "unusable")
        .otherwise("distant")
    )
    return (
        lookup_join(points, _estimate_area_positions(points), ["lsoa_code"])
        .where(~is_near("longitude", "latitude"))
        .select("record_id", "lsoa_code", "longitude", "latitude", fault.alias("fault"))
    )


def _select_area_boroughs(feed: DataFrame) -> DataFrame:
    return feed.select("lsoa_code", extract_borough("lsoa_name").alias("borough"))


def _find_non_modal_values(
    df: DataFrame, column: str, within: Sequence[Column | str]
) -> DataFrame:
    """Count identical rows and keep those whose ``column`` is not the mode of its ``within`` group.

    Adds ``row_count``, ``usual_<column>`` and ``usual_rows``. Ties go to the smallest value.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
    frequency_window = Window.partitionBy(*within).orderBy(F.desc("row_count"), column)
    mode_columns = {
        f"usual_{column}": F.first(column).over(frequency_window),
        "usual_rows": F.first("row_count").over(frequency_window),
    }
    return counts.withColumns(mode_columns).where(
        F.col(column) != F.col(f"usual_{column}")
    )


def _estimate_area_positions(points: DataFrame) -> DataFrame:
    valid_points = points.where(has_usable_coordinates())
    densest_cell = F.min(F.struct(-F.col("count"), "cell_x", "cell_y"))
    return (
        valid_points.groupBy("lsoa_code", *grid_cell(_CELLS_PER_DEGREE))
        .count()
        .groupBy("lsoa_code")
        .agg(
            ((densest_cell["cell_x"] + 0.5) / _CELLS_PER_DEGREE).alias("area_x"),
            ((densest_cell["cell_y"] + 0.5) / _CELLS_PER_DEGREE).alias("area_y"),
        )
    )
