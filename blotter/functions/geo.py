"""Coordinate validation and grid binning for ``longitude`` and ``latitude`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_usable_coordinates() -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder; never null."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    not_null = longitude.isNotNull() & latitude.isNotNull()
    return not_null & in_range & ((longitude != 0) | (latitude != 0))


def grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of a valid point on a square grid."""
    return (
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
    )
