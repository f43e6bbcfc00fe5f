"""Cluster incident locations into zones using k-means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import has_usable_coordinates, grid_cell
from blotter.operators.stacking import create_literal_df
from blotter.scratch import materialise, persisted

# Approximate length of a degree of longitude relative to a degree of latitude in Britain.
_LONGITUDE_SCALE = 0.6
_SEED_CELLS_PER_DEGREE = 10

_ZONE_COLUMNS = "zone int, longitude double, latitude double, count long"

Centre = tuple[float, float]


def find_zones(
    df: DataFrame, num_zones: int = 20, num_iterations: int = 10
) -> DataFrame:
    """Return each ``zone`` with its centre (``longitude``, ``latitude``) and row ``count``.

    Centres are initialised to the centroids of the densest grid cells, so results are reproducible.
    Rows with identical coordinates are aggregated into one weighted point. Each iteration scans
    those points once and shuffles only the partial sums per zone.
    """
    weighted_points = (
        df.where(has_usable_coordinates()).groupBy("longitude", "latitude").count()
    )
    with persisted(materialise(weighted_points)) as points:
        centres = _initialise_centres(points, num_zones)
        if not centres:
            return create_literal_df(df.sparkSession, _ZONE_COLUMNS)
        for _ in range(num_iterations - 1):
            for mean in _compute_weighted_means(
                points, _nearest_zone(centres)
            ).collect():
                centres[mean.zone - 1] = (mean.longitude, mean.latitude)
        return materialise(
            _with_empty_zones(
                _compute_weighted_means(points, _nearest_zone(centres)), centres
            )
        )


def _initialise_centres(points: DataFrame, num_zones: int) -> list[Centre]:
    cells = _compute_weighted_means(points, *grid_cell(_SEED_CELLS_PER_DEGREE))
    densest_cells = cells.orderBy(F.desc("count"), "cell_x", "cell_y").take(num_zones)
    return [(cell.longitude, cell.latitude) for cell in densest_cells]


def _compute_weighted_means(points: DataFrame, *group_cols: Column) -> DataFrame:
    total_weight = F.sum("count")
    return points.groupBy(*group_cols).agg(
        (F.sum(F.col("longitude") * F.col("count")) / total_weight).alias("longitude"),
        (F.sum(F.col("latitude") * F.col("count")) / total_weight).alias("latitude"),
        total_weight.alias("count"),
    )


def _nearest_zone(centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of the nearest centre, breaking ties by lowest index."""
    squared_distances = ", ".join(
        f"pow((longitude - {x!r}D) * {_LONGITUDE_SCALE}D, 2) + pow(latitude - {y!r}D, 2)"
        for x, y in centres
    )
    distances = F.expr(f"array({squared_distances})")
    return F.array_position(distances, F.array_min(distances)).cast("int").alias("zone")


def _with_empty_zones(means: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add zones with no assigned points, keeping their previous centres."""
    default_rows = [(zone, *centre, 0) for zone, centre in enumerate(centres, start=1)]
    defaults_df = create_literal_df(means.sparkSession, _ZONE_COLUMNS, default_rows)
    centre_expr = F.max_by(F.struct("longitude", "latitude", "count"), "count").alias(
        "centre"
    )
    return (
        means.unionByName(defaults_df)
        .groupBy("zone")
        .agg(centre_expr)
        .select("zone", "centre.*")
    )
