"""Spatial reports: an incident density grid and hotspots that can cross borough boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import has_usable_coordinates, grid_cell
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise, materialise_measured

_CELL_KEYS = ["cell_x", "cell_y"]


def build_density_grid(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return the incident ``count`` and most frequent non-null crime per non-empty grid cell."""
    crime_counts = (
        incidents.where(has_usable_coordinates())
        .groupBy(*grid_cell(cells_per_degree), "crime")
        .agg(F.count("*").alias("rows"))
    )
    has_crime = F.col("crime").isNotNull()
    top_crime_sort_key = F.when(has_crime, F.struct(-F.col("rows"), "crime"))
    return crime_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("rows").alias("count"),
        F.min_by("crime", top_crime_sort_key).alias("top_crime"),
        F.max(F.when(has_crime, F.col("rows")).otherwise(0)).alias("top_crime_count"),
    )


def find_hotspots(
    incidents: DataFrame, cells_per_degree: int = 100, min_density_ratio: int = 2
) -> DataFrame:
    """Return cells with at least ``min_density_ratio`` times the mean count, grouped into regions.

    A region is a connected component of cells that share an edge or corner. Each row includes its
    region's minimum cell (``region_x``, ``region_y``) and the region's totals.
    """
    cells, totals = materialise_measured(
        incidents.where(has_usable_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .count(),
        cells=F.count("*"),
        incidents=F.sum("count"),
    )
    scaled_count = F.col("count").cast("decimal(19)") * totals["cells"]
    regions = label_regions(
        cells.where(scaled_count >= min_density_ratio * (totals["incidents"] or 0))
    )
    min_cell = F.min(F.struct(*_CELL_KEYS))
    region_stats = regions.groupBy("region").agg(
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("count").alias("region_incidents"),
    )
    return lookup_join(regions, region_stats, ["region"]).drop("region")


def label_regions(cells: DataFrame) -> DataFrame:
    """Add a ``region`` ID that identifies each cell's connected component.

    Adjacent cells in each grid row are first merged into strips. This gives a much smaller graph,
    with strips as nodes and edges between adjacent strips in consecutive grid rows.
    """
    grid_row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    # Gaps and islands: x minus the row number is constant within a strip, so it identifies the strip.
    offset = F.col("cell_x") - F.row_number().over(grid_row_window)
    strips = materialise(
        cells.withColumn("node", F.col("cell_y").cast("long") * 2**32 + offset)
    )
    cells_above = strips.select(
        F.col("node").alias("a"),
        F.explode(F.sequence(F.col("cell_x") - 1, F.col("cell_x") + 1)).alias("cell_x"),
        (F.col("cell_y") + 1).alias("cell_y"),
    )
    edges = cells_above.join(
        strips.select(*_CELL_KEYS, F.col("node").alias("b")), _CELL_KEYS
    )
    return strips.join(connected_components(edges), "node", "left").select(
        *cells.columns, F.coalesce("component", "node").alias("region")
    )
