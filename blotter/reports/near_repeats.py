"""Near-repeat rates: how often the same crime type occurred nearby in the previous month.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling. They are indexed in a grid of cubes small enough that any two points in a cube are within
the search radius. Most sites can then be matched or pruned using only one sample point and the
bounding box of each cube, regardless of how many points it contains.

Cubes are grouped into blocks for lookup, and both are keyed by hash. Hash collisions only add
candidates and do not affect results, since a match requires a distance check against a real point.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import has_usable_coordinates
from blotter.functions.months import month_number
from blotter.operators.hot_keys import reduce_per_key
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise

_EARTH_RADIUS_METRES = 6_371_000

# A cube's side is half the search radius, so each site probes about two blocks on average. The
# Earth's surface intersects only a few hundred cubes per block, regardless of incident density.
_CUBES_PER_BLOCK = 16

_SITE_KEYS = ["crime", "month", "longitude", "latitude"]
_BLOCK_KEYS = ["crime", "month", "block"]
_AXES = ("x", "y", "z")


def compute_near_repeat_rates(
    incidents: DataFrame, radius_metres: float = 200
) -> DataFrame:
    """Return incident counts and near-repeat rates per ``borough`` and ``crime``.

    ``near_repeats`` counts incidents with another of the same crime type within ``radius_metres``
    in the previous calendar month, in any borough. ``same_point_repeats`` counts those with one at
    identical coordinates. ``rate`` is ``near_repeats / incidents``. Incidents without a month, a
    crime type or usable coordinates are excluded.
    """
    point_window = Window.partitionBy("crime", "longitude", "latitude").orderBy("month")
    counts = materialise(
        incidents.where(has_usable_coordinates())
        .dropna(subset=["month", "crime"])
        .withColumn("month", month_number("month"))
        .groupBy(*_SITE_KEYS, "borough")
        .count()
        .withColumn(
            "same_point", F.count("*").over(point_window.rangeBetween(-1, -1)) > 0
        )
    )
    prior_sites = counts.select(*_SITE_KEYS).withColumn("month", F.col("month") + 1)
    chord_length = (
        2 * _EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * _EARTH_RADIUS_METRES))
    )
    nearby_repeats = _find_near_repeat_sites(
        counts.where("NOT same_point").drop("same_point"), prior_sites, chord_length
    )
    same_point_repeats = F.sum(F.when(F.col("same_point"), F.col("count")).otherwise(0))
    return (
        counts.unionByName(
            nearby_repeats.withColumnRenamed("count", "moved"), allowMissingColumns=True
        )
        .groupBy("borough", "crime")
        .agg(
            F.sum("count").alias("incidents"),
            (same_point_repeats + F.zeroifnull(F.sum("moved"))).alias("near_repeats"),
            same_point_repeats.alias("same_point_repeats"),
        )
        .withColumn("rate", F.col("near_repeats") / F.col("incidents"))
    )


def _cartesian_coordinates() -> dict[str, Column]:
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    polar_axis_distance = _EARTH_RADIUS_METRES * F.cos(latitude)
    return {
        "x": polar_axis_distance * F.cos(longitude),
        "y": polar_axis_distance * F.sin(longitude),
        "z": _EARTH_RADIUS_METRES * F.sin(latitude),
    }


def _find_near_repeat_sites(
    sites: DataFrame, prior_sites: DataFrame, reach: float
) -> DataFrame:
    """Return distinct sites within distance ``reach`` of a prior site, joined on crime and month.

    Extra columns in ``sites`` are preserved. Cartesian coordinates are recomputed from longitude
    and latitude after the shuffle by block, which is cheaper than shuffling them.
    """

    def cube_index(axis: str, offset: int = 0) -> Column:
        return F.floor(F.col(axis) / (reach / 2)) + offset

    def block_hash(offsets: tuple[int, ...]) -> Column:
        return F.hash(
            *(
                F.floor(cube_index(*axis_offset) / _CUBES_PER_BLOCK)
                for axis_offset in zip(_AXES, offsets)
            )
        )

    def is_within_radius(min_corner: str, max_corner: str) -> Column:
        """Check whether a site is within distance ``reach`` of the given bounding box."""
        nearest = (
            F.greatest(f"{min_corner}.{axis}", F.least(axis, f"{max_corner}.{axis}"))
            for axis in _AXES
        )
        return (
            sum((coord - F.col(axis)) ** 2 for coord, axis in zip(nearest, _AXES))
            <= reach**2
        )

    def assign_cubes(df: DataFrame) -> DataFrame:
        cartesian_df = df.withColumns(_cartesian_coordinates())
        return cartesian_df.withColumns(
            {"cube": F.hash(*map(cube_index, _AXES)), "point": F.struct(*_AXES)}
        )

    def summarise_cubes(df: DataFrame) -> DataFrame:
        points = assign_cubes(df)
        cubes = points.groupBy(*_BLOCK_KEYS, "cube").agg(
            F.min("point").alias("sample"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        )
        return cubes.groupBy(*_BLOCK_KEYS).agg(
            F.collect_list(F.struct("cube", "sample", "low", "high")).alias("cubes")
        )

    prior_site_blocks = prior_sites.withColumns(_cartesian_coordinates()).select(
        *_SITE_KEYS, block_hash((0, 0, 0)).alias("block")
    )
    spatial_index = reduce_per_key(prior_site_blocks, _BLOCK_KEYS, summarise_cubes)
    corner_offsets = itertools.product((-2, 2), repeat=len(_AXES))
    nearby_blocks = F.explode(
        F.array_distinct(F.array(*map(block_hash, corner_offsets)))
    )
    probes = sites.withColumns(_cartesian_coordinates()).select(
        *sites.columns, nearby_blocks.alias("block")
    )
    has_sample_match = F.some(is_within_radius("sample", "sample")).alias("settled")
    candidates = materialise(
        lookup_join(probes, spatial_index, _BLOCK_KEYS)
        .withColumns(_cartesian_coordinates())
        .select(*sites.columns, *_AXES, F.inline("cubes"))
        .where(is_within_radius("low", "high"))
        .groupBy(*sites.columns)
        .agg(has_sample_match, F.collect_list("cube").alias("cubes"))
    )
    unresolved = candidates.where("NOT settled").withColumn("cube", F.explode("cubes"))
    join_key = F.struct("crime", "month", "cube")
    prior_points = assign_cubes(prior_sites).select(join_key.alias("place"), "point")
    join_condition = (join_key == F.col("place")) & is_within_radius("point", "point")
    point_matches = unresolved.withColumns(_cartesian_coordinates()).join(
        prior_points, join_condition, "left_semi"
    )
    sample_matches = candidates.where("settled").select(*sites.columns)
    return sample_matches.union(point_matches.select(*sites.columns).distinct())
