"""Tests for near-repeat detection on spatial grid edge cases. All incidents are synthetic."""

import random
from datetime import date, datetime
from functools import partial
from unittest.mock import patch

from blotter.reports import near_repeats
from blotter.reports.expected_sql import NEAR_REPEAT_RATES
from blotter.reports.queries import near_repeat_rates
from tests.archives import write_archive
from tests.helpers import assert_matches_sql, to_multiset, create_df, get_physical_plan

INCIDENTS_SCHEMA = (
    "borough string, crime string, month date, longitude double, latitude double"
)
MAY, JUNE, AUGUST = (date(2023, month, 1) for month in (5, 6, 8))


def test_handles_poles_antimeridian_and_clusters_just_outside_radius(
    spark, tmp_path, join_route
):
    random_offset = partial(random.Random(3).uniform, 0)
    point_generators = {
        "town": lambda month_index: (random_offset(0.05), 52 + random_offset(0.03)),
        "pole": lambda month_index: (
            random_offset(360) - 180,
            90 - random_offset(0.03),
        ),
        "line": lambda month_index: (
            (180 - random_offset(0.003)) * (-1) ** month_index,
            random_offset(0.1),
        ),
        "crowds": lambda month_index: (
            10 + random_offset(0.0007),
            0.0021 * month_index + random_offset(0.0007),
        ),
    }
    rows = [
        dict(
            zip(("longitude", "latitude"), generate_point(month_index)),
            month=month,
            lsoa_name=f"{name} 001A",
        )
        for name, generate_point in point_generators.items()
        for month_index, month in enumerate(
            [date(2022, 12, 31), date(2023, 1, 1), date(2023, 3, 1)]
        )
        for _ in range(80)
    ]
    common_fields = {
        "crime_type": "Theft",
        "last_outcome_category": "Closed",
        "landed_at": datetime.min,
    }
    feed = [
        row | common_fields | {"record_id": record_id}
        for record_id, row in enumerate(rows + rows[::7])
    ]
    archive = write_archive(tmp_path, street_feed=feed)
    rates_df = near_repeat_rates(spark, archive)
    assert_matches_sql(rates_df, archive, NEAR_REPEAT_RATES)
    assert all(0.05 < row.rate < 0.3 for row in rates_df.collect())


def test_handles_nulls_duplicates_and_points_in_multiple_boroughs(spark, join_route):
    rows = [
        *[(borough, "Theft", MAY, 0.0, 52.0) for borough in ("A", "B", None)],
        *[(borough, "Theft", JUNE, -0.0, 52.0) for borough in ("A", "A", None)],
        *[(borough, "Theft", JUNE, 0.0, 52.001) for borough in ("B", "B", None)],
        ("A", "Theft", AUGUST, 0.0, 52.0),
        ("A", "Drugs", JUNE, 0.0, 52.0),
        ("A", None, JUNE, 0.0, 52.0),
        ("A", "Theft", None, 0.0, 52.0),
        *[
            ("A", "Theft", JUNE, 0.0, latitude)
            for latitude in (None, 0.0, float("nan"))
        ],
    ]
    assert to_multiset(
        near_repeats.compute_near_repeat_rates(create_df(spark, INCIDENTS_SCHEMA, rows))
    ) == to_multiset(
        [
            ("A", "Theft", 4, 2, 2, 1 / 2),
            ("B", "Theft", 3, 2, 0, 2 / 3),
            (None, "Theft", 3, 2, 1, 2 / 3),
            ("A", "Drugs", 1, 0, 0, 0.0),
        ]
    )


def test_plan_limits_block_fan_out_and_avoids_rejoining_sites(spark):
    random_offset = partial(random.Random(5).uniform, 0)
    rows = [
        ("A", "Theft", month, random_offset(1), 52 + random_offset(1))
        for month in (MAY, JUNE) * 200
    ]
    with patch.object(
        near_repeats, "lookup_join", wraps=near_repeats.lookup_join
    ) as lookup_spy:
        rates_df = near_repeats.compute_near_repeat_rates(
            create_df(spark, INCIDENTS_SCHEMA, rows)
        )
    probe_df, blocks_df, _ = lookup_spy.call_args.args
    assert probe_df.count() < 3 * len(rows)
    assert [
        get_physical_plan(df).count(") Exchange") for df in (probe_df, blocks_df)
    ] == [0, 1]
    assert "LeftOuter" not in get_physical_plan(rates_df)
