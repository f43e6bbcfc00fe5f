"""Tests for the nowcast against a brute-force reference and totals from later deliveries."""

import math
from collections import Counter, defaultdict

import pytest

from blotter.models.expected_sql import FIRST_DELIVERIES
from blotter.models.nowcast import nowcast_counts
from blotter.models.queries import late_delivery_nowcast
from blotter.sources.archive import Archive
from tests.helpers import run_sql


def reference_nowcast(counts):
    """Map (force, month) to (delivered, completeness), given (force, month, delay, count) rows."""
    current_month = max(
        (month.year * 12 + month.month + delay for _, month, delay, _ in counts),
        default=0,
    )
    cells_by_force, results = defaultdict(list), {}
    for force, month, delay, incident_count in counts:
        cells_by_force[force].append(
            (
                month,
                current_month - month.year * 12 - month.month,
                delay,
                incident_count,
            )
        )
    for force, cells in cells_by_force.items():
        completion_ratios = {}
        for max_delay in {delay for _, _, delay, _ in cells}:
            observed = [
                (delay, n) for _, age, delay, n in cells if delay <= max_delay <= age
            ]
            prior_total = sum(n for delay, n in observed if delay < max_delay)
            completion_ratios[max_delay] = prior_total / sum(n for _, n in observed)
        for month, age, _, _ in cells:
            delivered = sum(n for cell_month, _, _, n in cells if cell_month == month)
            completeness = math.prod(
                ratio for delay, ratio in completion_ratios.items() if delay > age
            )
            results[force, month] = delivered, completeness
    return results


def test_nowcast_matches_reference(spark, archive):
    expected = reference_nowcast(run_sql(archive, FIRST_DELIVERIES).fetchall())
    actual = late_delivery_nowcast(spark, archive).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(expected))
    for row in actual:
        delivered, completeness = expected[row[:2]]
        estimated_total = delivered / completeness if completeness else None
        assert row[2:] == pytest.approx((delivered, completeness, estimated_total))


def test_nowcast_estimates_final_total_better_than_delivered_count(
    spark, sample_archive
):
    final_counts = Counter()
    for force, month, _, incident_count in run_sql(
        sample_archive, FIRST_DELIVERIES
    ).fetchall():
        final_counts[force, month] += incident_count
    snapshot_df = (
        Archive(spark, sample_archive)
        .feed()
        .where("to_date(landed_at) < DATE '2023-01-01'")
    )
    nowcasts = nowcast_counts(snapshot_df).collect()
    final_total = sum(final_counts[row[:2]] for row in nowcasts)
    delivered = sum(row.delivered for row in nowcasts)
    assert (
        abs(sum(row.expected for row in nowcasts) - final_total)
        < (final_total - delivered) / 2
    )
