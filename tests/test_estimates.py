"""Test that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from hoopmart.definitions import with_shared_ctes
from hoopmart.reports import estimates
from tests.support.compare import to_sorted_rows, run_sql

EXACT_COUNTS_SQL = """
SELECT grouping(basic) = 1, coalesce(basic, 'All'),
       count(DISTINCT player_id), count(DISTINCT game_id), count(DISTINCT loc_x || ' ' || loc_y)
FROM (SELECT *, coalesce(shot_zone_basic, 'Unknown') AS basic FROM shot_rows)
GROUP BY ROLLUP (basic) HAVING count(*) > 0"""

SHOT_DISTANCES_SQL = """
SELECT coalesce(players.position, 'Unknown'), shot_distance
FROM shots JOIN players USING (player_id) WHERE shot_distance IS NOT NULL"""


@pytest.fixture(params=["large_folder", "hostile_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    approx_rows = to_sorted_rows(estimates.approx_zone_distinct_counts(spark, folder))
    exact_rows = to_sorted_rows(run_sql(folder, with_shared_ctes(EXACT_COUNTS_SQL)))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    distances_by_position = defaultdict(list)
    for position, distance in to_sorted_rows(
        run_sql(folder, with_shared_ctes(SHOT_DISTANCES_SQL))
    ):
        distances_by_position[position].append(distance)
    approx_rows = to_sorted_rows(
        estimates.approx_shot_distance_quantiles(spark, folder)
    )
    assert [row[:2] for row in approx_rows] == sorted(
        (p, len(d)) for p, d in distances_by_position.items()
    )
    for position, _, *values in approx_rows:
        distances = np.array(distances_by_position[position])
        for percentile, value in zip(estimates.PERCENTILES, values, strict=True):
            assert value in distances
            assert 100 * np.mean(distances < value) <= percentile + 1
            assert 100 * np.mean(distances <= value) >= percentile - 1
