"""Test that approximate profiling results are within their error bounds of the exact values."""

from __future__ import annotations

import pytest

from pitchlake.plain_sql import load_job_sql
from pitchlake.plans.analysis import estimates
from pitchlake.plans.features.sequences import at_bat_pitch_sequences
from tests.compare import sql_rows
from tests.tables import collect_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare ``(key, count, *estimates)`` rows: keys and counts must match exactly, estimates within 5%."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05)


def test_season_distincts(spark, data_dir):
    exact_sql = """
        SELECT coalesce(season, 'all'), count(*), count(DISTINCT (game_id, at_bat_number)),
            count(DISTINCT pitcher), count(DISTINCT batter), count(DISTINCT (pitcher, batter))
        FROM pitches JOIN (SELECT game_id, year(game_date)::VARCHAR AS season FROM games) USING (game_id)
        GROUP BY ROLLUP (season) ORDER BY 1
    """
    _assert_close_counts(
        collect_sorted_tuples(estimates.approx_season_distincts(spark, data_dir)),
        sql_rows(exact_sql, data_dir),
    )


def test_column_cardinality(spark, data_dir):
    exact_sql = """
        SELECT name, count(nullif(value, 'NaN')), count(DISTINCT nullif(value, 'NaN'))
        FROM raw_pitches UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))) GROUP BY name ORDER BY name
    """
    _assert_close_counts(
        collect_sorted_tuples(estimates.approx_column_cardinality(spark, data_dir)),
        sql_rows(exact_sql, data_dir),
    )


def test_speed_quantiles(spark, data_dir):
    exact_sql = """
        SELECT year(game_date), pitch_type_id, count(*), list(release_speed ORDER BY release_speed)
        FROM pitches JOIN games USING (game_id) WHERE pitch_type_id IS NOT NULL AND isfinite(release_speed)
        GROUP BY ALL ORDER BY 1, 2
    """
    actual = collect_sorted_tuples(estimates.approx_speed_quantiles(spark, data_dir))
    for row, (*key, count, speeds) in zip(
        actual, sql_rows(exact_sql, data_dir), strict=True
    ):
        assert row[:3] == (*key, count)
        for quantile, speed in zip((0.1, 0.5, 0.9), row[3:]):
            assert speed in {
                s
                for rank, s in enumerate(speeds, 1)
                if abs(rank - quantile * count) <= 0.01 * count + 1
            }


def test_frequent_sequences(spark, data_dir):
    exact_sql = f"""
        SELECT pitch_types, count(*) FROM ({load_job_sql(at_bat_pitch_sequences)})
        WHERE pitch_count >= 3 AND NOT contains(pitch_types, '?') GROUP BY 1
        QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER () ORDER BY 1
    """
    assert collect_sorted_tuples(
        estimates.approx_frequent_sequences(spark, data_dir)
    ) == sql_rows(exact_sql, data_dir)
