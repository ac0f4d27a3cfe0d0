"""Test the nearest-neighbour and as-of joins against brute-force implementations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from pitchlake.operators.asof import asof_join_forward
from pitchlake.operators.nearest import nearest_k
from tests.tables import collect_sorted_tuples


def _haversine_km(a: tuple, b: tuple) -> float:
    (lat_a, long_a), (lat_b, long_b) = (
        map(math.radians, location) for location in (a, b)
    )
    longitude_term = (
        math.cos(lat_a) * math.cos(lat_b) * math.sin((long_b - long_a) / 2) ** 2
    )
    return (
        2
        * 6371
        * math.asin(
            min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + longitude_term))
        )
    )


def _generate_locations(rng: random.Random, count: int) -> list[tuple]:
    """Sample coordinates worldwide, near the North Pole, near the antimeridian, in a dense cluster and at (0, 0)."""
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.gauss(40, 1e-3), rng.gauss(-75, 1e-3)),
        lambda: (0.0, 0.0),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize(
    ("site_count", "cell_capacity"), [(3, 128), (400, 1000), (1500, 16)]
)
def test_nearest_k_matches_brute_force_across_densities(
    spark, site_count, cell_capacity
):
    rng = random.Random(site_count)
    points = _generate_locations(rng, 60)
    sites = _generate_locations(rng, site_count)
    expected = [
        (point_id, rank, site_id)
        for point_id, location in enumerate(points)
        for rank, site_id in enumerate(
            sorted(range(site_count), key=lambda i: _haversine_km(location, sites[i]))[
                :10
            ],
            1,
        )
    ]

    def make_locations_df(locations: list[tuple], id_column: str):
        rows = [
            (location_id, *location)
            for location_id, location in enumerate(
                [*locations, (math.nan, 0.0), (0.0, None)]
            )
        ]
        return spark.createDataFrame(rows, f"{id_column} int, lat double, long double")

    nearest_df = nearest_k(
        make_locations_df(points, "point"),
        make_locations_df(sites, "site"),
        "point",
        "site",
        10,
        cell_capacity=cell_capacity,
    )
    assert collect_sorted_tuples(nearest_df, "point", "rank", "site") == expected


def test_asof_join_matches_earliest_reading_within_inclusive_tolerance(spark):
    rng = random.Random(3)
    tolerance = timedelta(hours=12)

    def generate_timestamp() -> datetime:
        return datetime(1969, 12, 25) + timedelta(
            hours=3 * rng.randrange(120), microseconds=rng.choice([0, 1])
        )

    events = [
        (event_id, rng.choice(["a", "b", "c", None]), generate_timestamp())
        for event_id in range(300)
    ]
    readings = {
        (rng.choice("ab"), generate_timestamp()): rng.choice([None, 1.5])
        for _ in range(50)
    }
    expected = []
    for event_id, series, start in events:
        match_time = min(
            (
                time
                for key, time in readings
                if key == series and start <= time <= start + tolerance
            ),
            default=None,
        )
        expected.append((event_id, match_time, readings.get((series, match_time))))

    joined_df = asof_join_forward(
        spark.createDataFrame(
            [*events, (300, "a", None)],
            "number int, series string, start timestamp_ntz",
        ),
        spark.createDataFrame(
            [(*key, value) for key, value in readings.items()] * 2,
            "series string, time timestamp_ntz, value double",
        ),
        "series",
        "start",
        "time",
        tolerance,
    )
    assert collect_sorted_tuples(joined_df, "number", "time", "value") == [
        *expected,
        (300, None, None),
    ]
