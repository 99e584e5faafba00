import itertools
import math
import random

import pytest

from tests.support.compare import values
from tripframe.operators.geography import find_neighbours


def distance_km(point_a, point_b):
    def to_unit_vector(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
    )


def test_find_neighbours_matches_brute_force_including_pole_and_antimeridian(
    spark, any_limits
):
    rng = random.Random(0)
    points = [(rng.uniform(50, 54), rng.uniform(-3, 3)) for _ in range(30)]
    points += [(rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.uniform(-2, 2), sign * rng.uniform(178, 180)) for sign in (1, -1) * 15
    ]
    expected = {
        (code_a, code_b): pytest.approx(distance)
        for (code_a, point_a), (code_b, point_b) in itertools.permutations(
            enumerate(points), 2
        )
        if (distance := distance_km(point_a, point_b)) <= 150
    }
    rows = [(code, *point) for code, point in enumerate([*points, (52.0, None)])]
    airports = spark.createDataFrame(rows, "fs int, latitude double, longitude double")
    actual = values(find_neighbours(airports, 150), "fs", "near_fs", "distance_km")
    assert len(actual) == len(expected)
    assert {
        (code_a, code_b): distance for code_a, code_b, distance in actual
    } == expected
