import math
import random
from decimal import ROUND_HALF_UP, Decimal

from tests.support.compare import evaluate
from tripframe.functions.fares import normalize_fare, total_fare, round_fare


def test_normalize_fare_returns_null_for_non_numeric_values(spark):
    raw_fares = ["45.5", "0", "NaN", "free", None]
    assert (
        evaluate(spark, normalize_fare("fare"), "fare string", raw_fares)
        == [45.5, 0] + [None] * 3
    )


def test_round_fare_rounds_half_away_from_zero_exactly(spark):
    midpoints = [
        sign * (base + 0.5) for base in (0, 1, 44, 45, 2**20, 2**51) for sign in (1, -1)
    ]
    neighbours = [
        math.nextafter(x, direction)
        for x in midpoints
        for direction in (-math.inf, math.inf)
    ]
    rng = random.Random(0)
    fares = [
        *midpoints,
        *neighbours,
        0.0,
        *(round(rng.uniform(0, 900), 2) for _ in range(500)),
    ]
    expected = [int(Decimal(fare).to_integral_value(ROUND_HALF_UP)) for fare in fares]
    assert evaluate(spark, round_fare("fare"), "fare double", fares) == expected


def test_total_fare_rounds_each_leg_and_is_zero_if_either_fare_is_missing(spark):
    expected = {
        (44.5, 20.5): 66,
        (44.4, 20.4): 64,
        (0.0, 0.0): 0,
        (None, 20.0): 0,
        (20.0, math.nan): 0,
        (math.inf, 20.0): 0,
    }
    actual = evaluate(
        spark, total_fare("out", "back"), "out double, back double", list(expected)
    )
    assert actual == list(expected.values())
