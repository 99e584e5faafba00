"""Feature preprocessing shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

# A standard deviation this small is floating-point noise on a constant feature.
_MIN_SPREAD = 1e-12


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to mean 0 and variance 1 over `df`. Constants and nulls become 0."""
    moments = df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (
            zeroifnull((feature - mean) / stddev)
            if (stddev or 0) > _MIN_SPREAD
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, moments)
    ]


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [`lower`, `upper`]."""
    return least(greatest(value, lit(lower)), lit(upper))
