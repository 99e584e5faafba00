"""Fares and their totals. A missing fare is null in tables and NaN in result files."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, signum

from tripframe.functions.columns import ColumnOrName, as_column

# Adding this and truncating rounds every double correctly, which adding 0.5 does not.
# Spark's built-in `round` is several times slower because it converts to a decimal.
_JUST_UNDER_HALF = math.nextafter(0.5, 0)


def normalize_fare(fare: ColumnOrName) -> Column:
    """Cast the fare to double, returning null if it is NaN or non-numeric."""
    return nanvl(as_column(fare).try_cast("double"), lit(None))


def fare_or_nan(fare: ColumnOrName) -> Column:
    """Replace a null fare with NaN for result files; Spark writes it as the JSON string "NaN"."""
    return coalesce(fare, lit(float("nan")))


def round_fare(fare: ColumnOrName) -> Column:
    """Round the fare half away from zero, returning null if it is missing."""
    fare = normalize_fare(fare)
    return (fare + signum(fare) * _JUST_UNDER_HALF).try_cast("long")


def total_fare(first_fare: ColumnOrName, second_fare: ColumnOrName) -> Column:
    """Return the main search's total: the sum of both rounded fares, or 0 if either is missing."""
    return coalesce(round_fare(first_fare) + round_fare(second_fare), lit(0))
