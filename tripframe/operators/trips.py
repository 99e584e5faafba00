"""Create, parse and validate trips: the user-entered date pairs that harvests run for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from tripframe.functions.times import parse_trip_date

_DATE_COLUMNS = ["outbound_date", "inbound_date"]


def create_single_trip(
    spark: SparkSession, outbound: str, inbound: str, trip_id: int = 1
) -> DataFrame:
    """Create a single-row trips DataFrame for the given dates, with `started_at` set to now."""
    return spark.range(trip_id, trip_id + 1, numPartitions=1).select(
        col("id").alias("trip_id"),
        lit(outbound).alias("outbound_date"),
        lit(inbound).alias("inbound_date"),
        localtimestamp().alias("started_at"),
    )


def filter_trips_by_dates(trips: DataFrame, outbound: str, inbound: str) -> DataFrame:
    """Return trips matching both dates, ignoring differences in zero padding."""
    for name, target_date in zip(_DATE_COLUMNS, (outbound, inbound)):
        trips = trips.where(parse_trip_date(name) == parse_trip_date(lit(target_date)))
    return trips


def trip_dates(trips: DataFrame) -> DataFrame:
    """Return each trip's ID and parsed dates, with null for invalid dates."""
    return trips.select(
        "trip_id", *[parse_trip_date(name).alias(name) for name in _DATE_COLUMNS]
    )


def invalid_dates(trips: DataFrame) -> DataFrame:
    """Return one row per trip and invalid date `field`, with the raw input in `bad_value`."""
    raw_dates = trips.unpivot("trip_id", _DATE_COLUMNS, "field", "bad_value")
    return raw_dates.where(parse_trip_date("bad_value").isNull())


def filter_valid_inbound_date(trips: DataFrame) -> DataFrame:
    """Return trips with a valid inbound date."""
    return trips.where(parse_trip_date("inbound_date").isNotNull())
