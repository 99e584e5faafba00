"""Enrich flights into routes by adding a fare, both airports, the airline and a few tags.

All lookups are left joins: unmatched flights are kept, with nulls in the added columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, lower

from tripframe.config import LOWCOST_NAMES
from tripframe.functions.labels import yes_no
from tripframe.functions.times import date_of, format_timestamp, timestamp_ntz_lit
from tripframe.scaling.joins import Lookup, join_lookups, fits_broadcast
from tripframe.scaling.limits import LITERAL_LIST_ROWS

# Lower-case airline names, as a list or as a DataFrame with a `lowcost_name` column.
LowCostNames = Sequence[str] | DataFrame


def tag_direction(flights: DataFrame, direction: str) -> DataFrame:
    """Set `direction`, which is 'outbound' for departures from home and 'inbound' for returns."""
    return flights.withColumn("direction", lit(direction))


def union_directions(outbound: DataFrame, inbound: DataFrame) -> DataFrame:
    """Union both directions by name, keeping duplicates and filling missing columns with null."""
    return outbound.unionByName(inbound, allowMissingColumns=True)


def stamp_fetched_at(
    routes: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Add `fetchedAt` with second precision, defaulting to the time at which the job runs."""
    timestamp = (
        localtimestamp() if fetched_at is None else timestamp_ntz_lit(fetched_at)
    )
    return routes.withColumn(
        "fetchedAt", format_timestamp(timestamp).cast("timestamp_ntz")
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add `prefix` to the name of every column that is not in `keep`."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def flag_low_cost(
    df: DataFrame,
    names: LowCostNames = LOWCOST_NAMES,
    name_column: str = "carrier_name",
) -> DataFrame:
    """Add `is_lowcost`: 'Y' if the airline's lower-cased, untrimmed name is listed, else 'N'."""
    if isinstance(names, DataFrame):
        max_literals = LITERAL_LIST_ROWS.of(names)
        name_rows = names.select("lowcost_name").dropna().take(max_literals + 1)
        if len(name_rows) > max_literals:
            return _flag_by_join(df, names, name_column)
        names = [row.lowcost_name for row in name_rows]
    return df.withColumn(
        "is_lowcost", yes_no(lower(name_column).isin(sorted(set(names))))
    )


def _flag_by_join(df: DataFrame, names: DataFrame, name_column: str) -> DataFrame:
    lowcost_flags = names.select(
        "lowcost_name", lit("Y").alias("is_lowcost")
    ).distinct()
    lookup = Lookup(lowcost_flags, ["lowcost_name"], fits_broadcast(lowcost_flags))
    flagged = join_lookups(df.withColumn("lowcost_name", lower(name_column)), lookup)
    return flagged.fillna({"is_lowcost": "N"}).drop("lowcost_name")


def attach_fare(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Add `minFare`, joined on trip, departure airport, arrival airport and departure date."""
    return _join_lookups(flights, _fare_lookup(fares))


def attach_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the attributes of both airports as departure_* and arrival_* columns."""
    return _join_lookups(flights, *_airport_lookups(airports))


def attach_carrier(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the airline attributes as carrier_* columns."""
    return _join_lookups(flights, *_carrier_lookups(airlines))


def enrich(
    flights: DataFrame,
    fares: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    drop_copies: bool = False,
) -> DataFrame:
    """Join fares, airports and airlines to flights whose times are already parsed.

    `fares` is the output of `quotes.trip_fares`. A dimension has one row per `fs`, or one per
    `trip_id` and `fs` if each trip has its own records. With `drop_copies`, flights are
    deduplicated on all columns.
    """
    lookups = [
        _fare_lookup(fares),
        *_airport_lookups(airports),
        *_carrier_lookups(airlines),
    ]
    return _join_lookups(flights, *lookups, drop_copies=drop_copies)


def _join_lookups(
    flights: DataFrame, *lookups: Lookup, drop_copies: bool = False
) -> DataFrame:
    dated_flights = flights.withColumn("fare_date", date_of("departureTime"))
    join_input = dated_flights.distinct() if drop_copies else dated_flights
    return join_lookups(join_input, *lookups, sized_by=dated_flights).drop("fare_date")


def _fare_lookup(fares: DataFrame) -> Lookup:
    column_mapping = {
        "origin": "departureAirportFsCode",
        "dest": "arrivalAirportFsCode",
        "flight_date": "fare_date",
    }
    return Lookup(
        fares.withColumnsRenamed(column_mapping), ["trip_id", *column_mapping.values()]
    )


def _airport_lookups(airports: DataFrame) -> list[Lookup]:
    return _code_lookups(
        airports,
        {"departure_": "departureAirportFsCode", "arrival_": "arrivalAirportFsCode"},
    )


def _carrier_lookups(airlines: DataFrame) -> list[Lookup]:
    return _code_lookups(airlines, {"carrier_": "carrierFsCode"})


def _code_lookups(
    dimension: DataFrame, join_key_by_prefix: dict[str, str]
) -> list[Lookup]:
    trip_keys = ["trip_id"] if "trip_id" in dimension.columns else []
    # Per-trip dimensions grow with the trip count, so only check whether shared ones fit a broadcast.
    can_broadcast = not trip_keys and fits_broadcast(dimension)
    return [
        Lookup(
            prefix_columns(dimension, prefix, keep=trip_keys).withColumn(
                join_key, col(f"{prefix}fs")
            ),
            [*trip_keys, join_key],
            can_broadcast,
        )
        for prefix, join_key in join_key_by_prefix.items()
    ]
