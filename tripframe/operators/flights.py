"""Extract and validate flat flight records, collapse codeshares and find connections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tripframe.config import HOME_AIRPORTS, Span
from tripframe.functions.times import (
    date_of,
    minutes,
    minutes_between,
    parse_flight_time,
    time_slot,
)
from tripframe.operators.enrich import attach_airports, attach_carrier
from tripframe.scaling.joins import Lookup, join_lookups
from tripframe.scaling.pairing import JoinSide, pair_join
from tripframe.scaling.picks import first_per_key
from tripframe.scaling.workspace import materialize
from tripframe.schemas import FLIGHT
from tripframe.sources.responses import decode_schedules, explode_list

AIRPORT_CODE_COLUMNS = ("departureAirportFsCode", "arrivalAirportFsCode")
FLIGHT_KEYS = ("carrierFsCode", "flightNumber", *AIRPORT_CODE_COLUMNS)
FLIGHT_TIME_COLUMNS = ("departureTime", "arrivalTime")
LAYOVER_MINUTES = Span(45, 240)


def parse_times(flights: DataFrame) -> DataFrame:
    """Parse any flight time columns into timezone-naive timestamps; invalid values become null."""
    time_columns = [name for name in FLIGHT_TIME_COLUMNS if name in flights.columns]
    return flights.withColumns({name: parse_flight_time(name) for name in time_columns})


def filter_valid_flights(flights: DataFrame, *extra_required: str) -> DataFrame:
    """Parse times and drop flights with a null airport, departure time or `extra_required` column."""
    return parse_times(flights).dropna(
        subset=[*AIRPORT_CODE_COLUMNS, "departureTime", *extra_required]
    )


def explode_flights(
    responses: DataFrame, flight_schema: StructType = FLIGHT
) -> DataFrame:
    """Explode the output of `union_schedule_responses` into one typed row per flight.

    Duplicate deliveries of a response are counted once. Deduplication runs after decoding to avoid
    shuffling response bodies.
    """
    decoded = decode_schedules(responses, flight_schema)
    flights = parse_times(
        explode_list(decoded, "flights", "source", "response_id", "trip_id")
    )
    return flights.select(
        "source", "response_id", "pos", "trip_id", *flight_schema.names
    ).distinct()


def validation_problems(
    is_known_carrier: Column, is_known_departure: Column, is_known_arrival: Column
) -> Column:
    """Build an array of the errors (`problem`, `bad_value`) that stop a flight becoming a route.

    Expects a parsed `departureTime` column and its raw string in `departure_text`.
    """
    checks = {
        "bad_departure_time": (col("departureTime").isNotNull(), "departure_text"),
        "unknown_departure": (is_known_departure, "departureAirportFsCode"),
        "unknown_arrival": (is_known_arrival, "arrivalAirportFsCode"),
        "unknown_carrier": (is_known_carrier, "carrierFsCode"),
    }
    problem_arrays = [
        when(is_valid, array()).otherwise(
            array(struct(lit(problem).alias("problem"), col(field).alias("bad_value")))
        )
        for problem, (is_valid, field) in checks.items()
    ]
    return concat(*problem_arrays)


def check_flights(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Validate distinct flights against the airport and airline codes (`fs`), adding `problems`."""
    enriched = (
        flights.distinct()
        .withColumn("departure_text", col("departureTime"))
        .withColumn("departureTime", parse_flight_time("departureTime"))
        .transform(attach_airports, airports.select("fs").distinct())
        .transform(attach_carrier, airlines.select("fs").distinct())
    )
    match_flags = [
        col(f"{role}_fs").isNotNull() for role in ("carrier", "departure", "arrival")
    ]
    validated = enriched.withColumns(
        {
            "problems": validation_problems(*match_flags),
            "departureTime": col("departure_text"),
        }
    )
    return validated.select(*flights.columns, "problems")


def collapse_codeshares(flights: DataFrame) -> DataFrame:
    """Return one row per trip and physical flight, preferring the operating carrier's listing.

    Listings are grouped by airports and times. `sold_as` lists every flight designator in the group.
    """
    physical_flight_keys = ["trip_id", *AIRPORT_CODE_COLUMNS, *FLIGHT_TIME_COLUMNS]
    listings = filter_valid_flights(
        flights, "arrivalTime", "carrierFsCode", "flightNumber"
    ).select(
        *physical_flight_keys,
        "record_id",
        "carrierFsCode",
        "flightNumber",
        coalesce("isCodeshare", lit(False)).alias("is_resold"),
    )
    designators = collect_set(concat_ws(" ", "carrierFsCode", "flightNumber"))
    return first_per_key(
        listings, physical_flight_keys, ["is_resold", "record_id"], names=designators
    ).select(
        "record_id",
        *physical_flight_keys,
        "carrierFsCode",
        "flightNumber",
        (~col("is_resold")).alias("operator_known"),
        size("names").cast("long").alias("listings"),
        array_join(sort_array("names"), ",").alias("sold_as"),
    )


def one_stop_connections(
    flights: DataFrame,
    home_airports: Sequence[str] = HOME_AIRPORTS,
    layover: Span = LAYOVER_MINUTES,
) -> DataFrame:
    """Find each trip's one-stop itineraries from home with a non-home stop and destination.

    Times are bucketed into slots as long as the maximum layover, so an arrival is joined only to
    departures in the one or two slots in which its layover can end.
    """
    is_home_departure = col("departureAirportFsCode").isin(*home_airports)
    candidate_legs = materialize(
        filter_valid_flights(flights, "arrivalTime")
        .where(~col("arrivalAirportFsCode").isin(*home_airports))
        .select(
            "record_id",
            "trip_id",
            "carrierFsCode",
            *AIRPORT_CODE_COLUMNS,
            *FLIGHT_TIME_COLUMNS,
        )
        .distinct()
    )
    slot_bounds = [
        time_slot(col("arrivalTime") + minutes(bound), layover.last)
        for bound in layover
    ]
    first_legs = candidate_legs.where(is_home_departure).select(
        col("record_id").alias("first_record_id"),
        "trip_id",
        col("departureAirportFsCode").alias("home"),
        col("arrivalAirportFsCode").alias("via"),
        col("carrierFsCode").alias("first_carrier"),
        date_of("departureTime").alias("outbound_date"),
        "arrivalTime",
        explode(sequence(*slot_bounds)).alias("slot"),
    )
    second_legs = candidate_legs.where(~is_home_departure).select(
        col("record_id").alias("second_record_id"),
        "trip_id",
        col("departureAirportFsCode").alias("via"),
        col("arrivalAirportFsCode").alias("destination"),
        "carrierFsCode",
        "departureTime",
        time_slot("departureTime", layover.last).alias("slot"),
    )
    # The set has one entry per date, regardless of the number of direct flights.
    direct_dates = first_legs.groupBy("trip_id", col("via").alias("destination")).agg(
        collect_set("outbound_date").alias("direct_dates")
    )
    onward_legs = second_legs.where(col("destination") != col("via"))
    onward_legs = join_lookups(
        onward_legs, Lookup(direct_dates, ["trip_id", "destination"])
    )

    join_sides = JoinSide(first_legs, "first_record_id"), JoinSide(
        onward_legs, "second_record_id"
    )
    layover_duration = col("departureTime") - col("arrivalTime")
    connections = pair_join(*join_sides, ["trip_id", "via", "slot"]).where(
        layover_duration.between(minutes(layover.first), minutes(layover.last))
    )
    return connections.select(
        "first_record_id",
        "second_record_id",
        "trip_id",
        "home",
        "via",
        "destination",
        minutes_between("arrivalTime", "departureTime").alias("layover_minutes"),
        (col("first_carrier") == col("carrierFsCode")).alias("same_carrier"),
        array_contains("direct_dates", col("outbound_date")).alias("has_direct"),
    ).fillna(False, ["same_carrier", "has_direct"])
