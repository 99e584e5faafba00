"""Plans that build harvest requests and transform their responses into routes."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tripframe.config import INBOUND, OUTBOUND, HarvestSettings
from tripframe.jobs.harvesting import harvest_and_load, harvest_trips, routes_folder
from tripframe.jobs.searching import trips_to_itineraries
from tripframe.operators import requests
from tripframe.operators.destinations import distinct_destinations
from tripframe.operators.flights import (
    AIRPORT_CODE_COLUMNS,
    FLIGHT_KEYS,
    FLIGHT_TIME_COLUMNS,
)
from tripframe.operators.harvest import ROUTE_LINEAGE_COLUMNS, harvest
from tripframe.operators.line_census import extract_extra_fields
from tripframe.operators.trips import invalid_dates
from tripframe.scaling.workspace import resolve_output_folder
from tripframe.schemas import (
    AIRPORT_DETAILS,
    BOOLEAN,
    DOUBLE,
    LONG,
    RecordSchemas,
    prefix_fields,
    build_schema,
)
from tripframe.sources.batch_tables import write_version
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    REQUEST_KINDS,
    ROUTE_SCHEDULE,
    RequestKind,
    read_landed_responses,
)
from tripframe.sources.route_files import read_lines
from tripframe.sources.tables import read_table

ROUTE_COLUMNS = (
    "trip_id",
    "direction",
    "response_id",
    "pos",
    *FLIGHT_KEYS,
    *FLIGHT_TIME_COLUMNS,
    "minFare",
    *prefix_fields(AIRPORT_DETAILS, "departure_").names,
    *prefix_fields(AIRPORT_DETAILS, "arrival_").names,
    "carrier_name",
)


def harvest_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest priced, enriched routes in both directions, stopping a trip at an invalid flight.

    Routes are appended to the result files. Invalid dates, failed requests, stops and each trip's
    destinations are written alongside them to help diagnose missing routes.
    """
    return _run_harvest(spark, data_dir, out_dir, REQUEST_KINDS)


def harvest_outbound(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest priced, enriched departures from the home airports, quarantining invalid flights.

    Runs only the first phase and stores each trip's destinations for the second.
    """
    options = {"directions": [OUTBOUND], "stop_at_bad_flight": False}
    return _run_harvest(spark, data_dir, out_dir, [DEPARTURES, QUOTE], **options)


def harvest_inbound(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest priced, enriched return flights from each destination, quarantining invalid ones.

    Runs only the second phase, but also uses airport and airline records from departure responses.
    """
    options = {"directions": [INBOUND], "stop_at_bad_flight": False}
    return _run_harvest(spark, data_dir, out_dir, REQUEST_KINDS, **options)


def _run_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kinds: Collection[RequestKind],
    **options: Any,
) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    responses = read_landed_responses(spark, data_dir, kinds)
    result = harvest_trips(
        trips, responses, resolve_output_folder(spark, out_dir, "harvest"), **options
    )
    return result.routes.select(*ROUTE_COLUMNS)


def harvest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each trip stops, with one row per error in its first invalid flight."""
    # Skip the quote responses, since fares never cause a trip to stop.
    responses = read_landed_responses(spark, data_dir, [DEPARTURES, ROUTE_SCHEDULE])
    stops = harvest(read_table(spark, data_dir, "trips"), responses).reports["stops"]
    return stops.select(
        *ROUTE_LINEAGE_COLUMNS, "direction", inline("problems"), "bad_flights"
    )


def harvest_to_itineraries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: harvest each trip, write and load its routes, and search them.

    Each trip is searched as a separate harvest, and its itineraries are appended to a table.
    """
    itineraries = trips_to_itineraries(
        read_table(spark, data_dir, "trips"),
        read_landed_responses(spark, data_dir),
        resolve_output_folder(spark, out_dir, "searches"),
        read_table(spark, data_dir, "lowcost_names"),
    )
    return itineraries.select(
        col("harvest_id").alias("trip_id"),
        "flight_id",
        *AIRPORT_CODE_COLUMNS,
        "arrival_city",
        "carrier_name",
        "is_lowcost",
        "minFare",
        "inbound_flight_id",
        "inbound_arrivalAirportFsCode",
        "inbound_direction",
        "inbound_is_lowcost",
        "inbound_minFare",
        "min_total_fare",
        "is_true_total_price",
    )


def keep_extra_service_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest, write and load routes, including each airport's UTC offset and elevation.

    Also keeps the airline's `active` flag. Each extra field comes from the same record as the
    other details and is null if missing there. Returns rows from the loaded table.
    """
    airport_fields = build_schema(utcOffsetHours=DOUBLE, elevationFeet=LONG)
    schemas = RecordSchemas().with_further_keys(
        airport=airport_fields, airline=build_schema(active=BOOLEAN)
    )
    routes = harvest_and_load(
        read_table(spark, data_dir, "trips"),
        read_landed_responses(spark, data_dir),
        resolve_output_folder(spark, out_dir, "further_keys"),
        HarvestSettings(records=schemas),
    )
    return routes.select(
        col("harvest_id").alias("trip_id"),
        "direction",
        *FLIGHT_KEYS,
        "departureTime",
        "minFare",
        *[
            f"{prefix}_{key}"
            for prefix in ("departure", "arrival")
            for key in ("name", *airport_fields.names)
        ],
        "carrier_name",
        "carrier_active",
    )


def harvest_every_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harvest routes with all response fields and return the values of the non-standard ones.

    Fields are not declared up front, so schema drift in a service loses no data. Rows are read
    back from the result files, where arrays and objects are preserved intact.
    """
    folder = resolve_output_folder(spark, out_dir, "every_key")
    settings = HarvestSettings(records=RecordSchemas().with_every_key())
    trips = read_table(spark, data_dir, "trips")
    responses = read_landed_responses(spark, data_dir)
    harvest_trips(trips, responses, folder, settings)
    return extract_extra_fields(read_lines(spark, routes_folder(folder)))


def resume_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each trip's pending requests and write them out with their URLs.

    Inbound and fare requests are derived from landed responses, so completing the pending
    requests can generate new ones.
    """
    trips = read_table(spark, data_dir, "trips")
    pending_requests = requests.open_requests(
        trips, read_landed_responses(spark, data_dir)
    )
    return write_version(
        pending_requests, resolve_output_folder(spark, out_dir, "open_requests")
    ).drop("url")


def outbound_request_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the departure requests for every trip and write a report of invalid dates."""
    trips = read_table(spark, data_dir, "trips")
    write_version(
        invalid_dates(trips), resolve_output_folder(spark, out_dir, "invalid_dates")
    )
    return requests.build_outbound_requests(trips)


def trip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct destination airports in each trip's departure responses."""
    outbound_requests = requests.build_outbound_requests(
        read_table(spark, data_dir, "trips")
    )
    calls = requests.get_request_status(
        outbound_requests, read_table(spark, data_dir, DEPARTURES.table), DEPARTURES
    )
    return distinct_destinations(requests.listed_flights(calls))


def inbound_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inbound requests from each of a trip's destinations to each home airport."""
    trips = read_table(spark, data_dir, "trips")
    return requests.build_inbound_requests(
        trips, trip_destinations(spark, data_dir)
    ).drop("call_no")


def fare_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fare request per trip, route and date instead of one per flight record."""
    flights = read_table(spark, data_dir, "flights")
    records = flights.select(
        "record_id", "trip_id", *AIRPORT_CODE_COLUMNS, "departureTime"
    ).distinct()
    return requests.build_fare_requests(records).drop("country", "currency", "locale")
