"""Standalone harvest steps for inspecting intermediate results or composing other jobs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripframe.config import DEFAULT_HARVEST, HOME_AIRPORTS, INBOUND, OUTBOUND
from tripframe.functions.times import date_of, date_parts, parse_trip_date
from tripframe.operators import enrich, requests
from tripframe.operators.destinations import filter_home_departures
from tripframe.operators.dimensions import (
    extract_all_occurrences,
    get_first_records,
    sightings,
)
from tripframe.operators.flights import parse_times
from tripframe.operators.monitoring import call_outcomes
from tripframe.operators.quotes import ROUTE_DAY, trip_fares
from tripframe.plans.flight_feed import RECORD_COLUMNS
from tripframe.plans.harvest import inbound_request_grid
from tripframe.schemas import AIRLINE
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    ROUTE_SCHEDULE,
    RequestKind,
    decode_quotes,
    read_landed_responses,
    read_schedules,
)
from tripframe.sources.tables import read_table


def _join_responses(
    spark: SparkSession, data_dir: str, requests_df: DataFrame, kind: RequestKind
) -> DataFrame:
    joined = requests.join_latest_responses(
        requests_df, read_table(spark, data_dir, kind.table), kind
    )
    return joined.select(*kind.keys, "response_id", "body", "error_text")


def _read_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_times(
        read_table(spark, data_dir, "flights").select(*RECORD_COLUMNS).distinct()
    )


def scan_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each departure request to its latest response."""
    outbound_requests = requests.build_outbound_requests(
        read_table(spark, data_dir, "trips")
    )
    return _join_responses(spark, data_dir, outbound_requests, DEPARTURES)


def scan_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each inbound request to its latest response."""
    return _join_responses(
        spark, data_dir, inbound_request_grid(spark, data_dir), ROUTE_SCHEDULE
    )


def scan_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fare requests from the flight records and left-join each to its latest response."""
    fare_requests = requests.build_fare_requests(read_table(spark, data_dir, "flights"))
    return _join_responses(spark, data_dir, fare_requests, QUOTE)


def tolerate_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct response's record count and optional fare, or its failure reason."""
    outcomes = call_outcomes(read_landed_responses(spark, data_dir))
    return outcomes.select(
        "source", "response_id", "listed", "minFare", "failure"
    ).distinct()


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL for each distinct response."""
    url_dfs = [
        requests.with_url(
            read_table(spark, data_dir, kind.table), kind, DEFAULT_HARVEST
        ).select(lit(kind.table).alias("source"), "response_id", "url")
        for kind in (DEPARTURES, ROUTE_SCHEDULE, QUOTE)
    ]
    return reduce(DataFrame.union, url_dfs).distinct()


def request_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both trip dates into the year, month and day used in requests; null if invalid."""
    trips = read_table(spark, data_dir, "trips")
    dates = trips.unpivot(
        "trip_id", ["outbound_date", "inbound_date"], "field", "typed"
    )
    return dates.withColumns(date_parts(parse_trip_date("typed")))


def explode_appendix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract airport and airline records that have a code from each distinct schedule response."""
    return extract_all_occurrences(read_schedules(spark, data_dir))


def first_quote_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first quote's price for each distinct quote response, or null if there is none."""
    decoded = decode_quotes(read_table(spark, data_dir, QUOTE.table))
    return decoded.select("response_id", *ROUTE_DAY, "minFare").distinct()


def fare_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct flight record's fare date, or null if its departure time is invalid."""
    fare_date_col = date_of("departureTime").alias("fare_date")
    return _read_distinct_flights(spark, data_dir).select("record_id", fare_date_col)


def attach_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct flight record with its trip's fare for that route and date."""
    fares = trip_fares(read_table(spark, data_dir, QUOTE.table))
    return enrich.attach_fare(_read_distinct_flights(spark, data_dir), fares).drop(
        "quote"
    )


def attach_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct flight record with departure and arrival airport details."""
    airports = get_first_records(read_table(spark, data_dir, "airport_records"))
    return enrich.attach_airports(_read_distinct_flights(spark, data_dir), airports)


def attach_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct flight record with airline details."""
    airlines = get_first_records(read_table(spark, data_dir, "airline_records"))
    return enrich.attach_carrier(_read_distinct_flights(spark, data_dir), airlines)


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all airline records in the responses with the `carrier_` prefix used in routes."""
    airlines = sightings(read_schedules(spark, data_dir), "airlines", AIRLINE)
    lineage_columns = ["source", "response_id", "received_at", "pos"]
    return enrich.prefix_columns(airlines, "carrier_", keep=lineage_columns)


def tag_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flight records departing from a home airport, tagged as outbound."""
    return enrich.tag_direction(
        filter_home_departures(_read_distinct_flights(spark, data_dir)), OUTBOUND
    )


def union_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union outbound and inbound records. A flight between home airports appears twice."""
    home_arrivals = _read_distinct_flights(spark, data_dir).where(
        col("arrivalAirportFsCode").isin(*HOME_AIRPORTS)
    )
    inbound = enrich.tag_direction(home_arrivals, INBOUND)
    return enrich.union_directions(tag_direction(spark, data_dir), inbound)


def stamp_fetched_at(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Add the run timestamp, at second precision, to each distinct flight record."""
    return enrich.stamp_fetched_at(_read_distinct_flights(spark, data_dir), now)
