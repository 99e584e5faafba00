"""Build routes from trips and their landed API responses.

Each trip makes its API calls in a fixed order, and an airport or airline record is only available
from the first call that returns it onwards. Instead of processing calls sequentially, each call is
assigned a sort key, `call`. Checking whether a record is available, or whether a call precedes the
trip's stopping call, is then a column comparison evaluated for all trips at once.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from tripframe.config import DEFAULT_HARVEST, INBOUND, OUTBOUND, HarvestSettings
from tripframe.functions.times import date_of, parse_flight_time
from tripframe.operators.destinations import distinct_destinations
from tripframe.operators.dimensions import get_first_records_per_trip
from tripframe.operators.enrich import (
    enrich,
    stamp_fetched_at,
    tag_direction,
    union_directions,
)
from tripframe.operators.flights import (
    AIRPORT_CODE_COLUMNS,
    validation_problems,
    parse_times,
)
from tripframe.operators.quotes import trip_fares
from tripframe.operators.requests import (
    is_in_scope,
    build_inbound_requests,
    listed_flights,
    build_outbound_requests,
    url_of,
    with_market,
    with_url,
)
from tripframe.operators.trips import invalid_dates, filter_valid_inbound_date
from tripframe.scaling.joins import Lookup, join_lookups, fits_broadcast, merge_join
from tripframe.scaling.overlap import run_together
from tripframe.scaling.picks import first_per_key, last_per_key
from tripframe.scaling.workspace import materialize
from tripframe.schemas import TABLE_SCHEMAS, RecordSchemas, only
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    ROUTE_SCHEDULE,
    Landed,
    RequestKind,
    decode_schedules,
    explode_list,
)
from tripframe.sources.tables import empty_table

ROUTE_LINEAGE_COLUMNS = ("trip_id", "response_id", "pos")

_LIST_FIELDS = ("flights", "airports", "airlines")
_CALL_COLUMNS = (
    "trip_id",
    "direction",
    "call",
    "response_id",
    "url",
    "failure",
    "error_text",
)


class HarvestResult(NamedTuple):
    """The harvested `routes` and the diagnostic `reports`, keyed by name, that explain any gaps.

    - invalid_dates: trip dates that generated no requests.
    - failed_requests: requests with a missing or failed response, with URL and reason.
    - destinations: the arrival airports of each trip's departures.
    - stops: the flight that stopped each trip, its problems, and the trip's `bad_flights` count.
    - quarantine: rejected flights and their problems; replaces stops when stopping is disabled.
    """

    routes: DataFrame
    reports: dict[str, DataFrame]


def harvest(
    trips: DataFrame,
    landed: Landed,
    settings: HarvestSettings = DEFAULT_HARVEST,
    *,
    directions: Collection[str] = (OUTBOUND, INBOUND),
    stop_at_bad_flight: bool = True,
    fetched_at: datetime | None = None,
    decoded: DataFrame | None = None,
) -> HarvestResult:
    """Price and enrich the flights in the responses to each trip's requests.

    A trip requests departures by home airport and hour, then returns by destination and home
    airport. A flight is rejected if its departure time is invalid or its trip has not yet received
    its airport or airline records. With `stop_at_bad_flight`, that response and all of the trip's
    later ones produce no routes. Otherwise, only the rejected flight is quarantined.

    All of `landed` is scanned, so use `Landed.transform` to filter a long history to the relevant
    trips. If the trips' `schedule_calls` are passed as `decoded`, they are reused when harvesting
    both directions.
    """

    def read_calls() -> DataFrame:
        if decoded is not None and OUTBOUND in directions and INBOUND in directions:
            return decoded
        # An inbound-only harvest applies only to trips with a valid return date.
        eligible_trips = (
            trips if OUTBOUND in directions else filter_valid_inbound_date(trips)
        )
        return schedule_calls(
            eligible_trips, landed, settings, with_returns=INBOUND in directions
        )

    calls, fares = run_together(
        trips.sparkSession,
        read_calls,
        lambda: materialize(trip_fares(landed.quotes, settings.market)),
    )
    departures = calls.where(col("direction") == OUTBOUND)
    destinations = distinct_destinations(listed_flights(departures))
    selected_calls = calls.where(col("direction").isin(*directions))
    flights = materialize(
        enrich_and_validate_flights(
            selected_calls, fares, *_build_trip_dimensions(calls), fetched_at
        )
    )
    routes, rejected = split_valid_and_rejected(flights, settings.records, "call")
    failures = _build_failed_requests_report(calls, flights, landed.quotes, settings)

    reports = {"invalid_dates": invalid_dates(trips), "destinations": destinations}
    if stop_at_bad_flight:
        stops = materialize(get_first_rejected_flights(rejected))
        routes, failures = filter_before_stops(stops, routes, failures)
        reports["stops"] = stops.drop("call")
    else:
        reports["quarantine"] = rejected.drop("call")
    return HarvestResult(
        routes.drop("call"), reports | {"failed_requests": failures.drop("call")}
    )


def schedule_calls(
    trips: DataFrame,
    landed: Landed,
    settings: HarvestSettings,
    with_returns: bool = True,
) -> DataFrame:
    """Return the decoded outbound schedule calls, plus the inbound ones if `with_returns` is set.

    Inbound requests are built from the destinations found in the outbound responses.
    """
    requests = build_outbound_requests(trips, settings)
    calls = join_decoded_responses(requests, landed.departures, DEPARTURES, settings)
    if with_returns:
        requests = build_inbound_requests(
            trips, distinct_destinations(listed_flights(calls)), settings
        )
        inbound_calls = join_decoded_responses(
            requests, landed.routes, ROUTE_SCHEDULE, settings
        )
        calls = union_directions(calls, inbound_calls)
    return calls


def call_sort_key(kind: RequestKind, settings: HarvestSettings) -> Column:
    """Build a key that sorts a trip's schedule requests in the order they are issued."""
    is_inbound = kind == ROUTE_SCHEDULE
    home = col("dest" if is_inbound else "origin")
    return struct(
        lit(is_inbound).alias("is_inbound"),
        (col("origin") if is_inbound else lit("")).alias("destination"),
        array_position(lit(list(settings.homes)), home).alias("home_no"),
        (lit(0) if is_inbound else col("hour_of_day")).alias("hour"),
    )


def join_decoded_responses(
    requests: DataFrame,
    responses: DataFrame,
    kind: RequestKind,
    settings: HarvestSettings,
) -> DataFrame:
    """Join one phase's schedule requests to decoded responses, dropping empty successful calls."""
    return materialize(
        _calls(
            requests,
            _decode_latest_responses(responses, kind, settings),
            kind,
            settings,
        )
    )


def _decode_latest_responses(
    responses: DataFrame, kind: RequestKind, settings: HarvestSettings
) -> DataFrame:
    """Decode in-scope responses and keep the latest one per request.

    Filtering and decoding run in the scan stage, so raw response bodies are never shuffled.
    """
    decoded = decode_calls(
        responses.where(is_in_scope(kind, settings)), settings.records
    )
    return last_per_key(decoded.drop("received_at"), kind.keys, ["response_id"])


def _calls(
    requests: DataFrame,
    responses: DataFrame,
    kind: RequestKind,
    settings: HarvestSettings,
) -> DataFrame:
    has_failed = col("response_id").isNull() | col("failure").isNotNull()
    calls = merge_join(requests, responses, kind.keys, "left").where(
        has_failed | has_records_or_failure()
    )
    keyed_calls = calls.withColumns(
        {
            "call": call_sort_key(kind, settings),
            "url": when(has_failed, url_of(kind, settings)),
        }
    )
    direction = INBOUND if kind == ROUTE_SCHEDULE else OUTBOUND
    return tag_direction(keyed_calls, direction).select(*_CALL_COLUMNS, *_LIST_FIELDS)


def decode_calls(responses: DataFrame, schemas: RecordSchemas) -> DataFrame:
    """Decode the flight, airport and airline records in schedule responses."""
    return decode_schedules(
        responses, schemas.flight, airports=schemas.airport, airlines=schemas.airline
    )


def has_records_or_failure() -> Column:
    """Check whether a decoded call failed or has any records. Most succeed with no records."""
    max_array_size = greatest(*[array_size(name) for name in _LIST_FIELDS])
    return col("failure").isNotNull() | (max_array_size > 0)


def enrich_and_validate_flights(
    calls: DataFrame,
    fares: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Explode decoded calls into enriched flights with a fetch timestamp and validation `problems`.

    `airports` and `airlines` come from `get_first_records_per_trip`. A record from a later call
    than the flight's is treated as missing. The keys of all four inputs are read twice, so
    materialize any that are expensive to compute.
    """
    flights = explode_list(
        calls, "flights", "trip_id", "direction", "response_id", "call"
    )
    flights = parse_times(flights.withColumn("departure_text", col("departureTime")))
    dimension_checks = [
        col(f"{role}_call") <= col("call")
        for role in ("carrier", "departure", "arrival")
    ]
    enriched = enrich(flights, fares, airports, airlines)
    return stamp_fetched_at(enriched, fetched_at).withColumn(
        "problems", validation_problems(*dimension_checks)
    )


def keys_only_settings(settings: HarvestSettings) -> HarvestSettings:
    """Return settings that decode only the keys needed to find follow-up requests and stops."""
    schemas = settings.records
    flight_schema = only(
        schemas.flight, "carrierFsCode", *AIRPORT_CODE_COLUMNS, "departureTime"
    )
    key_schemas = RecordSchemas(
        flight_schema, only(schemas.airport, "fs"), only(schemas.airline, "fs")
    )
    return replace(settings, records=key_schemas)


def find_stopping_calls(calls: DataFrame) -> DataFrame:
    """Compute the `trip_id` and `call` of `get_first_rejected_flights` without enriching flights.

    A trip stops at the first call that references a code not defined by that call or an earlier
    one. Null codes and invalid departure times are treated as references that never resolve.
    """

    def build_code_entry(subject: str, codes: Column, is_reference: bool) -> Column:
        fields = {"subject": lit(subject), "codes": codes, "is_need": lit(is_reference)}
        return struct(*[value.alias(name) for name, value in fields.items()])

    referenced_codes = {
        "airports": concat(*[f"flights.{column}" for column in AIRPORT_CODE_COLUMNS]),
        "airlines": col("flights.carrierFsCode"),
    }
    invalid_times = F.filter(
        "flights.departureTime", lambda text: parse_flight_time(text).isNull()
    )
    entries = [build_code_entry("times", invalid_times, True)]
    for name, codes in referenced_codes.items():
        defined_codes = coalesce(array_compact(f"{name}.fs"), array())
        unresolved_codes = array_except(codes, defined_codes)
        entries += [
            build_code_entry(name, defined_codes, False),
            build_code_entry(name, unresolved_codes, True),
        ]
    return (
        calls.select("trip_id", "call", inline(array(*entries)))
        .withColumn("code", explode("codes"))
        .groupBy("trip_id", "subject", "code")
        .agg(F.min(struct("call", "is_need")).alias("first"))
        .where("first.is_need")
        .groupBy("trip_id")
        .agg(F.min("first.call").alias("call"))
    )


def extract_valid_flights(calls: DataFrame) -> DataFrame:
    """Return the flights that pass `enrich_and_validate_flights`, without fares."""
    empty_fares = trip_fares(
        empty_table(calls.sparkSession, TABLE_SCHEMAS[QUOTE.table])
    )
    return enrich_and_validate_flights(
        calls, empty_fares, *_build_trip_dimensions(calls)
    ).where(size("problems") == 0)


def _build_trip_dimensions(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    return get_first_records_per_trip(calls, "airports"), get_first_records_per_trip(
        calls, "airlines"
    )


def split_valid_and_rejected(
    flights: DataFrame, schemas: RecordSchemas, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split validated flights into valid routes and rejected flights with their `problems`."""
    is_valid = size("problems") == 0
    routes = flights.where(is_valid).select(
        *ROUTE_LINEAGE_COLUMNS, *schemas.route.names, *extra_columns
    )
    rejected = flights.where(~is_valid).select(
        *ROUTE_LINEAGE_COLUMNS,
        "direction",
        *schemas.flight.names,
        "problems",
        *extra_columns,
    )
    return routes, rejected


def get_first_rejected_flights(rejected: DataFrame) -> DataFrame:
    """Return each trip's first rejected flight, with its total rejected count as `bad_flights`."""
    return first_per_key(rejected, ["trip_id"], ["call", "pos"], bad_flights=count("*"))


def _build_failed_requests_report(
    calls: DataFrame, flights: DataFrame, quotes: DataFrame, settings: HarvestSettings
) -> DataFrame:
    reason = when(col("response_id").isNull(), "missing").otherwise(col("failure"))
    report_columns = ["trip_id", "url", "response_id", reason.alias("reason"), "call"]
    flight_quotes = flights.dropna(
        subset=[*AIRPORT_CODE_COLUMNS, "departureTime"]
    ).select(
        "trip_id",
        col("departureAirportFsCode").alias("origin"),
        col("arrivalAirportFsCode").alias("dest"),
        date_of("departureTime").alias("flight_date"),
        "quote.*",
        "call",
    )
    quote_requests = with_url(
        with_market(flight_quotes, settings.market), QUOTE, settings
    )
    failed_quotes = first_per_key(
        quote_requests.where(reason.isNotNull()).select(*report_columns),
        ["trip_id", "url"],
        ["call"],
    )
    errors = quotes.select("trip_id", "response_id", "error_text").dropna().distinct()
    failed_quotes = merge_join(
        failed_quotes, errors, ["trip_id", "response_id"], "left"
    )
    return (
        calls.where(reason.isNotNull())
        .select(*report_columns, "error_text")
        .unionByName(failed_quotes)
    )


def filter_before_stops(stops: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the rows that precede their trip's stopping call, if it has one."""
    stopping_calls = stops.select("trip_id", col("call").alias("stop"))
    lookup = Lookup(stopping_calls, ["trip_id"], fits_broadcast(stopping_calls))
    is_before_stop = col("stop").isNull() | (col("call") < col("stop"))
    return [join_lookups(df, lookup).where(is_before_stop).drop("stop") for df in dfs]
