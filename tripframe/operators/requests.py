"""Build the API requests for each trip and match them to landed responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, posexplode, when

from tripframe.config import DEFAULT_HARVEST, HarvestSettings, Market, Service
from tripframe.functions.times import date_of
from tripframe.functions.urls import request_url
from tripframe.operators.destinations import distinct_destinations
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS, filter_valid_flights
from tripframe.operators.trips import trip_dates
from tripframe.scaling.joins import merge_join
from tripframe.scaling.picks import last_per_key
from tripframe.scaling.workspace import materialize
from tripframe.schemas import FLIGHT, only
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    ROUTE_SCHEDULE,
    Landed,
    RequestKind,
    decode_quotes,
    decode_schedules,
    explode_list,
)

_ROUTE_DEPARTURE_SCHEMA = only(FLIGHT, *AIRPORT_CODE_COLUMNS, "departureTime")


def get_service(kind: RequestKind, settings: HarvestSettings) -> Service:
    """Return the service that handles the given request kind."""
    return settings.quotes if kind == QUOTE else settings.schedules


def with_market(requests: DataFrame, market: Market) -> DataFrame:
    """Add the `country`, `currency` and `locale` columns required by fare requests."""
    return requests.withColumns(
        {name: lit(value) for name, value in market._asdict().items()}
    )


def url_of(kind: RequestKind, settings: HarvestSettings) -> Column:
    """Build the request URL expression, without credentials."""
    return request_url(get_service(kind, settings).host, kind.path)


def with_url(
    requests: DataFrame, kind: RequestKind, settings: HarvestSettings
) -> DataFrame:
    """Add a `url` column with each request's URL."""
    return requests.withColumn("url", url_of(kind, settings))


def is_in_scope(kind: RequestKind, settings: HarvestSettings) -> Column:
    """Check whether a schedule response falls within the harvest's home airports and hours."""
    if kind == ROUTE_SCHEDULE:
        return col("dest").isin(*settings.homes)
    return col("origin").isin(*settings.homes) & col("hour_of_day").between(
        *settings.hours
    )


def build_outbound_requests(
    trips: DataFrame, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Build one request per trip, home airport and hour, numbered by `call_no`.

    Trips without a valid outbound date are skipped.
    """
    hours = settings.hours.values()
    exploded = (
        trip_dates(trips)
        .where(col("outbound_date").isNotNull())
        .select("*", posexplode(lit(list(settings.homes))).alias("home_no", "origin"))
        .select("*", posexplode(lit(hours)).alias("hour_no", "hour_of_day"))
    )
    requests = exploded.select(
        "trip_id",
        "origin",
        "hour_of_day",
        col("outbound_date").alias("flight_date"),
        (col("home_no") * len(hours) + col("hour_no") + 1).alias("call_no"),
    )
    return with_url(requests, DEPARTURES, settings)


def build_inbound_requests(
    trips: DataFrame,
    destinations: DataFrame,
    settings: HarvestSettings = DEFAULT_HARVEST,
) -> DataFrame:
    """Build one request per trip, destination and home airport, skipping invalid inbound dates.

    `call_no` numbers the home airports within each destination.
    """
    valid_trips = trip_dates(trips).where(col("inbound_date").isNotNull())
    requests = destinations.join(valid_trips, "trip_id").select(
        "trip_id",
        col("destination").alias("origin"),
        posexplode(lit(list(settings.homes))).alias("call_no", "dest"),
        col("inbound_date").alias("flight_date"),
    )
    return with_url(
        requests.withColumn("call_no", col("call_no") + 1), ROUTE_SCHEDULE, settings
    )


def build_fare_requests(
    flights: DataFrame, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Build one request per trip, route and date, with a count of `flights` sharing its fare."""
    return build_route_fare_requests(filter_valid_flights(flights), settings)


def build_route_fare_requests(
    routes: DataFrame, settings: HarvestSettings
) -> DataFrame:
    """Build requests as in `build_fare_requests`, from routes with already parsed timestamps."""
    grouped = routes.groupBy(
        "trip_id",
        col("departureAirportFsCode").alias("origin"),
        col("arrivalAirportFsCode").alias("dest"),
        date_of("departureTime").alias("flight_date"),
    )
    requests = grouped.agg(count("*").alias("flights"))
    return with_url(with_market(requests, settings.market), QUOTE, settings)


def join_latest_responses(
    requests: DataFrame, responses: DataFrame, kind: RequestKind
) -> DataFrame:
    """Left join each request to its latest response in the same trip, with nulls if there is none.

    Responses are deduplicated by request key, so the number of output rows per trip is bounded by
    the requests a trip can make, regardless of retries.
    """
    latest_responses = last_per_key(responses, kind.keys, ["response_id"])
    return merge_join(requests, latest_responses, kind.keys, "left")


def listed_flights(responses: DataFrame) -> DataFrame:
    """Explode decoded schedule responses into one row per flight, with its `trip_id`."""
    return explode_list(responses, "flights", "trip_id")


def get_request_status(
    requests: DataFrame, responses: DataFrame, kind: RequestKind
) -> DataFrame:
    """Add the response fields needed for planning and the `reason` a request is still pending.

    `reason` is 'missing', 'failed' or null. A parseable quote response counts as complete even if
    it has no price.
    """
    if kind == QUOTE:
        outcomes = decode_quotes(responses).select(*kind.keys, "response_id", "failure")
    else:
        decoded = decode_schedules(responses, _ROUTE_DEPARTURE_SCHEMA)
        outcomes = decoded.select(*kind.keys, "response_id", "failure", "flights")
    reason = when(col("response_id").isNull(), "missing").when(
        col("failure") != "no_price", "failed"
    )
    return join_latest_responses(requests, outcomes, kind).withColumn("reason", reason)


def filter_pending_requests(request_status: DataFrame) -> DataFrame:
    """Filter the output of `get_request_status` to requests with no usable response yet."""
    return request_status.where(col("reason").isNotNull())


def _get_status_by_phase(
    trips: DataFrame, landed: Landed, settings: HarvestSettings
) -> dict[RequestKind, DataFrame]:
    """Return request status for all three phases, planning each from earlier phases' responses."""

    def get_status(kind: RequestKind, requests: DataFrame) -> DataFrame:
        return get_request_status(requests, landed.of(kind), kind)

    outbound_status = materialize(
        get_status(DEPARTURES, build_outbound_requests(trips, settings))
    )
    outbound_flights = listed_flights(outbound_status)
    inbound_requests = build_inbound_requests(
        trips, distinct_destinations(outbound_flights), settings
    )
    inbound_status = materialize(get_status(ROUTE_SCHEDULE, inbound_requests))
    quote_status = get_status(
        QUOTE,
        build_fare_requests(
            outbound_flights.union(listed_flights(inbound_status)), settings
        ),
    )
    return {
        DEPARTURES: outbound_status,
        ROUTE_SCHEDULE: inbound_status,
        QUOTE: quote_status,
    }


def open_requests(
    trips: DataFrame, landed: Landed, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Return the requests planned from the data landed so far that have no usable response.

    `target` is the hour for departures requests and the arrival airport for all others.
    """

    def get_target(kind: RequestKind) -> Column:
        return col("hour_of_day" if kind == DEPARTURES else "dest").cast("string")

    status_by_phase = _get_status_by_phase(trips, landed, settings)
    pending_dfs = [
        filter_pending_requests(request_status).select(
            "trip_id",
            lit(kind.name).alias("kind"),
            "origin",
            get_target(kind).alias("target"),
            "flight_date",
            "reason",
            "url",
        )
        for kind, request_status in status_by_phase.items()
    ]
    return reduce(DataFrame.union, pending_dfs)
