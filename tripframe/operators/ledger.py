"""Audit the API calls made by live harvests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tripframe.config import DEFAULT_HARVEST, INBOUND, OUTBOUND, HarvestSettings
from tripframe.operators.enrich import tag_direction
from tripframe.operators.harvest import (
    call_sort_key,
    keys_only_settings,
    schedule_calls,
    find_stopping_calls,
)
from tripframe.operators.requests import url_of
from tripframe.scaling.joins import Lookup, join_lookups, build_aggregate_lookup
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    ROUTE_SCHEDULE,
    Landed,
    RequestKind,
)


def build_call_ledger(
    trips: DataFrame,
    landed: Landed,
    settings: HarvestSettings = DEFAULT_HARVEST,
    decoded: DataFrame | None = None,
) -> DataFrame:
    """Return one row per landed call with its `trip_id`, `url`, `kind` and `outcome`.

    The outcome is 'stopped' for the response that stops the trip, 'broke' for a call with no
    response body, and 'replied' otherwise. Schedule calls after the stopping call are excluded:
    calls within a phase run concurrently, so they were already in progress.

    Pass the trips' `schedule_calls` as `decoded` to find the stops without decoding bodies again.
    """

    def build_entries(kind: RequestKind) -> DataFrame:
        return landed.of(kind).withColumns(
            {
                "url": url_of(kind, settings),
                "kind": lit(kind.name),
                "outcome": when(col("body").isNull(), "broke").otherwise("replied"),
            }
        )

    calls = (
        schedule_calls(trips, landed, keys_only_settings(settings))
        if decoded is None
        else decoded
    )
    stops = find_stopping_calls(calls).withColumnRenamed("call", "stop")

    columns = ["trip_id", "url", "kind", "outcome"]
    departures, returns = (
        build_entries(kind).select(
            *columns, call_sort_key(kind, settings).alias("call")
        )
        for kind in (DEPARTURES, ROUTE_SCHEDULE)
    )
    is_stopping_call = (col("call") == col("stop")) & (col("outcome") == "replied")
    schedules = (
        join_lookups(
            departures.union(returns), build_aggregate_lookup(stops, ["trip_id"])
        )
        .where(col("stop").isNull() | (col("call") <= col("stop")))
        .withColumn(
            "outcome", when(is_stopping_call, "stopped").otherwise(col("outcome"))
        )
    )
    return schedules.select(*columns).union(build_entries(QUOTE).select(*columns))


def with_request_url(
    routes: DataFrame, landed: Landed, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Add the `url` of the schedule request that returned each harvested route."""

    def get_request_urls(kind: RequestKind, direction: str) -> DataFrame:
        request_urls = landed.of(kind).select(
            "response_id", url_of(kind, settings).alias("url")
        )
        return tag_direction(request_urls, direction)

    urls = (
        get_request_urls(DEPARTURES, OUTBOUND)
        .union(get_request_urls(ROUTE_SCHEDULE, INBOUND))
        .distinct()
    )
    return join_lookups(routes, Lookup(urls, ["direction", "response_id"]))
