"""Refresh the fares of stored routes without refetching their schedules."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tripframe.config import HarvestSettings
from tripframe.functions.fares import normalize_fare
from tripframe.jobs.landing import LandingZone
from tripframe.operators.enrich import attach_fare
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS
from tripframe.operators.quotes import trip_fares
from tripframe.operators.requests import build_route_fare_requests, url_of
from tripframe.schemas import BOOLEAN, DOUBLE, build_schema
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.fetch import Transport, http_get
from tripframe.sources.responses import QUOTE, decode_quotes

_FAILURE_SCHEMA = "url string, response_id bigint, reason string, error_text string"


class RepricingResult(NamedTuple):
    """The routes and failed requests written by one repricing run."""

    routes: DataFrame
    failed_requests: DataFrame


def reprice(
    routes: DataFrame,
    output_dir: str,
    settings: HarvestSettings,
    transport: Transport = http_get,
) -> RepricingResult:
    """Request one quote per airport pair and day, and store all routes with their updated fares.

    Adds the columns `old_fare` and `repriced`; a route keeps its fare if no price was returned.
    Each run appends one batch to output_dir/routes and output_dir/failed_requests, and stores its
    responses under output_dir/landed with the batch number as their trip_id. This lets the next
    run resume an interrupted one without repeating any stored call.
    """
    spark = routes.sparkSession
    schema = build_schema(routes.schema, old_fare=DOUBLE, repriced=BOOLEAN)
    routes_table = BatchTable(spark, f"{output_dir}/routes", schema)
    failures_table = BatchTable(spark, f"{output_dir}/failed_requests", _FAILURE_SCHEMA)
    batch = routes_table.next_batch()

    flight_keys = [*AIRPORT_CODE_COLUMNS, "departureTime"]
    keyed_routes = routes.select(
        struct("*").alias("route"),
        *flight_keys,
        lit(batch).cast("long").alias("trip_id"),
    )
    responses = LandingZone(
        spark, f"{output_dir}/landed", settings, transport
    ).land_open(
        QUOTE,
        build_route_fare_requests(keyed_routes.dropna(subset=flight_keys), settings),
        lambda landed: landed.where(col("trip_id") == batch),
    )

    failures = (
        decode_quotes(responses)
        .withColumnRenamed("failure", "reason")
        .dropna(subset="reason")
    )
    failures_table.append(failures.withColumn("url", url_of(QUOTE, settings)), batch)
    quoted = attach_fare(keyed_routes, trip_fares(responses, settings.market))
    quoted = quoted.select("route.*", col("minFare").alias("new_fare"))
    old_fare = normalize_fare("minFare")
    fare_columns = {
        "old_fare": old_fare,
        "minFare": coalesce("new_fare", old_fare),
        "repriced": col("new_fare").isNotNull(),
    }
    routes_table.append(quoted.withColumns(fare_columns), batch)
    return RepricingResult(
        routes_table.read_batch(batch), failures_table.read_batch(batch)
    )
