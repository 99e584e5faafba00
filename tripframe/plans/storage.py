"""Storage for routes and search results: persistent tables, upserts and views."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from tripframe.config import OUTBOUND
from tripframe.functions.fares import normalize_fare
from tripframe.functions.times import timestamp_ntz_lit
from tripframe.jobs.loading import CurrentRoutes, RouteTable
from tripframe.jobs.retiring import RouteStore
from tripframe.jobs.searching import ItineraryTable
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS, FLIGHT_KEYS
from tripframe.operators.itineraries import find_itineraries, weekend_itineraries
from tripframe.operators.line_census import profile_json_keys
from tripframe.scaling.joins import join_lookups, build_aggregate_lookup
from tripframe.scaling.workspace import resolve_output_folder, new_scratch_folder
from tripframe.sources.route_files import append_routes, read_lines
from tripframe.sources.tables import read_table
from tripframe.sources.views import publish_table_view


def route_line_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the raw route lines before loading."""
    return profile_json_keys(read_table(spark, data_dir, "route_lines"))


def upsert_current_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert loaded routes and pending route lines into a table with one current row per flight.

    The most recently fetched row replaces all columns, so reruns do not duplicate search results.
    Invalid lines are quarantined, and an interrupted merge is safe to retry.
    """
    current_routes = CurrentRoutes(
        spark, resolve_output_folder(spark, out_dir, "current")
    )
    current_routes.merge_routes(read_table(spark, data_dir, "routes"))
    current_routes.merge_lines(read_table(spark, data_dir, "route_lines"))
    return current_routes.read().select(
        *FLIGHT_KEYS,
        "departureDate",
        "departureTime",
        "direction",
        "minFare",
        "fetchedAt",
        "source",
        "source_id",
    )


def retire_flown_harvests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = (date(2025, 3, 30), date(2025, 6, 1), date(2025, 6, 1)),
) -> DataFrame:
    """For each run date, move fully departed harvests from the live table to the archive.

    Each harvest moves atomically, so no round trip is split, and rerunning a date is idempotent.
    The result is read from both stored tables and contains every route exactly once.
    """
    store = RouteStore(spark, resolve_output_folder(spark, out_dir, "route_store"))
    store.add(read_table(spark, data_dir, "routes"))
    for run_date in run_dates:
        store.retire(run_date)
    fare = normalize_fare("minFare").alias("minFare")
    return store.everything().select(
        "route_id",
        "harvest_id",
        "place",
        "retired_on",
        *AIRPORT_CODE_COLUMNS,
        "departureTime",
        fare,
    )


def search_reloaded_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all harvests to shared route files, then reload and search them.

    Each line includes its harvest ID, so the result matches `weekend_itineraries` regardless of
    file layout. This demonstrates that an archive can be restored. Each call creates a new archive.
    """
    archive_dir = resolve_output_folder(spark, out_dir, f"archives/{uuid.uuid4().hex}")
    routes = read_table(spark, data_dir, "routes")
    is_outbound = col("direction").eqNullSafe(OUTBOUND)
    for direction_filter in (is_outbound, ~is_outbound):
        append_routes(routes.where(direction_filter), f"{archive_dir}/files")
    restored_table = RouteTable(spark, f"{archive_dir}/loaded")
    restored_table.load(read_lines(spark, f"{archive_dir}/files"))
    return weekend_itineraries(restored_table.routes()).select(
        "harvest_id",
        "flight_id",
        *AIRPORT_CODE_COLUMNS,
        "arrival_city",
        "departureTime",
        "inbound_flight_id",
        "inbound_arrivalAirportFsCode",
        "inbound_departureTime",
        "min_total_fare",
        "outbound_flights_per_day",
        "inbound_flights_per_day",
        "is_true_total_price",
    )


def append_itineraries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_cutoff: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Append itineraries in two batches, earlier harvests first, and summarize the table.

    A harvest belongs to the first batch if it started before `batch_cutoff`. The result has one
    row per harvest and destination, read from the stored table, for load reconciliation.
    """
    routes = read_table(spark, data_dir, "routes")
    lowcost_names = read_table(spark, data_dir, "lowcost_names")
    is_early = (F.min("fetchedAt") < timestamp_ntz_lit(batch_cutoff)).alias("is_early")
    harvest_lookup = build_aggregate_lookup(
        routes.groupBy("harvest_id").agg(is_early), ["harvest_id"]
    )
    routes = join_lookups(routes, harvest_lookup)

    table = ItineraryTable(spark, resolve_output_folder(spark, out_dir, "itineraries"))
    table.append_search(routes.where(col("is_early")), lowcost_names)
    table.append_search(routes.where(~col("is_early")), lowcost_names)

    both_lowcost = (col("is_lowcost") == "Y") & (col("inbound_is_lowcost") == "Y")
    grouped_itineraries = table.read_numbered().groupBy(
        "harvest_id",
        col("arrivalAirportFsCode").alias("destination"),
        col("batch").cast("int").alias("load_no"),
    )
    return grouped_itineraries.agg(
        count("*").alias("itineraries"),
        count_if(col("min_total_fare") == 0).alias("zero_totals"),
        F.sum("min_total_fare").alias("fare_sum"),
        count_if(both_lowcost).alias("both_lowcost"),
    )


def publish_itinerary_view(
    spark: SparkSession, data_dir: str, name: str = "weekend_itineraries"
) -> DataFrame:
    """Publish an itinerary view with a 48-hour TTL and summarize its contents over time.

    Using a simulated clock, the view is published at hour 0 and replaced at hour 24 with only the
    priced trips. It is read at hours 1, 25, 71 and 72, and has expired by the last read.
    """
    hour_variable = f"{name}_hour"
    clock = f"timestamp_seconds({hour_variable} * 3600)"

    def set_clock(hour: int) -> None:
        spark.sql(f"DECLARE OR REPLACE VARIABLE {hour_variable} INT DEFAULT {hour}")

    def summarize_at(hour: int) -> DataFrame:
        set_clock(hour)
        return spark.table(name).agg(
            lit(hour).alias("read_hour"),
            count("*").alias("itineraries"),
            count_distinct("arrivalAirportFsCode").alias("destinations"),
            zeroifnull(F.sum("min_total_fare")).alias("fare_sum"),
        )

    routes = read_table(spark, data_dir, "routes")
    results_dir = new_scratch_folder(spark)
    find_itineraries(
        routes, read_table(spark, data_dir, "lowcost_names")
    ).write.parquet(results_dir)
    set_clock(0)
    publish_table_view(spark, results_dir, name, clock=clock, temporary=True)
    summaries = [summarize_at(1)]
    set_clock(24)
    publish_table_view(
        spark,
        results_dir,
        name,
        clock=clock,
        where="min_total_fare > 0",
        temporary=True,
    )
    summaries += [summarize_at(25), summarize_at(71), summarize_at(72)]
    return reduce(DataFrame.union, summaries)
