"""Streaming jobs that use the tables in the data directory as file sources.

Each call processes all available files. Calling it again with the same `out_dir` resumes the job
and processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tripframe.plans.harvest import ROUTE_COLUMNS
from tripframe.scaling.workspace import resolve_output_folder
from tripframe.sources.responses import union_schedule_responses
from tripframe.sources.tables import read_table, stream_table
from tripframe.streaming.harvest import DestinationAnnouncer, RouteIngest
from tripframe.streaming.job import BATCH_BYTES
from tripframe.streaming.quotes import FailureRates, FareDropAlerts, LatestFares
from tripframe.streaming.routes import PairEmitter


def incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich and append routes as schedule responses arrive.

    Each trip's airports and airlines persist across batches. Invalid flights are quarantined.
    """
    responses = union_schedule_responses(
        stream_table(spark, data_dir, "departure_responses"),
        stream_table(spark, data_dir, "route_responses"),
    )
    quotes = read_table(spark, data_dir, "quote_responses")
    job = RouteIngest(spark, resolve_output_folder(spark, out_dir, "ingest"), quotes)
    return job.catch_up(responses).select(*ROUTE_COLUMNS)


def incremental_destinations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each destination once per trip to avoid duplicate searches for return flights."""
    job = DestinationAnnouncer(
        spark, resolve_output_folder(spark, out_dir, "announcements")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "departure_responses", BATCH_BYTES)
    )


def stream_round_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each evening round trip as soon as both of its legs have been harvested."""
    job = PairEmitter(spark, resolve_output_folder(spark, out_dir, "round_trips"))
    return job.catch_up(stream_table(spark, data_dir, "routes", BATCH_BYTES))


def stream_latest_fares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep a table of current and lowest fares up to date as quotes arrive."""
    job = LatestFares(spark, resolve_output_folder(spark, out_dir, "latest_fares"))
    return job.catch_up(stream_table(spark, data_dir, "quote_responses", BATCH_BYTES))


def stream_fare_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever the fare for a route and date drops by 20% or more."""
    job = FareDropAlerts(spark, resolve_output_folder(spark, out_dir, "fare_drops"))
    return job.catch_up(stream_table(spark, data_dir, "quote_responses"))


def stream_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute quote service failure rates over 15-minute windows that slide every 5 minutes.

    A call counts as failed if it returns no quote list, and as unpriced if the list has no fare.
    """
    job = FailureRates(spark, resolve_output_folder(spark, out_dir, "failure_rates"))
    return job.catch_up(stream_table(spark, data_dir, "quote_responses", BATCH_BYTES))
