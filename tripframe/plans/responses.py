"""Plans that extract records from landed responses and report on API call outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import call_savings, dimensions, flights, monitoring
from tripframe.operators.enrich import flag_low_cost
from tripframe.scaling.workspace import resolve_output_folder
from tripframe.schemas import AIRLINE, AIRPORT
from tripframe.sources.batch_tables import write_version
from tripframe.sources.responses import read_landed_responses, read_schedules
from tripframe.sources.tables import read_table


def explode_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all schedule responses into a flat, typed table of flights."""
    return flights.explode_flights(read_schedules(spark, data_dir))


def first_seen_airports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the airport dimension table, keeping the earliest record per code."""
    occurrences = dimensions.sightings(
        read_schedules(spark, data_dir), "airports", AIRPORT
    )
    airports = dimensions.get_first_occurrences(occurrences)
    return write_version(airports, resolve_output_folder(spark, out_dir, "airports"))


def first_seen_airlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the airline dimension table with the earliest record per code and a low-cost flag."""
    occurrences = dimensions.sightings(
        read_schedules(spark, data_dir), "airlines", AIRLINE
    )
    lowcost_names = read_table(spark, data_dir, "lowcost_names")
    airlines = flag_low_cost(
        dimensions.get_first_occurrences(occurrences), lowcost_names, "name"
    ).select(*AIRLINE.names, "is_lowcost", "first_seen_at", "sightings")
    return write_version(airlines, resolve_output_folder(spark, out_dir, "airlines"))


def airport_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airports with conflicting records and whether the earliest is the most frequent."""
    occurrences = dimensions.sightings(
        read_schedules(spark, data_dir), "airports", AIRPORT
    )
    return dimensions.find_record_conflicts(occurrences)


def failed_request_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each failed response with its request and reason. The written report includes URLs."""
    report = monitoring.failed_requests(read_landed_responses(spark, data_dir))
    return write_version(
        report, resolve_output_folder(spark, out_dir, "failed_requests")
    ).drop("url")


def harvest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call, failure, flight and fare counts and elapsed time per trip."""
    trips = read_table(spark, data_dir, "trips")
    return monitoring.summarize_runs(trips, read_landed_responses(spark, data_dir))


def outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed calls, which cause silent data gaps."""
    return monitoring.outage_streaks(read_landed_responses(spark, data_dir))


def departure_request_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights per departure call by airport, weekday and hour to find hours to skip."""
    return call_savings.summarize_departure_yield(
        read_table(spark, data_dir, "departure_responses")
    )


def repeated_quote_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per trip the calls saved and price drift missed if fare requests were deduplicated."""
    return call_savings.summarize_repeated_quotes(
        read_table(spark, data_dir, "quote_responses")
    )
