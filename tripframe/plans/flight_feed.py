"""Queries over the feed of flat flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tripframe.config import OUTBOUND
from tripframe.jobs.flight_feed import DestinationSet, store_validated
from tripframe.operators import destinations, flights
from tripframe.operators.dimensions import get_first_records
from tripframe.operators.enrich import enrich
from tripframe.operators.legs import filter_direction
from tripframe.operators.quotes import trip_fares
from tripframe.scaling.workspace import resolve_output_folder
from tripframe.sources.tables import read_table

RECORD_COLUMNS = ("record_id", "trip_id", *flights.FLIGHT_KEYS, "departureTime")


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich distinct records with fare, airport and airline data, with nulls where unmatched."""
    records = read_table(spark, data_dir, "flights").select(*RECORD_COLUMNS)
    enriched = enrich(
        flights.parse_times(records),
        trip_fares(read_table(spark, data_dir, "quote_responses")),
        get_first_records(read_table(spark, data_dir, "airport_records")),
        get_first_records(read_table(spark, data_dir, "airline_records")),
        drop_copies=True,
    )
    return enriched.drop("quote")


def reachable_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound flights from each trip's reachable destinations."""
    records = read_table(spark, data_dir, "flights").select(*RECORD_COLUMNS)
    return destinations.reachable_returns(read_table(spark, data_dir, "trips"), records)


def merge_destinations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily destinations from the routes, merge in those from the feed and flag new ones."""
    destination_set = DestinationSet(
        spark, resolve_output_folder(spark, out_dir, "destinations")
    )
    outbound = filter_direction(read_table(spark, data_dir, "routes"), OUTBOUND)
    destination_set.merge(destinations.daily_destinations(outbound))
    feed = flights.filter_valid_flights(read_table(spark, data_dir, "flights"))
    return destination_set.merge(
        destinations.daily_destinations(destinations.filter_home_departures(feed))
    )


def validate_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the records into clean and quarantine tables, and return the validation errors.

    A record with an unknown code or an invalid departure time would abort its trip's harvest.
    """
    validated = store_validated(
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airport_records"),
        read_table(spark, data_dir, "airline_records"),
        resolve_output_folder(spark, out_dir, "flights"),
    )
    errors = validated.quarantine.select("record_id", "trip_id", inline("problems"))
    return errors.select("record_id", "problem", "trip_id", "bad_value")


def collapse_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate codeshares to one row per physical flight so they don't count as alternatives."""
    return flights.collapse_codeshares(read_table(spark, data_dir, "flights"))


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-stop itineraries from a home airport with a layover of 45 to 240 minutes."""
    return flights.one_stop_connections(read_table(spark, data_dir, "flights"))
