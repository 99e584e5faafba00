"""Find the destinations reachable on a trip and the return flights from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, hour, lit, when

from tripframe.config import DEFAULT_HARVEST, HOME_AIRPORTS, INBOUND, HarvestSettings
from tripframe.functions.times import date_of
from tripframe.operators.enrich import tag_direction
from tripframe.operators.flights import filter_valid_flights
from tripframe.operators.trips import trip_dates
from tripframe.scaling.joins import Lookup, join_lookups


def distinct_destinations(
    flights: DataFrame, per: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the distinct arrival airports as `destination` for each `per` group (default: trip)."""
    destinations = flights.select(
        *per, col("arrivalAirportFsCode").alias("destination")
    )
    return destinations.where(col("destination").isNotNull()).dropDuplicates()


def daily_destinations(flights: DataFrame) -> DataFrame:
    """Return the distinct arrival airports per departure date. Flight times must be parsed."""
    dated_flights = flights.withColumn("flight_date", date_of("departureTime"))
    return distinct_destinations(dated_flights, per=["flight_date"])


def filter_home_departures(
    flights: DataFrame, home_airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Keep the flights that depart from a home airport."""
    return flights.where(col("departureAirportFsCode").isin(*home_airports))


def merge_destinations(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate inputs with the same columns; `status` is 'known', 'new' or 'both'."""
    combined = known.withColumn("status", lit("known")).unionByName(
        incoming.withColumn("status", lit("new"))
    )
    is_new = col("status") == "new"
    status = (
        when(bool_and(is_new), "new").when(bool_or(is_new), "both").otherwise("known")
    )
    return combined.groupBy(*known.columns).agg(status.alias("status"))


def reachable_returns(
    trips: DataFrame, flights: DataFrame, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Find the distinct return flights from each trip's destinations on its inbound date."""
    valid_flights = filter_valid_flights(flights)
    departures = filter_home_departures(valid_flights, settings.homes).where(
        hour("departureTime").between(*settings.hours)
    )
    join_keys = ["trip_id", "outbound_date"]
    destinations = (
        distinct_destinations(
            departures.withColumn("outbound_date", date_of("departureTime")), join_keys
        )
        .join(trip_dates(trips), join_keys)
        .select(
            "trip_id",
            col("destination").alias("departureAirportFsCode"),
            "inbound_date",
        )
    )
    inbound = valid_flights.where(col("arrivalAirportFsCode").isin(*settings.homes))
    inbound = inbound.withColumn("inbound_date", date_of("departureTime"))
    lookup = Lookup(destinations, destinations.columns)
    return_flights = join_lookups(
        inbound.distinct(), lookup, how="inner", sized_by=inbound
    )
    return tag_direction(return_flights.drop("inbound_date"), INBOUND)
