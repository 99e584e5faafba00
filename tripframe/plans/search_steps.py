"""Individual steps of the main search, for debugging results or composing other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, hour, lit

from tripframe.config import DEFAULT_SEARCH, OUTBOUND
from tripframe.functions import fares, labels
from tripframe.functions.times import date_of, time_of_day
from tripframe.operators import enrich, itineraries, legs
from tripframe.operators.flights import FLIGHT_KEYS
from tripframe.plans.search import CHOSEN_CARRIERS
from tripframe.sources import views
from tripframe.sources.tables import read_table

_ROUTE_COLUMNS = (
    "route_id",
    "harvest_id",
    "direction",
    *FLIGHT_KEYS,
    "departureTime",
    "carrier_name",
)
_PAIR_COLUMNS = (*legs.LEG_ID_COLUMNS, *legs.PAIR_KEYS)


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = _routes(spark, data_dir)
    return itineraries.pair_legs(legs.first_legs(routes), legs.second_legs(routes))


def filter_outbound_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound routes, the candidates for a first leg."""
    return legs.filter_direction(_routes(spark, data_dir), OUTBOUND).select(
        *_ROUTE_COLUMNS
    )


def filter_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter routes by each leg's departure hours and union the results, labelled by leg."""
    routes = _routes(spark, data_dir).select(*_ROUTE_COLUMNS)
    first = legs.filter_departure_hours(routes, DEFAULT_SEARCH.outbound_hours)
    second = legs.filter_departure_hours(routes, DEFAULT_SEARCH.inbound_hours)
    return first.withColumn("leg", lit("first")).union(
        second.withColumn("leg", lit("second"))
    )


def filter_carriers(
    spark: SparkSession, data_dir: str, carriers: Sequence[str] = CHOSEN_CARRIERS
) -> DataFrame:
    """Filter routes to the given carriers."""
    return legs.filter_carriers(_routes(spark, data_dir), carriers).select(
        *_ROUTE_COLUMNS
    )


def flag_low_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each route's carrier is on the low-cost list."""
    lowcost_names = read_table(spark, data_dir, "lowcost_names")
    flagged_routes = enrich.flag_low_cost(_routes(spark, data_dir), lowcost_names)
    return flagged_routes.select("route_id", "carrier_name", "is_lowcost")


def flight_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each route's flight ID from its carrier code, flight number and departure date."""
    label = labels.flight_id("carrierFsCode", "flightNumber", "departureTime")
    return _routes(spark, data_dir).select("route_id", label.alias("flight_id"))


def geo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each route's arrival coordinates and city as a map label."""
    label = labels.geo_label("arrival_latitude", "arrival_longitude", "arrival_city")
    return _routes(spark, data_dir).select(
        "route_id", label.alias("arrival_city_lat_lon")
    )


def departure_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each route's departure date, time of day, hour and day of month."""
    return _routes(spark, data_dir).select(
        "route_id",
        date_of("departureTime").alias("departureDate"),
        time_of_day("departureTime").alias("departureTime"),
        hour("departureTime").cast("long").alias("departureHour"),
        dayofmonth("departureTime").alias("day_of_month"),
    )


def normalize_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's fare, converting NaN to null."""
    fare = fares.normalize_fare("minFare")
    return _routes(spark, data_dir).select("route_id", fare.alias("minFare"))


def pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's route IDs and join keys (harvest and destination airport)."""
    return _pairs(spark, data_dir).select(*_PAIR_COLUMNS)


def total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each pair's rounded fares, or 0 if either fare is missing."""
    return _pairs(spark, data_dir).select(*_PAIR_COLUMNS, "min_total_fare")


def order_by_total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all pairs by total fare, ascending."""
    return itineraries.order_by_total_fare(total_fare(spark, data_dir))


def outbound_flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair, count the pairs that share its first leg's airports and day of month."""
    pairs = itineraries.build_pairs_with_counts(_routes(spark, data_dir))
    return pairs.select(*_PAIR_COLUMNS, "outbound_flights_per_day")


def inbound_flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair, count the pairs that share its second leg's airports and day of month."""
    pairs = itineraries.build_pairs_with_counts(_routes(spark, data_dir))
    return pairs.select(*_PAIR_COLUMNS, "inbound_flights_per_day")


def flag_true_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs with no alternatives, where the total fare is known to apply to that pair."""
    pairs = itineraries.build_pairs_with_counts(_routes(spark, data_dir))
    return pairs.select(*_PAIR_COLUMNS, "is_true_total_price")


def project_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every pair to the search output schema, without sorting."""
    lowcost_names = read_table(spark, data_dir, "lowcost_names")
    return itineraries.find_itineraries(_routes(spark, data_dir), lowcost_names)


def publish_view(
    spark: SparkSession, data_dir: str, name: str = "itineraries"
) -> DataFrame:
    """Publish the search result as a view with a 48-hour TTL and return it as a DataFrame."""
    views.publish_view(project_itinerary(spark, data_dir), name)
    return spark.table(name)
