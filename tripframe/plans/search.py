"""Weekend trip search queries over the routes table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripframe.config import SearchSettings
from tripframe.operators import deals, itineraries
from tripframe.operators.legs import LEG_ID_COLUMNS, PAIR_KEYS
from tripframe.sources.tables import read_table

CHOSEN_CARRIERS = ("Zephyrhop", "Quillwing")


def weekend_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main search: evening flight pairs with flags, fares and counts, cheapest first.

    Within a harvest, each outbound route departing in hours 17 to 21 is joined to every route
    departing its destination in hours 16 to 22. The total fare is 0 if either fare is missing.
    """
    routes = read_table(spark, data_dir, "routes")
    return itineraries.weekend_itineraries(
        routes, read_table(spark, data_dir, "lowcost_names")
    )


def carrier_filtered_itineraries(
    spark: SparkSession, data_dir: str, carriers: Sequence[str] = CHOSEN_CARRIERS
) -> DataFrame:
    """Run the main search restricted to the given carriers.

    Both legs' carrier names must exactly match an entry in `carriers`. Only matching pairs are
    counted as alternatives.
    """
    settings = SearchSettings(carriers=tuple(carriers))
    pairs = itineraries.build_pairs_with_counts(
        read_table(spark, data_dir, "routes"), settings
    )
    return itineraries.order_by_total_fare(pairs).select(
        *LEG_ID_COLUMNS,
        *PAIR_KEYS,
        "carrier_name",
        "inbound_carrier_name",
        "min_total_fare",
        "outbound_flights_per_day",
        "inbound_flights_per_day",
        "is_true_total_price",
    )


def strict_weekend_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid round trips after deduplicating reruns, sorting unpriced trips last.

    A round trip's second leg is an inbound route departing one to four days after the first. The
    queries below use the same definition of a round trip.
    """
    return itineraries.find_strict_itineraries(read_table(spark, data_dir, "routes"))


def open_jaw_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round trips that arrive at one airport and return from another in the same city.

    The main search excludes these because it joins legs on airport.
    """
    return itineraries.open_jaw_itineraries(read_table(spark, data_dir, "routes"))


def pair_counts_all_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main search's alternatives with legs paired across all harvests.

    The number of pairs is quadratic in table size, so they are counted without being materialized.
    """
    return itineraries.pair_counts(read_table(spark, data_dir, "routes"))


def cheapest_trip_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single cheapest round trip for each harvest, date and destination."""
    return deals.cheapest_trips(read_table(spark, data_dir, "routes"))


def hidden_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpriced round trips that are likely the cheapest and therefore worth requoting."""
    routes = read_table(spark, data_dir, "routes")
    return deals.hidden_bargains(routes, read_table(spark, data_dir, "quote_responses"))


def top_deals_per_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five cheapest destinations per home airport and date, returning to that airport."""
    return deals.top_deals(read_table(spark, data_dir, "routes"))


def cheapest_pairs_all_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten cheapest round trips per destination and date, pairing legs across harvests."""
    return deals.cheapest_across_harvests(read_table(spark, data_dir, "routes"))


def destination_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per destination with round-trip counts, fares and low-cost share."""
    routes = read_table(spark, data_dir, "routes")
    return deals.map_summary(routes, read_table(spark, data_dir, "lowcost_names"))


def weekend_fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination's lowest total fare by date, using each date's latest harvest."""
    return deals.fare_calendar(read_table(spark, data_dir, "routes"))


def price_stay_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers on the Pareto frontier of lowest fare and longest stay."""
    return deals.price_stay_frontier(read_table(spark, data_dir, "routes"))


def departure_hour_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate destination counts and fares by outbound and return hour.

    Shows what a traveller would gain by departing outside the search's evening hours.
    """
    return deals.hour_tradeoff(read_table(spark, data_dir, "routes"))


def flights_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evening outbound flights with no valid return flight, with the reason for each."""
    return deals.flights_without_return(read_table(spark, data_dir, "routes"))


def approx_trip_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total fare quantiles per destination, pairing legs across all harvests."""
    return deals.pair_price_quantiles(read_table(spark, data_dir, "routes"))
