"""Geospatial and graph analysis of the airport network."""

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import geography, network
from tripframe.operators.dimensions import get_first_records
from tripframe.sources.tables import read_table


def fewest_legs_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from a home airport to each airport, per flight date."""
    return network.fewest_legs(read_table(spark, data_dir, "flights"))


def cheapest_multi_leg_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest total fare from a home airport to each airport by combining one-way fares."""
    return network.cheapest_fares(read_table(spark, data_dir, "quote_responses"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival time per trip and airport, allowing any number of connections."""
    trips = read_table(spark, data_dir, "trips")
    return network.earliest_arrivals(trips, read_table(spark, data_dir, "flights"))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's centrality in each month's network to identify connection hubs."""
    return network.rank_hubs(read_table(spark, data_dir, "flights"))


def airport_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group destinations into connected components, linking airports at most 60 km apart."""
    return geography.airport_areas(read_table(spark, data_dir, "routes"))


def nearby_cheaper_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a cheaper alternative airport within 150 km for each destination and date."""
    airports = get_first_records(read_table(spark, data_dir, "airport_records"))
    return geography.find_cheaper_neighbours(
        read_table(spark, data_dir, "routes"), airports
    )
