"""Fare queries over the quote responses."""

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import quotes
from tripframe.scaling.workspace import resolve_output_folder
from tripframe.sources.batch_tables import write_version
from tripframe.sources.tables import read_table


def first_quote_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response's first quoted fare per trip, market, route and date."""
    return quotes.build_fare_table(read_table(spark, data_dir, "quote_responses"))


def fare_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 fare history for each route and date."""
    history = quotes.fare_history(read_table(spark, data_dir, "quote_responses"))
    return write_version(history, resolve_output_folder(spark, out_dir, "fare_history"))


def fill_fares_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing route fares with the latest quote as of each route's fetch time.

    Without a fare, their trips would be treated as free and rank first in search results.
    """
    routes = read_table(spark, data_dir, "routes")
    return quotes.fares_as_of(routes, read_table(spark, data_dir, "quote_responses"))


def first_quote_overcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and by how much the first quote exceeds the cheapest one, per route.

    Harvests use the first quote as the fare, so this measures how much they overstate prices.
    """
    return quotes.first_quote_overcharge(read_table(spark, data_dir, "quote_responses"))


def booking_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares with their route-date mean, by origin and booking lead time in weeks."""
    return quotes.booking_lead_curve(read_table(spark, data_dir, "quote_responses"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of quoted fares per route.

    These serve as low, typical and high benchmarks for evaluating a new price.
    """
    return quotes.fare_quantiles(read_table(spark, data_dir, "quote_responses"))
