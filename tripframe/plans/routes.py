"""Analytics and data quality reports on the stored routes."""

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import reruns, route_stats
from tripframe.sources.tables import read_table


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares above three times, or below a third of, the median for their airport pair.

    Outliers are likely bargains or errors. Pairs with fewer than five priced routes are skipped.
    """
    return route_stats.fare_outliers(read_table(spark, data_dir, "routes"))


def fare_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare per kilometre by home airport, distance band and carrier type."""
    routes = read_table(spark, data_dir, "routes")
    return route_stats.fare_per_km(routes, read_table(spark, data_dir, "lowcost_names"))


def lowcost_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals by home airport, country and month, with subtotals."""
    routes = read_table(spark, data_dir, "routes")
    return route_stats.lowcost_share_rollup(
        routes, read_table(spark, data_dir, "lowcost_names")
    )


def flight_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight_id values shared by more than one flight.

    The ID includes no airport, so check this before using it as a join key or to count flights.
    """
    return route_stats.flight_id_collisions(read_table(spark, data_dir, "routes"))


def route_flying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flight durations and each destination's time zone difference from local times."""
    return route_stats.estimate_flying_times(read_table(spark, data_dir, "routes"))


def lowcost_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged name variants of listed low-cost airlines so they can be added to the list."""
    routes = read_table(spark, data_dir, "routes")
    return route_stats.lowcost_name_gaps(
        routes, read_table(spark, data_dir, "lowcost_names")
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that were added, removed or rescheduled between runs of a harvest."""
    return reruns.schedule_changes(read_table(spark, data_dir, "routes"))


def rerun_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each harvest's appended run count and how much duplicates inflate search results."""
    return reruns.build_duplicate_report(read_table(spark, data_dir, "routes"))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct flight count per departure airport, by month and overall."""
    return route_stats.estimate_distinct_flights(read_table(spark, data_dir, "routes"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carrier and airport combinations that account for a large share of all routes."""
    return route_stats.busiest_routes(read_table(spark, data_dir, "routes"))
