"""Machine learning plans for fare prediction, carrier scoring and destination clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripframe.models.destination_kinds import (
    cluster_profiles,
    build_destination_profiles,
)
from tripframe.models.fare_estimates import estimate_fares
from tripframe.models.fare_rises import predict_rises
from tripframe.models.lowcost_scores import score_carriers
from tripframe.sources.tables import read_table


def estimate_missing_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing fares, holding out every fifth harvest for evaluation."""
    is_held_out = col("harvest_id") % 5 == 0
    return estimate_fares(read_table(spark, data_dir, "routes"), is_held_out)


def predict_fare_rise(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2025, 4, 15)
) -> DataFrame:
    """Predict the probability that the fare for a route and date is higher at the next harvest.

    The model is trained only on data known before `held_out_from`; later rows are for evaluation.
    """
    return predict_rises(read_table(spark, data_dir, "quote_responses"), held_out_from)


def spot_lowcost_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airline's similarity to the listed low-cost carriers to find unlisted ones."""
    routes = read_table(spark, data_dir, "routes")
    return score_carriers(routes, read_table(spark, data_dir, "lowcost_names"))


def cluster_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group destinations into six clusters for recommending similar destinations."""
    routes = read_table(spark, data_dir, "routes")
    lowcost_names = read_table(spark, data_dir, "lowcost_names")
    return cluster_profiles(build_destination_profiles(routes, lowcost_names))
