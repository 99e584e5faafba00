"""Cluster destinations by traffic, price, evening flights and low-cost share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, count_if, hour, lit, log

from tripframe.config import DEFAULT_SEARCH, LOWCOST_NAMES, OUTBOUND, Span
from tripframe.functions.fares import normalize_fare
from tripframe.models.features import standardize_features
from tripframe.operators.enrich import LowCostNames, flag_low_cost
from tripframe.operators.legs import filter_direction
from tripframe.scaling.picks import median_per_key
from tripframe.scaling.workspace import materialize


def build_destination_profiles(
    routes: DataFrame,
    lowcost_names: LowCostNames = LOWCOST_NAMES,
    evening_hours: Span = DEFAULT_SEARCH.outbound_hours,
) -> DataFrame:
    """Compute the four clustering features for each destination with a priced outbound route."""
    histogram = (
        flag_low_cost(filter_direction(routes, OUTBOUND), lowcost_names)
        .groupBy(
            col("arrivalAirportFsCode").alias("destination"),
            normalize_fare("minFare").alias("fare"),
        )
        .agg(
            count("*").alias("flights"),
            count_if(hour("departureTime").between(*evening_hours)).alias("evening"),
            count_if(col("is_lowcost") == "Y").alias("lowcost"),
        )
    )
    profiles = median_per_key(
        histogram,
        ["destination"],
        "fare",
        "flights",
        routes=F.sum("flights"),
        evening_share=F.sum("evening") / F.sum("flights"),
        lowcost_share=F.sum("lowcost") / F.sum("flights"),
    )
    return profiles.dropna(subset="median").select(
        "destination",
        "routes",
        col("median").alias("median_fare"),
        "evening_share",
        "lowcost_share",
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` by running k-means to convergence on the standardized features."""
    profiles = materialize(profiles)
    features = [
        log("routes"),
        *map(col, ["median_fare", "evening_share", "lowcost_share"]),
    ]
    scaled_features = array(*standardize_features(profiles, features))
    # K-means needs two distinct points, which exist if any point differs from the mean.
    if profiles.where(array_max(scaled_features) > 0).isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=0.0, maxIter=300, predictionCol="cluster_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
