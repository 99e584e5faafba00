"""Score how closely each carrier resembles the listed low-cost carriers.

The model is a ridge regression of the `listed` label on a carrier's operating features. Its
leave-one-out predictions have an exact closed form given a single fit on all carriers. No score
therefore depends on the carrier's own label, or on a fold assignment derived from its code.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    log1p,
    posexplode,
    transform,
    try_divide,
    zip_with,
)

from tripframe.config import LOWCOST_NAMES
from tripframe.functions.fares import normalize_fare
from tripframe.models.features import clamp, standardize_features
from tripframe.operators.enrich import LowCostNames, flag_low_cost
from tripframe.scaling.workspace import materialize

_RIDGE_PENALTY = 1.0
_NEUTRAL_PROBABILITY = 0.5


def _route_features() -> dict[str, Column]:
    """Return the route-level features that are averaged per carrier."""
    return {
        "one_cabin": (array_size("serviceClasses") == 1).cast("double"),
        "restricted": (array_size("trafficRestrictions") > 0).cast("double"),
        "sold_by_others": (array_size("codeshares") > 0).cast("double"),
        "log_fare": log1p(normalize_fare("minFare")),
    }


def _build_carrier_profiles(
    routes: DataFrame, lowcost_names: LowCostNames, min_routes: int
) -> DataFrame:
    """Compute each carrier's operated route count, label, feature means and main aircraft share."""
    features = _route_features()
    operated_routes = routes.where(~coalesce("isCodeshare", lit(False)))
    per_aircraft = (
        flag_low_cost(operated_routes, lowcost_names)
        .groupBy("carrierFsCode", "flightEquipmentIataCode")
        .agg(
            count("*").alias("routes"),
            count("flightEquipmentIataCode").alias("typed"),
            bool_or(col("is_lowcost") == "Y").alias("listed"),
            *[F.sum(value).alias(f"{name}_sum") for name, value in features.items()],
            *[count(value).alias(f"{name}_count") for name, value in features.items()],
        )
    )
    means = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in features
    ]
    profiles = per_aircraft.groupBy("carrierFsCode").agg(
        F.sum("routes").alias("routes"),
        bool_or("listed").alias("listed"),
        try_divide(F.max("typed"), F.sum("typed")).alias("main_aircraft_share"),
        *means,
    )
    return profiles.where(col("routes") >= min_routes)


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def score_carriers(
    routes: DataFrame, lowcost_names: LowCostNames = LOWCOST_NAMES, min_routes: int = 20
) -> DataFrame:
    """Return each carrier's leave-one-out probability, from 0 to 1, of being listed as low-cost."""
    profiles = materialize(_build_carrier_profiles(routes, lowcost_names, min_routes))
    features = [col(name) for name in (*_route_features(), "main_aircraft_share")]
    terms = [lit(1.0), *standardize_features(profiles, features)]
    design_df = profiles.withColumn("terms", array(*terms))
    x = col("terms")
    y = col("listed").cast("double") - _NEUTRAL_PROBABILITY

    # The Gram matrix X^T X, augmented with X^T y as the last column.
    gram = np.zeros((len(terms), len(terms) + 1))
    products = (
        design_df.select("*", posexplode(x).alias("row", "a"))
        .select("row", "a", posexplode(array_append(x, y)).alias("column", "b"))
        .groupBy("row", "column")
        .agg(F.sum(col("a") * col("b")))
    )
    for row, column, value in products.collect():
        gram[row, column] = value
    inverse = np.linalg.inv(gram[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)))

    fitted = _dot_product(x, lit((inverse @ gram[:, -1]).tolist()))
    leverage = _dot_product(
        x, transform(lit(inverse.tolist()), lambda row: _dot_product(row, x))
    )
    loo_prediction = (fitted - leverage * y) / (1 - leverage)
    score = clamp(loo_prediction + _NEUTRAL_PROBABILITY, 0.0, 1.0)
    return design_df.select("carrierFsCode", "routes", "listed", score.alias("score"))
