"""Estimate fares that the quote service did not return.

A fare is modelled as a product of factors for distance, both airports, carrier, travel week and
booking lead time. The model is fitted as a ridge regression on the log fare.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    floor,
    lit,
    log1p,
    nanvl,
    next_day,
    rint,
    when,
    zeroifnull,
)

from tripframe.config import OUTBOUND
from tripframe.functions.fares import normalize_fare
from tripframe.functions.geo import great_circle_km
from tripframe.functions.times import date_of
from tripframe.models.features import clamp
from tripframe.operators.route_stats import COORDINATE_COLUMNS
from tripframe.scaling.workspace import materialize

_NUM_HASH_FEATURES = 2**15
_MAX_LOG_FARE = 20.0


def _feature_columns() -> dict[str, Column]:
    is_outbound = col("direction") == OUTBOUND
    departure_airport = col("departureAirportFsCode")
    arrival_airport = col("arrivalAirportFsCode")
    departure_date = date_of("departureTime")
    log_km = nanvl(log1p(great_circle_km(*COORDINATE_COLUMNS)), lit(None))
    return {
        "log_km": zeroifnull(rint(log_km * 20) / 20),
        "has_km": log_km.isNotNull(),
        "home": when(is_outbound, departure_airport).otherwise(arrival_airport),
        "away": when(is_outbound, arrival_airport).otherwise(departure_airport),
        "carrier": col("carrierFsCode"),
        # Weeks end on Tuesday so that a long weekend falls within a single week.
        "week": next_day(departure_date, "Wednesday").cast("string"),
        "lead_weeks": floor(datediff(departure_date, date_of("fetchedAt")) / 7).cast(
            "string"
        ),
    }


@dataclass(frozen=True)
class FareModel:
    """A fitted fare model. Without training data, `stages` is None and every estimate is 0."""

    stages: PipelineModel | None

    @classmethod
    def fit(cls, routes: DataFrame) -> "FareModel":
        """Fit the model on the priced routes.

        Routes with identical features are aggregated into one weighted row. This gives the same
        least-squares fit and keeps solver iterations from slowing down as harvests accumulate.
        """
        features = _feature_columns()
        fare = normalize_fare("minFare")
        training_df = materialize(
            routes.where(fare >= 0)
            .withColumns(features)
            .groupBy(*features)
            .agg(avg(log1p(fare)).alias("label"), count("*").alias("weight"))
        )
        if training_df.isEmpty():
            return cls(None)
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        ridge = LinearRegression(
            weightCol="weight", regParam=0.01, solver="l-bfgs", maxIter=15
        )
        return cls(Pipeline(stages=[hasher, ridge]).fit(training_df))

    def save(self, path: str) -> None:
        """Save the model to a new directory so later harvests can be priced without refitting."""
        if self.stages is None:
            raise ValueError("the model has learned from no fare")
        self.stages.save(path)

    @classmethod
    def load(cls, path: str) -> "FareModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def estimate(self, routes: DataFrame) -> DataFrame:
        """Add a finite, non-negative `estimate`. Codes unseen in training contribute no factor."""
        if self.stages is None:
            return routes.withColumn("estimate", lit(0.0))
        predictions = self.stages.transform(routes.withColumns(_feature_columns()))
        fare = expm1(clamp(col("prediction"), 0.0, _MAX_LOG_FARE))
        return predictions.select(*routes.columns, fare.alias("estimate"))


def estimate_fares(routes: DataFrame, held_out: Column) -> DataFrame:
    """Estimate fares for all unpriced routes, and for held-out routes to evaluate accuracy."""
    flagged_df = routes.withColumns(
        {"held_out": held_out, "minFare": normalize_fare("minFare")}
    )
    model = FareModel.fit(flagged_df.where(~col("held_out")))
    scoring_df = flagged_df.where(col("held_out") | col("minFare").isNull())
    return model.estimate(scoring_df).select(
        "route_id", "held_out", "minFare", "estimate"
    )
