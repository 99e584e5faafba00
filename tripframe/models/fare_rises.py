"""Predict the probability that the fare for a route and day rises by the next harvest.

Fares increase as departure approaches, and unusually low fares tend to revert to the mean. A
logistic regression combines both effects. Features are point-in-time: they use only data received
up to each observation.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    signum,
    tanh,
    try_divide,
    zeroifnull,
)

from tripframe.config import DEFAULT_MARKET, Market
from tripframe.functions.times import date_of, timestamp_ntz_lit
from tripframe.operators.quotes import (
    ARRIVAL_ORDER,
    ROUTE_DAY,
    observation_struct,
    build_fare_timelines,
)
from tripframe.scaling.picks import last_per_key
from tripframe.scaling.sequences import (
    aggregate_preceding,
    aggregate_following,
    lowest,
    total,
)
from tripframe.scaling.workspace import materialize

_ROUTE_KEYS = ("origin", "dest")
_HISTORY_KEYS = {"route": _ROUTE_KEYS, "day": ROUTE_DAY}
# Log-fare deviations far beyond this are outliers, so the feature saturates to cap their influence.
_TYPICAL_DEVIATION = 0.3


def _build_snapshots(responses: DataFrame, market: Market) -> DataFrame:
    """Return each trip's latest observation per route and day.

    Adds `features` and the next observation as `following`.
    """
    days_left = greatest(datediff("flight_date", date_of("received_at")), lit(0))
    log_lead = log1p(days_left)
    log_fare = log1p(greatest("fare", lit(0.0)))
    features: list[Column] = [log_lead, days_left / 30, log_fare]

    observations = build_fare_timelines(responses, market, "trip_id", keys=_ROUTE_KEYS)
    for name, keys in _HISTORY_KEYS.items():
        sum_inputs = {
            f"{name}_count": lit(1),
            f"{name}_level": log_fare,
            f"{name}_lead": log_lead,
        }
        aggregations = {column: total(value) for column, value in sum_inputs.items()}
        observations = aggregate_preceding(
            observations, keys, ARRIVAL_ORDER, **aggregations
        )
        count, log_fare_sum, log_lead_sum = map(col, sum_inputs)
        features += [
            signum(count),
            zeroifnull(
                tanh((log_fare - try_divide(log_fare_sum, count)) / _TYPICAL_DEVIATION)
            ),
            zeroifnull(log_lead - try_divide(log_lead_sum, count)),
        ]
    observations = observations.withColumn("features", array(*features))
    latest_df = last_per_key(observations, ["trip_id", *ROUTE_DAY], ["response_id"])
    return aggregate_following(
        latest_df, ROUTE_DAY, ARRIVAL_ORDER, following=lowest(observation_struct())
    )


def predict_rises(
    responses: DataFrame, held_out_from: datetime, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return each snapshot's predicted `probability` of a rise and the actual outcome, `rose`.

    The model is trained only on outcomes known before `held_out_from`.
    """
    cutoff = timestamp_ntz_lit(held_out_from)
    output_columns = ["response_id", *ROUTE_DAY, "fare", "held_out", "rose"]
    outcomes = {
        "held_out": col("received_at") >= cutoff,
        "rose": col("following.fare") > col("fare"),
        "is_known": col("following.received_at") < cutoff,
    }
    snapshots = _build_snapshots(responses, market).withColumns(outcomes)
    snapshots = materialize(snapshots.select(*output_columns, "is_known", "features"))
    snapshots = snapshots.withColumn("features", array_to_vector("features"))

    training_df = snapshots.where("is_known").withColumn(
        "label", col("rose").cast("double")
    )
    num_samples, num_rises = training_df.agg(F.count("*"), count_if("rose")).first()
    if num_rises in (0, num_samples):
        return snapshots.select(
            *output_columns,
            lit((num_rises + 1) / (num_samples + 2)).alias("probability"),
        )
    model = LogisticRegression(regParam=0.001, maxIter=15).fit(training_df)
    rise_probability = vector_to_array("probability")[1]
    return model.transform(snapshots).select(
        *output_columns, rise_probability.alias("probability")
    )
