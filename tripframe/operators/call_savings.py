"""Identify paid API calls that a harvest could skip.

Responses delivered more than once are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, weekday, when

from tripframe.sources.responses import QUOTE, decode_quotes, decode_schedules


def summarize_departure_yield(responses: DataFrame) -> DataFrame:
    """Count the flights returned by successful departure calls per airport, weekday and hour.

    `weekday` is 1 for Monday. An hour with an `empty_share` of 1 over many calls is not worth
    requesting on that weekday.
    """
    request_columns = [
        "origin",
        (weekday("flight_date") + 1).alias("weekday"),
        "hour_of_day",
    ]
    return (
        decode_schedules(responses)
        .where(col("failure").isNull())
        .select("response_id", *request_columns, array_size("flights").alias("listed"))
        .distinct()
        .groupBy("origin", "weekday", "hour_of_day")
        .agg(
            count("*").alias("calls"),
            F.sum("listed").alias("flights"),
            (count_if(col("listed") == 0) / count("*")).alias("empty_share"),
        )
    )


def summarize_repeated_quotes(responses: DataFrame) -> DataFrame:
    """Count repeated quote calls per trip and measure fare drift between them.

    A request has drifted if its calls returned different fares. `widest_drift` is the largest fare
    range of any request, relative to that request's lowest positive fare. It is null if the trip
    has no positive fare.
    """
    positive_fare = when(col("minFare") > 0, col("minFare"))
    requests = (
        decode_quotes(responses)
        .select(*QUOTE.keys, "response_id", "minFare")
        .distinct()
        .groupBy(*QUOTE.keys)
        .agg(
            count("*").alias("calls"),
            (F.max("minFare") > F.min("minFare")).alias("drifted"),
            (F.max(positive_fare) / F.min(positive_fare) - 1).alias("drift"),
        )
    )
    return requests.groupBy("trip_id").agg(
        count("*").alias("requests"),
        F.sum(col("calls") - 1).alias("repeated_calls"),
        count_if("drifted").alias("drifted_requests"),
        F.max("drift").alias("widest_drift"),
    )
