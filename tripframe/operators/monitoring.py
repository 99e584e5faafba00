"""Monitor calls to the schedule and quote APIs. Duplicate response deliveries are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, when

from tripframe.config import DEFAULT_HARVEST, HarvestSettings
from tripframe.functions.times import seconds_between
from tripframe.operators.requests import with_url
from tripframe.scaling.joins import merge_join
from tripframe.scaling.sequences import aggregate_preceding, prepare_ordered_rows, total
from tripframe.sources.responses import (
    QUOTE,
    REQUEST_KINDS,
    Landed,
    RequestKind,
    decode_quotes,
    decode_schedules,
    union_responses,
)


def call_outcomes(
    landed: Landed, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Return all responses with their `source`, `url`, `failure` and record count (`listed`).

    `listed` is the number of flights or quotes, or null if the response has no such array.
    """

    def decode_outcomes(kind: RequestKind) -> DataFrame:
        responses = with_url(landed.of(kind), kind, settings)
        if kind == QUOTE:
            return decode_quotes(responses).withColumnRenamed("quote_count", "listed")
        return decode_schedules(responses).withColumn("listed", array_size("flights"))

    return union_responses({kind: decode_outcomes(kind) for kind in REQUEST_KINDS})


def failed_requests(
    landed: Landed, settings: HarvestSettings = DEFAULT_HARVEST
) -> DataFrame:
    """Return every failed response with its request and `reason`, even if a retry succeeded."""
    failed = call_outcomes(landed, settings).where(col("failure").isNotNull())
    return failed.select(
        "source",
        "response_id",
        "trip_id",
        "origin",
        "dest",
        "flight_date",
        "hour_of_day",
        col("failure").alias("reason"),
        "error_text",
        "url",
    ).distinct()


def summarize_runs(trips: DataFrame, landed: Landed) -> DataFrame:
    """Summarize each trip's call, failure, flight and fare counts and its elapsed time."""
    is_quote = col("source") == QUOTE.table
    record_count = col("listed")
    counts = {
        "schedule_calls": count_if(~is_quote),
        "failed_schedule_calls": count_if(~is_quote & record_count.isNull()),
        "flights": F.sum(when(~is_quote, record_count)),
        "quote_calls": count_if(is_quote),
        "priced_quotes": count("minFare"),
    }
    trip_metrics = (
        call_outcomes(landed)
        .select("source", "response_id", "trip_id", "received_at", "listed", "minFare")
        .distinct()
        .groupBy("trip_id")
        .agg(
            F.max("received_at").alias("ended_at"),
            *[expr.alias(name) for name, expr in counts.items()]
        )
    )
    elapsed = seconds_between("started_at", "ended_at").alias("elapsed_seconds")
    summary = merge_join(trips, trip_metrics, ["trip_id"], "left").select(
        "trip_id", *counts, elapsed
    )
    return summary.fillna(0, list(counts))


def outage_streaks(landed: Landed, min_calls: int = 3) -> DataFrame:
    """Find streaks of at least `min_calls` consecutive failed calls per trip and source table.

    A call counts as failed if its response has no flights or quotes array.
    """
    keys = ["source", "trip_id"]
    is_successful = col("listed").isNotNull().alias("is_good")
    calls = call_outcomes(landed).select(
        *keys, "response_id", "received_at", is_successful
    )
    calls = prepare_ordered_rows(calls, keys, ["response_id"], sized_by=landed.all())
    # Gaps and islands: failed calls in a streak share the same count of preceding successful calls.
    calls = aggregate_preceding(
        calls, keys, ["response_id"], stretch=total(col("is_good").cast("int"))
    )
    return (
        calls.where(~col("is_good"))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
            count("*").alias("calls"),
            F.min("received_at").alias("began_at"),
            F.max("received_at").alias("ended_at"),
        )
        .where(col("calls") >= min_calls)
        .select(
            "source",
            "first_response_id",
            "trip_id",
            "last_response_id",
            "calls",
            "began_at",
            "ended_at",
        )
    )
