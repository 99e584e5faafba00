"""Fares read from quote responses, and how they move over time.

An *observation* is a distinct response in the chosen market whose first quote has a price.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    get,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tripframe.config import DEFAULT_MARKET, Market
from tripframe.functions.fares import normalize_fare
from tripframe.functions.times import date_of, seconds_between
from tripframe.scaling.sequences import (
    aggregate_preceding,
    aggregate_following,
    highest,
    prepare_ordered_rows,
    lowest,
    total,
)
from tripframe.sources.responses import QUOTE, QUOTE_FAILURES, decode_quotes

ROUTE_DAY = ("origin", "dest", "flight_date")
ARRIVAL_ORDER = ("received_at", "response_id")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_OBSERVATION = (*ROUTE_DAY, *ARRIVAL_ORDER, "fare")


def filter_market(responses: DataFrame, market: Market) -> DataFrame:
    """The quote responses for exactly the market's country, currency and locale."""
    for name, value in market._asdict().items():
        responses = responses.where(col(name) == value)
    return responses


def build_fare_table(responses: DataFrame) -> DataFrame:
    """One row per trip, market, route and day, read from its last call only.

    `status` is 'priced', 'no_quote' or 'failed', and `calls` counts the distinct calls made.
    """
    decoded = decode_quotes(responses).withColumn("failed", col("failure").isNotNull())
    calls = decoded.select(*QUOTE.keys, "response_id", "failed", "minFare").distinct()
    fare = max_by("minFare", "response_id")
    status = (
        when(max_by("failed", "response_id"), "failed")
        .when(fare.isNull(), "no_quote")
        .otherwise("priced")
    )
    return calls.groupBy(*QUOTE.keys).agg(
        F.max("response_id").alias("response_id"),
        count("*").alias("calls"),
        status.alias("status"),
        fare.alias("minFare"),
    )


def trip_fares(responses: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """The `minFare` of each trip's last call per route and day; null if that call has no price.

    `quote` says which response that was and how it failed, if it did.
    """
    # Picking a number in place of the failure's name keeps this a hash aggregate.
    failures = lit(list(QUOTE_FAILURES))
    failure_no = max_by(array_position(failures, col("failure")), "response_id")
    failure = get(failures, (failure_no - 1).cast("int"))
    quote = struct(F.max("response_id").alias("response_id"), failure.alias("failure"))
    return (
        decode_quotes(filter_market(responses, market))
        .groupBy("trip_id", *ROUTE_DAY)
        .agg(max_by("minFare", "response_id").alias("minFare"), quote.alias("quote"))
    )


def filter_priced_responses(
    responses: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """The market's responses that have a `fare`. Those delivered twice are still there twice."""
    decoded = decode_quotes(filter_market(responses, market)).withColumnRenamed(
        "minFare", "fare"
    )
    return decoded.where(col("fare").isNotNull())


def observations(
    responses: DataFrame, market: Market = DEFAULT_MARKET, *also: str
) -> DataFrame:
    """Each observation's route and day, arrival, `fare` and any further decoded columns."""
    return (
        filter_priced_responses(responses, market)
        .select(*_OBSERVATION, *also)
        .distinct()
    )


def observation_struct() -> Column:
    """An observation as one value that compares by order of arrival."""
    return struct(*ARRIVAL_ORDER, "fare")


def build_fare_timelines(
    responses: DataFrame, market: Market, *also: str, keys: Sequence[str] = ROUTE_DAY
) -> DataFrame:
    """The `observations`, lined up for folds in order of arrival by these or any finer keys."""
    seen = filter_priced_responses(responses, market).select(*_OBSERVATION, *also)
    return prepare_ordered_rows(seen, keys, ARRIVAL_ORDER, sized_by=responses)


def fare_history(responses: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One version per route, day and stretch of equal fares, valid until the next one begins."""
    seen = build_fare_timelines(responses, market)
    seen = aggregate_following(
        seen, ROUTE_DAY, ARRIVAL_ORDER, following=lowest(observation_struct())
    )
    is_replaced = col("following.fare") != col("fare")
    seen = aggregate_preceding(
        seen, ROUTE_DAY, ARRIVAL_ORDER, changes=total(is_replaced.cast("int"))
    )
    version_no = (col("changes") + 1).cast("int").alias("version_no")
    return seen.groupBy(*ROUTE_DAY, version_no, "fare").agg(
        F.min("received_at").alias("valid_from"),
        F.max(when(is_replaced, col("following.received_at"))).alias("valid_to"),
        count("*").alias("observations"),
    )


def fares_as_of(
    routes: DataFrame, responses: DataFrame, market: Market = DEFAULT_MARKET, *keep: str
) -> DataFrame:
    """For each unpriced route, the last fare observed for its route and day when it was fetched.

    Routes and observations are laid on one timeline, along which the latest observation is
    carried. No route is ever compared with more than that one. `keep` names further route columns.
    """
    quoted = filter_priced_responses(responses, market).select(
        *ROUTE_DAY, "received_at", observation_struct().alias("quote")
    )
    asked = routes.where(normalize_fare("minFare").isNull()).select(
        col("departureAirportFsCode").alias("origin"),
        col("arrivalAirportFsCode").alias("dest"),
        date_of("departureTime").alias("flight_date"),
        col("fetchedAt").alias("received_at"),
        "route_id",
        "harvest_id",
        *keep,
    )
    # An observation has no route_id, so it sorts before a route of the same second.
    order = ["received_at", "route_id", "quote"]
    events = prepare_ordered_rows(
        quoted.unionByName(asked, allowMissingColumns=True),
        ROUTE_DAY,
        order,
        sized_by=responses.select(*ROUTE_DAY).union(asked.select(*ROUTE_DAY)),
    )
    filled = aggregate_preceding(events, ROUTE_DAY, order, known=highest(col("quote")))
    return filled.where(col("route_id").isNotNull()).select(
        "route_id",
        "harvest_id",
        "known.fare",
        "known.response_id",
        seconds_between("known.received_at", "received_at").alias("age_seconds"),
        *keep,
    )


def first_quote_overcharge(
    responses: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Per route, how often and by how much a later quote undercuts the first one."""
    gap = col("fare") - col("lowest_price")
    return (
        observations(responses, market, "lowest_price")
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("observations"),
            count_if(gap > 0).alias("undercut"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def booking_lead_curve(
    responses: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Per origin and weeks before departure, how fares compare with their route and day's mean.

    Only routes and days that were seen in at least two different weeks say anything about timing.
    """
    lead_days = datediff("flight_date", date_of("received_at"))
    weeks = (
        observations(responses, market)
        .where((col("fare") > 0) & (lead_days >= 0))
        .groupBy(*ROUTE_DAY, floor(lead_days / 7).cast("int").alias("lead_weeks"))
        .agg(count("*").alias("seen"), F.sum("fare").alias("fares"))
    )
    route_day = Window.partitionBy(*ROUTE_DAY)
    mean_fare = F.sum("fares").over(route_day) / F.sum("seen").over(route_day)
    compared = weeks.withColumns(
        {"ratios": col("fares") / mean_fare, "weeks": count("*").over(route_day)}
    )
    return (
        compared.where(col("weeks") > 1)
        .groupBy("origin", "lead_weeks")
        .agg(
            F.sum("seen").alias("observations"),
            count("*").alias("route_days"),
            (F.sum("ratios") / F.sum("seen")).alias("mean_ratio"),
        )
    )


def fare_quantiles(
    responses: DataFrame,
    market: Market = DEFAULT_MARKET,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Per route, observed fares whose rank is within 1 / accuracy of each quantile."""
    levels = percentile_approx("fare", list(quantiles.values()), accuracy)
    return (
        observations(responses, market)
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("observations"),
            *[levels[place].alias(name) for place, name in enumerate(quantiles)],
        )
    )
