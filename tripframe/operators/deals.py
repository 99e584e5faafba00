"""Round-trip analytics that avoid enumerating every round trip.

A destination with a million legs each way has a trillion round trips. Every job here first
pre-aggregates each side (to its cheapest legs, a fare histogram or a few sums) and joins only
those summaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    floor,
    hour,
    lag,
    lit,
    map_from_entries,
    rank,
    struct,
    try_divide,
    when,
)

from tripframe.config import (
    DEFAULT_MARKET,
    DEFAULT_SEARCH,
    LOWCOST_NAMES,
    Market,
    SearchSettings,
    Span,
)
from tripframe.functions.times import to_micros
from tripframe.operators.enrich import LowCostNames, flag_low_cost, prefix_columns
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS
from tripframe.operators.legs import (
    LEG_ID_COLUMNS,
    PAIR_KEYS,
    ROUND_TRIP_KEYS,
    first_legs,
    priced,
    return_legs,
    second_legs,
)
from tripframe.operators.quotes import QUANTILES, fares_as_of
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.picks import (
    first_per_key,
    last_per_key,
    median_per_key,
    top_n_per_key,
)
from tripframe.scaling.workspace import materialize

_ALL_DAY = Span(0, 23)
_MICROS_PER_MINUTE = 60_000_000


def _join_leg_summaries(
    outbound: DataFrame, inbound: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the outbound and inbound summaries and sum their fares into `total_fare`."""
    joined = merge_join(outbound, prefix_columns(inbound, "inbound_", keep=keys), keys)
    return joined.withColumn("total_fare", col("fare") + col("inbound_fare"))


def _multiply_sides(name: str) -> Column:
    return col(name) * col(f"inbound_{name}")


def cheapest_trips(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Return the cheapest round trip and the priced trip count per harvest, date and destination."""

    def get_cheapest_legs(legs: DataFrame) -> DataFrame:
        priced_legs = priced(legs).select(*ROUND_TRIP_KEYS, "fare", "route_id", "home")
        return first_per_key(
            priced_legs, ROUND_TRIP_KEYS, ["fare", "route_id"], legs=F.count("*")
        )

    outbound = get_cheapest_legs(first_legs(routes, search))
    inbound = get_cheapest_legs(return_legs(routes, search))
    return _join_leg_summaries(outbound, inbound, ROUND_TRIP_KEYS).select(
        "harvest_id",
        "outbound_date",
        "destination",
        *LEG_ID_COLUMNS,
        "home",
        col("inbound_home").alias("return_home"),
        "total_fare",
        _multiply_sides("legs").alias("options"),
    )


def hidden_bargains(
    routes: DataFrame,
    responses: DataFrame,
    search: SearchSettings = DEFAULT_SEARCH,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Find unpriced round trips that are cheaper than all priced ones at their last known quotes.

    Returns at most one row per harvest, date and destination. `priced_total` is the lowest priced
    total, and is null where no round trip has a price.
    """
    leg_columns = ["direction", *AIRPORT_CODE_COLUMNS, "departureTime", "carrier_name"]
    columns = ["route_id", "harvest_id", *leg_columns, "minFare"]
    imputed = fares_as_of(routes, responses, market, *leg_columns).withColumnRenamed(
        "fare", "minFare"
    )
    imputed = materialize(imputed.select(*columns).dropna(subset="minFare"))
    estimated_trips = cheapest_trips(routes.select(*columns).union(imputed), search)
    priced_trips = cheapest_trips(routes, search).select(
        *ROUND_TRIP_KEYS, col("total_fare").alias("priced_total")
    )
    is_cheaper = col("priced_total").isNull() | (
        col("total_fare") < col("priced_total")
    )
    bargains = merge_join(estimated_trips, priced_trips, ROUND_TRIP_KEYS, "left").where(
        is_cheaper
    )
    return bargains.withColumnRenamed("total_fare", "likely_total").drop("options")


def top_deals(
    routes: DataFrame, count: int = 5, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Rank the cheapest destinations per home airport and date across all harvests.

    Only round trips that return to the same home airport are considered.
    """
    keys = [*ROUND_TRIP_KEYS, "home"]

    def get_min_fares(legs: DataFrame) -> DataFrame:
        return priced(legs).groupBy(*keys).agg(F.min("fare").alias("fare"))

    offers = (
        _join_leg_summaries(
            get_min_fares(first_legs(routes, search)),
            get_min_fares(return_legs(routes, search)),
            keys,
        )
        .groupBy("home", "outbound_date", "destination")
        .agg(F.min("total_fare").alias("total_fare"), F.count("*").alias("harvests"))
    )
    rank_keys = ["home", "outbound_date"]
    ranked = top_n_per_key(
        offers, rank_keys, ["total_fare", "destination"], count, "deal_rank"
    )
    return ranked.select(
        *rank_keys, "deal_rank", "destination", "total_fare", "harvests"
    )


def cheapest_across_harvests(
    routes: DataFrame, count: int = 10, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Return the cheapest round trips per destination and date, combining legs from any harvest.

    A trip made of the i-th cheapest outbound leg and the j-th cheapest inbound leg ranks i * j at
    best, so the top `count` legs of each side are enough for an exact result.
    """
    keys = ["destination", "outbound_date"]

    def get_top_legs(legs: DataFrame) -> DataFrame:
        priced_legs = priced(legs).select(*keys, "fare", "route_id")
        return top_n_per_key(priced_legs, keys, ["fare", "route_id"], count, "place")

    candidates = _join_leg_summaries(
        get_top_legs(first_legs(routes, search)),
        get_top_legs(return_legs(routes, search)),
        keys,
    )
    candidates = candidates.where(_multiply_sides("place") <= count)
    ranked = top_n_per_key(
        candidates, keys, ["total_fare", *LEG_ID_COLUMNS], count, "deal_rank"
    )
    return ranked.select(*keys, "deal_rank", *LEG_ID_COLUMNS, "total_fare")


def fare_calendar(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Return the latest cheapest total per destination and date, compared across its dates."""

    def get_min_fares(legs: DataFrame) -> DataFrame:
        aggregations = [
            F.min("fare").alias("fare"),
            F.max("fetchedAt").alias("seen_at"),
        ]
        return priced(legs).groupBy(*ROUND_TRIP_KEYS).agg(*aggregations)

    outbound = get_min_fares(first_legs(routes, search))
    inbound = get_min_fares(return_legs(routes, search))
    offers = _join_leg_summaries(outbound, inbound, ROUND_TRIP_KEYS)
    latest_offers = last_per_key(
        offers.select(*ROUND_TRIP_KEYS, "total_fare", "seen_at"),
        ["destination", "outbound_date"],
        ["seen_at", "harvest_id"],
    )
    destination_window = Window.partitionBy("destination")
    previous_fare = lag("total_fare").over(destination_window.orderBy("outbound_date"))
    return latest_offers.select(
        "destination",
        "outbound_date",
        "harvest_id",
        "total_fare",
        (col("total_fare") - previous_fare).alias("fare_change"),
        rank().over(destination_window.orderBy("total_fare")).alias("price_rank"),
    )


def map_summary(
    routes: DataFrame,
    lowcost_names: LowCostNames = LOWCOST_NAMES,
    search: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Summarize each destination's latest position, round trips, prices and low-cost share.

    Each side is aggregated to a histogram of integer fares. Convolving the two gives the exact
    histogram of total fares, from which the median is computed.
    """
    flagged = flag_low_cost(routes, lowcost_names)
    location_columns = [
        "arrival_city",
        "arrival_countryName",
        "arrival_latitude",
        "arrival_longitude",
    ]
    counts = [
        F.count("*").alias("legs"),
        count_if(col("is_lowcost") == "Y").alias("lowcost"),
    ]
    latest_location = F.max(struct("fetchedAt", "route_id", *location_columns)).alias(
        "latest"
    )
    outbound = (
        first_legs(flagged, search)
        .groupBy(*ROUND_TRIP_KEYS, "fare")
        .agg(*counts, latest_location)
    )
    inbound = (
        return_legs(flagged, search).groupBy(*ROUND_TRIP_KEYS, "fare").agg(*counts)
    )
    fare_histogram = (
        _join_leg_summaries(outbound, inbound, ROUND_TRIP_KEYS)
        .groupBy("destination", "total_fare")
        .agg(
            F.sum(_multiply_sides("legs")).alias("trips"),
            F.sum(_multiply_sides("lowcost")).alias("lowcost"),
            F.max("latest").alias("latest"),
        )
    )
    destination_stats = median_per_key(
        fare_histogram,
        ["destination"],
        "total_fare",
        "trips",
        latest=F.max("latest"),
        round_trips=F.sum("trips"),
        priced_trips=F.sum(
            when(col("total_fare").isNotNull(), col("trips")).otherwise(0)
        ),
        cheapest=F.min("total_fare"),
        lowcost_share=F.sum("lowcost") / F.sum("trips"),
    )
    return destination_stats.select(
        "destination",
        *[f"latest.{name}" for name in location_columns],
        "round_trips",
        "priced_trips",
        "cheapest",
        col("median").alias("median_total"),
        "lowcost_share",
    )


def price_stay_frontier(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Return the Pareto frontier of price and stay length per harvest, date and destination.

    A dominated leg cannot be part of a Pareto-optimal offer, so each side is first reduced to its
    own frontier. Legs of equal fare that are less than a minute apart are both kept, because they
    can give the same stay in whole minutes.
    """

    def get_leg_frontier(legs: DataFrame, gain: Column) -> DataFrame:
        leg_counts = (
            priced(legs).groupBy(*ROUND_TRIP_KEYS, "fare", gain.alias("gain")).count()
        )
        return _pareto_frontier(leg_counts.dropna(), "fare", "gain", _MICROS_PER_MINUTE)

    outbound = get_leg_frontier(first_legs(routes, search), -to_micros("arrivalTime"))
    inbound = get_leg_frontier(return_legs(routes, search), to_micros("departureTime"))
    stay_minutes = floor((col("gain") + col("inbound_gain")) / _MICROS_PER_MINUTE)
    offers = (
        _join_leg_summaries(outbound, inbound, ROUND_TRIP_KEYS)
        .withColumn("stay_minutes", stay_minutes)
        .where(col("stay_minutes") > 0)
        .groupBy(
            "harvest_id", "outbound_date", "destination", "total_fare", "stay_minutes"
        )
        .agg(F.sum(_multiply_sides("count")).alias("options"))
    )
    return _pareto_frontier(offers, "total_fare", "stay_minutes", 1)


def _pareto_frontier(
    offers: DataFrame, price_column: str, gain_column: str, margin: int
) -> DataFrame:
    """Drop dominated offers.

    An offer is dominated if a cheaper one has at least the same gain, or if the gain of an equally
    priced one is higher by `margin` or more.
    """
    price_window = Window.partitionBy(*ROUND_TRIP_KEYS).orderBy(price_column)
    max_cheaper_gain = F.max(gain_column).over(
        price_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_max_gain = F.max(gain_column).over(price_window)
    is_dominated = (col(gain_column) <= max_cheaper_gain) | (
        col(gain_column) + margin <= running_max_gain
    )
    flagged = offers.withColumn("beaten", coalesce(is_dominated, lit(False)))
    return flagged.where(~col("beaten")).drop("beaten")


def hour_tradeoff(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Aggregate round trips, destinations and prices by home airport and departure hour pair."""
    all_day_search = replace(search, outbound_hours=_ALL_DAY, inbound_hours=_ALL_DAY)

    def aggregate_by_hour(legs: DataFrame, *keys: str) -> DataFrame:
        return legs.groupBy(
            *ROUND_TRIP_KEYS, *keys, hour("departureTime").alias("hour")
        ).agg(
            F.count("*").alias("legs"),
            F.count("fare").alias("priced"),
            F.sum("fare").cast("double").alias("fares"),
            F.min("fare").alias("fare"),
        )

    outbound = aggregate_by_hour(first_legs(routes, all_day_search), "home")
    inbound = aggregate_by_hour(return_legs(routes, all_day_search))
    fare_sum = col("fares") * col("inbound_priced") + col("inbound_fares") * col(
        "priced"
    )
    return (
        _join_leg_summaries(outbound, inbound, ROUND_TRIP_KEYS)
        .groupBy("home", col("hour").alias("outbound_hour"), "inbound_hour")
        .agg(
            F.sum(_multiply_sides("legs")).alias("candidates"),
            count_distinct("destination").alias("destinations"),
            F.min("total_fare").alias("cheapest"),
            try_divide(F.sum(fare_sum), F.sum(_multiply_sides("priced"))).alias(
                "mean_total"
            ),
        )
    )


def flights_without_return(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Find outbound legs with no matching return leg.

    `reason` is 'no_inbound', 'wrong_days' or 'wrong_hours'.
    """
    inbound = return_legs(routes, replace(search, inbound_hours=_ALL_DAY))
    is_within_hours = hour("departureTime").between(*search.inbound_hours)
    returns_by_date = inbound.groupBy(*ROUND_TRIP_KEYS).agg(
        struct(
            F.max("departureTime").alias("latest"),
            bool_or(is_within_hours).alias("usable"),
        ).alias("returns")
    )
    # The map has one entry per date, regardless of the number of return legs.
    calendar = returns_by_date.groupBy(*PAIR_KEYS).agg(
        map_from_entries(collect_list(struct("outbound_date", "returns"))).alias(
            "calendar"
        )
    )
    outbound = first_legs(routes, search).select("route_id", *ROUND_TRIP_KEYS)
    date_entry = col("calendar")[col("outbound_date")]
    reason = (
        when(col("calendar").isNull(), "no_inbound")
        .when(date_entry.isNull(), "wrong_days")
        .when(~date_entry["usable"], "wrong_hours")
    )
    classified = join_lookups(outbound, Lookup(calendar, PAIR_KEYS)).select(
        *outbound.columns,
        reason.alias("reason"),
        date_entry["latest"].alias("latest_return"),
    )
    return classified.where(col("reason").isNotNull())


def pair_price_quantiles(
    routes: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    bands: int = 200,
    search: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Estimate total fare quantiles of each destination's priced leg pairs across all harvests.

    Each side's fares are split into `bands` equal-frequency buckets, each represented by its
    highest fare. The rank error is at most 2 / bands of the pair count, which itself is exact.
    """

    def bucket_fares(legs: DataFrame) -> DataFrame:
        fare_counts = (
            priced(legs).groupBy("destination", "fare").agg(F.count("*").alias("legs"))
        )
        fare_window = Window.partitionBy("destination").orderBy("fare")
        cheaper_count = F.sum("legs").over(fare_window) - col("legs")
        band = floor(
            cheaper_count
            / F.sum("legs").over(Window.partitionBy("destination"))
            * bands
        )
        return (
            fare_counts.withColumn("band", band)
            .groupBy("destination", "band")
            .agg(F.max("fare").alias("fare"), F.sum("legs").alias("legs"))
        )

    outbound = bucket_fares(first_legs(routes, search))
    inbound = bucket_fares(second_legs(routes, search))
    fare_histogram = (
        _join_leg_summaries(outbound, inbound, ["destination"])
        .groupBy("destination", "total_fare")
        .agg(F.sum(_multiply_sides("legs")).alias("pairs"))
    )
    window = Window.partitionBy("destination")
    cumulative_share = F.sum("pairs").over(window.orderBy("total_fare")) / F.sum(
        "pairs"
    ).over(window)
    estimates = [
        F.min(when(col("reached") >= probability, col("total_fare"))).alias(name)
        for name, probability in quantiles.items()
    ]
    fare_cdf = fare_histogram.withColumn("reached", cumulative_share)
    return fare_cdf.groupBy("destination").agg(
        F.sum("pairs").alias("pairs"), *estimates
    )
