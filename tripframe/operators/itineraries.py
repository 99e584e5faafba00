"""Itinerary searches that return every matching pair of legs within a harvest.

Each search takes a routes table with `route_id` and `harvest_id` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_set,
    count,
    dayofmonth,
    explode,
    hour,
    lit,
    struct,
    when,
)

from tripframe.config import DEFAULT_SEARCH, LOWCOST_NAMES, SearchSettings, Span
from tripframe.functions.fares import normalize_fare, total_fare
from tripframe.functions.geo import great_circle_km
from tripframe.functions.labels import flight_id, geo_label, yes_no
from tripframe.functions.times import date_of, time_of_day
from tripframe.operators.enrich import LowCostNames, flag_low_cost, prefix_columns
from tripframe.operators.legs import (
    LEG_ID_COLUMNS,
    PAIR_KEYS,
    ROUND_TRIP_KEYS,
    filter_departure_hours,
    first_legs,
    return_legs,
    second_legs,
)
from tripframe.operators.reruns import deduplicate_reruns
from tripframe.scaling.joins import Lookup, join_lookups
from tripframe.scaling.pairing import JoinSide, pair_join
from tripframe.scaling.workspace import materialize
from tripframe.schemas import ITINERARY, LEG

# Legs to or from the same destination are alternatives if they match on these columns.
_ALTERNATIVE_KEYS = ("day_of_month", "home")


def weekend_itineraries(
    routes: DataFrame,
    lowcost_names: LowCostNames = LOWCOST_NAMES,
    search: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Run the main search and return all itineraries, cheapest first."""
    pairs = build_pairs_with_counts(add_leg_details(routes, lowcost_names), search)
    return project_itineraries(order_by_total_fare(pairs))


def find_itineraries(
    routes: DataFrame,
    lowcost_names: LowCostNames = LOWCOST_NAMES,
    search: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return the main search results unsorted, for use in tables and views."""
    return project_itineraries(
        build_pairs_with_counts(add_leg_details(routes, lowcost_names), search)
    )


def add_leg_details(
    routes: DataFrame, lowcost_names: LowCostNames = LOWCOST_NAMES
) -> DataFrame:
    """Add each route's itinerary display fields: its map label and the `leg` struct.

    This formats strings once per route rather than once per pair, and lets the join and sort copy
    each leg as a single struct rather than column by column.
    """
    formatted = {
        "flight_id": flight_id("carrierFsCode", "flightNumber", "departureTime"),
        "departureDate": date_of("departureTime"),
        "departureTime": time_of_day("departureTime"),
        "departureHour": hour("departureTime").cast("long"),
        "minFare": normalize_fare("minFare"),
    }
    leg = struct(*[formatted.get(name, col(name)).alias(name) for name in LEG.names])
    label = geo_label("arrival_latitude", "arrival_longitude", "arrival_city")
    flagged = flag_low_cost(routes, lowcost_names)
    return flagged.withColumns({"leg": leg, "arrival_city_lat_lon": label})


def _join_legs(
    first: DataFrame, second: DataFrame, keys: Sequence[str], **counts: Sequence[str]
) -> DataFrame:
    """Join legs on `keys`, prefixing the second leg's non-key columns with `inbound_`.

    `counts` defines the count columns to add for each side; see `JoinSide`.
    """
    inbound_counts = {
        f"inbound_{name}": [f"inbound_{column}" for column in columns]
        for name, columns in counts.items()
    }
    inbound = JoinSide(
        prefix_columns(second, "inbound_", keys), "inbound_route_id", inbound_counts
    )
    return pair_join(JoinSide(first, "route_id", counts), inbound, keys)


def pair_legs(
    first: DataFrame, second: DataFrame, **counts: Sequence[str]
) -> DataFrame:
    """Pair each first leg with the second legs from its destination, and add `min_total_fare`.

    The second leg's columns are prefixed with `inbound_`. Its date and arrival airport are
    unconstrained, and duplicate routes fan out in the join.
    """
    pairs = _join_legs(first, second, PAIR_KEYS, **counts)
    return pairs.withColumn("min_total_fare", total_fare("minFare", "inbound_minFare"))


def build_pairs_with_counts(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Build all leg pairs with counts of their alternatives.

    `outbound_flights_per_day` counts the harvest's pairs whose first leg has the same airports and
    day of month. `inbound_flights_per_day` does the same for the second leg. Fares are quoted per
    route and day, so `is_true_total_price` holds only for pairs with no alternatives.

    Each count is the number of alternative legs times the number of legs on the other side of the
    join. Counts are derived from the legs because a window over the pairs would sort all of a busy
    airport's pairs in a single task.
    """
    routes_with_day = routes.withColumn("day_of_month", dayofmonth("departureTime"))
    first = first_legs(routes_with_day, search)
    second = second_legs(routes_with_day, search)
    pairs = pair_legs(first, second, like_legs=_ALTERNATIVE_KEYS, legs=())
    counts = {
        "outbound_flights_per_day": col("like_legs") * col("inbound_legs"),
        "inbound_flights_per_day": col("inbound_like_legs") * col("legs"),
        "is_true_total_price": yes_no((col("legs") == 1) & (col("inbound_legs") == 1)),
    }
    return pairs.withColumns(counts).drop(
        "like_legs", "legs", "inbound_like_legs", "inbound_legs"
    )


def pair_counts(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Count both legs' alternatives across all harvests combined, without building the pairs.

    Returns route and pair counts per leg, day of month, origin and destination. The window runs
    over these aggregated rows only: at most 31 for each airport linked to a destination.
    """
    routes_with_day = routes.withColumn("day_of_month", dayofmonth("departureTime"))
    first = first_legs(routes_with_day, search).select(
        "destination", *_ALTERNATIVE_KEYS, lit("first").alias("leg")
    )
    second = second_legs(routes_with_day, search).select(
        "destination", *_ALTERNATIVE_KEYS, lit("second")
    )
    route_counts = (
        first.union(second).groupBy(*first.columns).agg(count("*").alias("routes"))
    )

    is_first = col("leg") == "first"

    def count_destination_routes(condition: Column) -> Column:
        return F.sum(when(condition, col("routes"))).over(
            Window.partitionBy("destination")
        )

    opposite_leg_count = when(is_first, count_destination_routes(~is_first)).otherwise(
        count_destination_routes(is_first)
    )
    counts = route_counts.select(
        "leg",
        "day_of_month",
        when(is_first, col("home")).otherwise(col("destination")).alias("origin"),
        when(is_first, col("destination")).otherwise(col("home")).alias("dest"),
        "routes",
        (col("routes") * opposite_leg_count).alias("pairs"),
    )
    return counts.where(col("pairs").isNotNull())


def order_by_total_fare(
    pairs: DataFrame, tiebreakers: Sequence[Column | str] = LEG_ID_COLUMNS
) -> DataFrame:
    """Sort by ascending total fare, which puts unpriced pairs (a total of 0) first.

    `tiebreakers` spread the many zero-fare rows across tasks to avoid skew.
    """
    return pairs.orderBy("min_total_fare", *tiebreakers)


def project_itineraries(pairs: DataFrame) -> DataFrame:
    """Flatten pairs with counts and leg details into `harvest_id` and the 51 result columns."""
    leg_columns = {
        prefix + name: col(f"{prefix}leg.{name}")
        for prefix in ("", "inbound_")
        for name in LEG.names
    }
    return pairs.withColumns(leg_columns).select(*ITINERARY.names)


def find_strict_itineraries(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Find strict round trips using each flight's latest record, cheapest first and unpriced last.

    `outbound_choices` and `inbound_choices` count the flights (not the pairs) available in the
    harvest for the destination and outbound date.
    """
    # Deduplicate before filtering by hour: a later record may move a flight outside the range.
    hours = [*search.outbound_hours, *search.inbound_hours]
    latest_routes = deduplicate_reruns(routes, "minFare", "carrier_name")
    latest_routes = materialize(
        filter_departure_hours(latest_routes, Span(min(hours), max(hours)))
    )
    first = first_legs(latest_routes, search)
    second = return_legs(latest_routes, search)
    trips = _join_legs(first, second, ROUND_TRIP_KEYS, choices=()).select(
        *LEG_ID_COLUMNS,
        *ROUND_TRIP_KEYS,
        (col("fare") + col("inbound_fare")).alias("total_fare"),
        (col("home") == col("inbound_home")).alias("same_home"),
        col("choices").alias("outbound_choices"),
        "inbound_choices",
    )
    return trips.orderBy(asc_nulls_last("total_fare"), *LEG_ID_COLUMNS)


def open_jaw_itineraries(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Find round trips that arrive at one airport and return from another in the same city."""
    keys = ["harvest_id", "city", "country", "outbound_date"]

    def select_legs_with_city(legs: DataFrame, endpoint: str) -> DataFrame:
        return legs.select(
            "harvest_id",
            col(f"{endpoint}_city").alias("city"),
            col(f"{endpoint}_countryName").alias("country"),
            col(f"{endpoint}_latitude").alias("latitude"),
            col(f"{endpoint}_longitude").alias("longitude"),
            "outbound_date",
            "route_id",
            "destination",
            "fare",
        ).dropna(subset=["city", "country"])

    first = select_legs_with_city(first_legs(routes, search), "arrival")
    second = prefix_columns(
        select_legs_with_city(return_legs(routes, search), "departure"),
        "inbound_",
        keys,
    )

    # Explode each first leg over the city's few other airports so the airport becomes a join key.
    # Joining on the city alone would generate every same-airport pair only to filter it out.
    airports = second.groupBy(*keys).agg(
        collect_set("inbound_destination").alias("airports")
    )
    other_airport = explode(array_remove("airports", col("destination")))
    transfers = join_lookups(first, Lookup(airports, keys), how="inner")
    transfers = materialize(
        transfers.withColumn("inbound_destination", other_airport).drop("airports")
    )

    distance = great_circle_km(
        "latitude", "longitude", "inbound_latitude", "inbound_longitude"
    )
    sides = JoinSide(transfers, "route_id"), JoinSide(second, "inbound_route_id")
    return pair_join(*sides, [*keys, "inbound_destination"]).select(
        *LEG_ID_COLUMNS,
        "harvest_id",
        col("city").alias("arrival_city"),
        col("country").alias("arrival_countryName"),
        col("destination").alias("land_at"),
        col("inbound_destination").alias("leave_from"),
        (col("fare") + col("inbound_fare")).alias("total_fare"),
        distance.alias("transfer_km"),
    )
