"""Graph analysis of flights and fares: shortest paths from home airports and hub rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, shiftright

from tripframe.config import DEFAULT_MARKET, HOME_AIRPORTS, Market
from tripframe.functions.fares import round_fare
from tripframe.functions.times import date_of, from_micros, minutes, month_of, to_micros
from tripframe.graphs.pagerank import pagerank
from tripframe.graphs.paths import earliest_paths, shortest_paths
from tripframe.operators.flights import LAYOVER_MINUTES, filter_valid_flights
from tripframe.operators.quotes import trip_fares
from tripframe.operators.trips import trip_dates
from tripframe.scaling.joins import Lookup, join_lookups, fits_broadcast

_EDGE_COLUMN_MAPPING = {
    "departureAirportFsCode": "source",
    "arrivalAirportFsCode": "target",
}

# A path's cost packs its fare into the high bits and its leg count into this many low bits, so
# minimizing the cost selects the lowest fare and breaks ties by fewest legs.
_LEG_BITS = 20


def fewest_legs(
    flights: DataFrame, home_airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Find the minimum number of legs from home per date and airport, ignoring flight times."""
    edges = (
        filter_valid_flights(flights)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .select(date_of("departureTime").alias("flight_date"), "source", "target")
        .where(~col("target").isin(*home_airports))
        .distinct()
        .withColumns({"is_start": col("source").isin(*home_airports), "cost": lit(1)})
    )
    return shortest_paths(edges, ["flight_date"]).select(
        "flight_date",
        col("target").alias("airport"),
        col("label").cast("int").alias("legs"),
        col("source").alias("previous_airport"),
    )


def cheapest_fares(
    responses: DataFrame,
    home_airports: Sequence[str] = HOME_AIRPORTS,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Find the cheapest path from home per trip, date and airport, using one-way fares."""
    edges = (
        trip_fares(responses, market)
        .where((col("minFare") >= 0) & ~col("dest").isin(*home_airports))
        .select(
            "trip_id",
            "flight_date",
            col("origin").alias("source"),
            col("dest").alias("target"),
            col("origin").isin(*home_airports).alias("is_start"),
            (round_fare("minFare") * 2**_LEG_BITS + 1).alias("cost"),
        )
    )
    return shortest_paths(edges, ["trip_id", "flight_date"]).select(
        "trip_id",
        "flight_date",
        col("target").alias("airport"),
        shiftright("label", _LEG_BITS).alias("total_fare"),
        (col("label") % 2**_LEG_BITS).cast("int").alias("legs"),
        shiftright("direct_label", _LEG_BITS).alias("direct_fare"),
    )


def earliest_arrivals(
    trips: DataFrame,
    flights: DataFrame,
    home_airports: Sequence[str] = HOME_AIRPORTS,
    min_layover_minutes: int = LAYOVER_MINUTES.first,
) -> DataFrame:
    """Find the earliest arrival per trip and airport when leaving home on the outbound date.

    Times are used without time zone conversion, so a flight may appear to arrive before it departs.
    """
    outbound_dates = trip_dates(trips).select("trip_id", "outbound_date").dropna()
    valid_flights = filter_valid_flights(flights, "arrivalTime").withColumnsRenamed(
        _EDGE_COLUMN_MAPPING
    )
    valid_flights = valid_flights.select(
        "trip_id", "source", "target", "departureTime", "arrivalTime"
    )
    lookup = Lookup(outbound_dates, ["trip_id"], fits_broadcast(outbound_dates))
    is_start = col("source").isin(*home_airports) & (
        date_of("departureTime") == col("outbound_date")
    )
    edges = join_lookups(
        valid_flights.distinct(), lookup, how="inner", sized_by=flights
    ).select(
        "trip_id",
        "source",
        "target",
        is_start.alias("is_start"),
        to_micros(col("departureTime") - minutes(min_layover_minutes)).alias(
            "deadline"
        ),
        to_micros("arrivalTime").alias("arrival"),
    )
    paths = earliest_paths(edges, ["trip_id"]).where(
        ~col("target").isin(*home_airports)
    )
    return paths.select(
        "trip_id",
        col("target").alias("airport"),
        from_micros("label").alias("earliest_arrival"),
        from_micros("direct_label").alias("direct_arrival"),
    )


def rank_hubs(flights: DataFrame) -> DataFrame:
    """Compute each airport's monthly departure count and PageRank from distinct flight records."""
    edges = (
        filter_valid_flights(flights)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .where(col("source") != col("target"))
        .groupBy(month_of("departureTime").alias("flight_month"), "source", "target")
        .agg(count_distinct("record_id").alias("weight"))
    )
    ranked = pagerank(edges, ["flight_month"])
    return ranked.withColumnsRenamed({"node": "airport", "out_weight": "departures"})
