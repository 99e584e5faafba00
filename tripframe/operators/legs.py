"""Select candidate routes for the first and second legs of a trip.

The main search accepts any second leg that departs from the destination in the evening. A *round
trip* is stricter: its second leg must be an inbound route that departs a few days after the first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_sub, explode, hour

from tripframe.config import DEFAULT_SEARCH, INBOUND, OUTBOUND, SearchSettings, Span
from tripframe.functions.fares import round_fare
from tripframe.functions.times import date_of

# Join keys for matching first and second legs into pairs or round trips.
PAIR_KEYS = ("harvest_id", "destination")
ROUND_TRIP_KEYS = (*PAIR_KEYS, "outbound_date")
LEG_ID_COLUMNS = ("route_id", "inbound_route_id")


def filter_direction(routes: DataFrame, direction: str) -> DataFrame:
    """Filter routes to the given direction."""
    return routes.where(col("direction") == direction)


def filter_departure_hours(routes: DataFrame, hours: Span) -> DataFrame:
    """Filter routes to an inclusive range of departure hours; 17 to 21 includes 21:59."""
    return routes.where(hour("departureTime").between(*hours))


def filter_carriers(routes: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter routes by exact carrier name, or return all routes if `names` is None."""
    return (
        routes if names is None else routes.where(col("carrier_name").isin(list(names)))
    )


def first_legs(routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH) -> DataFrame:
    """Select evening outbound routes and add `home`, `destination`, `outbound_date` and `fare`."""
    legs = filter_departure_hours(
        filter_direction(routes, OUTBOUND), search.outbound_hours
    )
    return filter_carriers(legs, search.carriers).withColumns(
        {
            "home": col("departureAirportFsCode"),
            "destination": col("arrivalAirportFsCode"),
            "outbound_date": date_of("departureTime"),
            "fare": round_fare("minFare"),
        }
    )


def second_legs(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Select evening routes of either direction as `destination`-to-`home` legs and add `fare`."""
    legs = filter_departure_hours(routes, search.inbound_hours)
    return filter_carriers(legs, search.carriers).withColumns(
        {
            "home": col("arrivalAirportFsCode"),
            "destination": col("departureAirportFsCode"),
            "fare": round_fare("minFare"),
        }
    )


def return_legs(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Select inbound second legs, with one row per possible `outbound_date` of their round trip.

    Exploding the few candidate dates turns the length-of-stay condition into an equi-join key.
    """
    departure_date = date_of("departureTime")
    outbound_dates = array(
        *[date_sub(departure_date, days) for days in search.stay_days.values()]
    )
    legs = second_legs(filter_direction(routes, INBOUND), search)
    return legs.withColumn("outbound_date", explode(outbound_dates))


def priced(legs: DataFrame) -> DataFrame:
    """Return legs with a non-null `fare`, including zero fares."""
    return legs.where(col("fare").isNotNull())
