"""Proximity search and clustering for airports.

Routes are aggregated to one row per airport, or per airport and date, before computing distances.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    sequence,
    struct,
    when,
)

from tripframe.config import OUTBOUND
from tripframe.functions.fares import normalize_fare
from tripframe.functions.geo import great_circle_km, grid_cell_3d
from tripframe.functions.times import date_of
from tripframe.graphs.components import connected_components
from tripframe.operators.enrich import prefix_columns
from tripframe.operators.legs import filter_direction
from tripframe.scaling.joins import merge_join
from tripframe.scaling.pairing import JoinSide, pair_join
from tripframe.scaling.picks import first_per_key
from tripframe.scaling.workspace import materialize

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ["latitude", "longitude"]


def find_neighbours(airports: DataFrame, radius_km: float) -> DataFrame:
    """Pair each airport (`fs`) with every other one in the radius, adding near_* and `distance_km`.

    Only airports in the same or adjacent grid cells are compared. Airports without coordinates have
    no neighbours.
    """
    cell_columns = dict(zip(_AXES, grid_cell_3d(*_POSITION_COLUMNS, radius_km)))
    indexed_airports = airports.dropna(subset=_POSITION_COLUMNS).withColumns(
        cell_columns
    )
    candidates = prefix_columns(indexed_airports, "near_", keep=_AXES)
    for axis in _AXES:
        candidates = candidates.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    return (
        pair_join(
            JoinSide(indexed_airports, "fs"), JoinSide(candidates, "near_fs"), _AXES
        )
        .withColumn(
            "distance_km",
            great_circle_km(*_POSITION_COLUMNS, "near_latitude", "near_longitude"),
        )
        .where((col("fs") != col("near_fs")) & (col("distance_km") <= radius_km))
        .drop(*_AXES)
    )


def find_cheaper_neighbours(
    routes: DataFrame, airports: DataFrame, radius_km: float = 150
) -> DataFrame:
    """Find the cheapest alternative within the radius per date and destination, if it costs less.

    `airports` has one row per code and provides the coordinates.
    """
    fares = materialize(
        filter_direction(routes, OUTBOUND)
        .groupBy(
            date_of("departureTime").alias("outbound_date"),
            col("arrivalAirportFsCode").alias("destination"),
        )
        .agg(F.min(normalize_fare("minFare")).alias("fare"))
    )
    neighbours = find_neighbours(
        airports.select("fs", *_POSITION_COLUMNS), radius_km
    ).select(
        col("fs").alias("destination"),
        col("near_fs").alias("alternative"),
        "distance_km",
    )
    alternatives = fares.toDF("outbound_date", "alternative", "alternative_fare")
    offers = merge_join(
        merge_join(fares, neighbours, ["destination"]),
        alternatives,
        ["outbound_date", "alternative"],
    )
    cheaper_offers = offers.where(col("alternative_fare") < col("fare")).select(
        *fares.columns, "alternative", "alternative_fare", "distance_km"
    )
    order_by = ["alternative_fare", "alternative"]
    return first_per_key(cheaper_offers, ["outbound_date", "destination"], order_by)


def airport_areas(routes: DataFrame, max_distance_km: float = 60) -> DataFrame:
    """Cluster destinations into areas: connected components of airports within `max_distance_km`.

    Each area is identified by its lowest airport code. Each destination uses its earliest fetched
    coordinates.
    """
    position = struct(
        *[col(f"arrival_{name}").alias(name) for name in _POSITION_COLUMNS]
    )
    has_position = (
        col("arrival_latitude").isNotNull() & col("arrival_longitude").isNotNull()
    )
    destinations = materialize(
        filter_direction(routes, OUTBOUND)
        .groupBy(col("arrivalAirportFsCode").alias("fs"))
        .agg(
            min_by(position, when(has_position, struct("fetchedAt", "route_id"))).alias(
                "place"
            ),
            count("*").alias("routes"),
            F.min(normalize_fare("minFare")).alias("cheapest"),
        )
    )
    edges = find_neighbours(
        destinations.select("fs", "place.*"), max_distance_km
    ).select("fs", "near_fs")
    members = destinations.join(
        connected_components(edges).toDF("fs", "area"), "fs", "left"
    )
    members = members.withColumn("area", coalesce("area", "fs"))
    areas = members.groupBy("area").agg(
        count("*").alias("area_airports"),
        F.sum("routes").alias("area_routes"),
        F.min("cheapest").alias("area_cheapest"),
    )
    return members.join(areas, "area").select(
        col("fs").alias("destination"), *areas.columns
    )
