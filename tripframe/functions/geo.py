"""Distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, floor, radians, sin, sqrt

from tripframe.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in kilometres, or null if a coordinate is missing."""
    lat1 = radians(latitude)
    lat2 = radians(other_latitude)
    sin_half_dlat = sin((lat2 - lat1) / 2)
    sin_half_dlon = sin((radians(other_longitude) - radians(longitude)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(lat1) * cos(lat2) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def grid_cell_3d(
    latitude: ColumnOrName, longitude: ColumnOrName, cell_size_km: float
) -> list[Column]:
    """Return the x, y and z indices of the 3D grid cell that contains a point.

    Points at most `cell_size_km` apart fall in the same or adjacent cells. Unlike with a
    latitude/longitude grid, this also holds near the poles and across the antimeridian.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return [
        floor(component * (EARTH_RADIUS_KM / cell_size_km)) for component in unit_vector
    ]
