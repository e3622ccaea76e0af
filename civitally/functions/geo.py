"""Geospatial expressions using a planar approximation of the city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_min, array_position, col, expr, floor

# The city's bounding box, and metres per degree at its latitude.
LATITUDE_RANGE = (40.0, 41.0)
LONGITUDE_RANGE = (-75.0, -73.0)
METRES_PER_LATITUDE = 111_000.0
METRES_PER_LONGITUDE = 84_000.0


def has_valid_coordinates() -> Column:
    """Return whether the coordinates are in the city's bounding box; false if either is null."""
    lat_valid = col("latitude").between(*LATITUDE_RANGE)
    lon_valid = col("longitude").between(*LONGITUDE_RANGE)
    return (
        expr("latitude IS NOT NULL AND longitude IS NOT NULL") & lat_valid & lon_valid
    )


def grid_cell(cells_per_degree: int | float) -> tuple[Column, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the row's coordinates on a square grid."""
    return (
        floor(col("latitude") * cells_per_degree).alias("cell_y"),
        floor(col("longitude") * cells_per_degree).alias("cell_x"),
    )


def offset_metres_from(
    latitude: Column | float, longitude: Column | float
) -> tuple[Column, Column]:
    """Return the row's north and east offsets from the given point, in metres."""
    return (
        (col("latitude") - latitude) * METRES_PER_LATITUDE,
        (col("longitude") - longitude) * METRES_PER_LONGITUDE,
    )


def squared_metres_to(points: list[tuple[float, float]]) -> Column:
    """Return an array of squared distances from the row to a small list of fixed points."""
    distances = []
    for latitude, longitude in points:
        north = f"(latitude - {float(latitude)!r}D) * {METRES_PER_LATITUDE}D"
        east = f"(longitude - {float(longitude)!r}D) * {METRES_PER_LONGITUDE}D"
        distances.append(f"({north}) * ({north}) + ({east}) * ({east})")
    return expr(f"array({', '.join(distances)})")


def nearest_index(distances: Column) -> Column:
    """Return the zero-based index of the minimum distance. Ties resolve to the lowest index."""
    return array_position(distances, array_min(distances)).cast("int") - 1
