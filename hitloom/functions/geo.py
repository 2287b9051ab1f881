"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitloom.schema import LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both within their valid ranges."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def clamped_position() -> tuple[Column, Column]:
    """Return ``latitude`` and ``longitude``, each clamped to its valid range."""
    return clamp("latitude", *LATITUDE_RANGE), clamp("longitude", *LONGITUDE_RANGE)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid indices of a request's coordinates as ``cell_lat`` and ``cell_lon``."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    ]


def unit_vector() -> list[Column]:
    """Convert a request's coordinates to ``x``, ``y`` and ``z`` columns on the unit sphere."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return [
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    ]


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometers."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
