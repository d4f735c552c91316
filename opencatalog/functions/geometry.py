"""GeoJSON point geometry built from coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names recognised as coordinates, compared case-insensitively.
LATITUDE_ALIASES = ["lat", "latitude", "y", "y coordinate", "point_y"]
LONGITUDE_ALIASES = ["long", "lng", "longitude", "x", "x coordinate", "point_x", "lon"]


def point(lon: Column, lat: Column, on_missing: str = "null") -> Column:
    """GeoJSON Point text ``[lon, lat]`` when both are present.

    ``on_missing`` picks what a missing coordinate gives: ``'null'`` (NULL),
    ``'empty'`` (an empty GeometryCollection) or ``'nulls'`` (a point of two
    nulls).
    """
    lon = lon.cast("double")
    lat = lat.cast("double")
    pt = F.to_json(
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))
    )
    both = lon.isNotNull() & lat.isNotNull()
    if on_missing == "null":
        return F.when(both, pt)
    if on_missing == "empty":
        return F.when(both, pt).otherwise(F.lit('{"type":"GeometryCollection","geometries":[]}'))
    if on_missing == "nulls":
        return F.when(both, pt).otherwise(F.lit('{"type":"Point","coordinates":[null,null]}'))
    raise ValueError(f"unknown on_missing: {on_missing}")


def find_coordinate_columns(columns: list[str]) -> tuple[str | None, str | None]:
    """(longitude, latitude) column names found by alias; the last match wins."""
    lon = lat = None
    for name in columns:
        low = name.lower()
        if low in LATITUDE_ALIASES:
            lat = name
        if low in LONGITUDE_ALIASES:
            lon = name
    return lon, lat
