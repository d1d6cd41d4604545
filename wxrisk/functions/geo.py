"""Geodesy on a sphere, as Column expressions.

Distances are great-circle (haversine) distances on a sphere of radius
6371 km. Spatial joins use a grid over 3-D unit vectors whose cell edge is
the chord length of the search radius: two points within the radius differ
by at most one cell along every axis, so one side is expanded to its 27
neighbouring cells and the join is an equi-join on the cell. Unlike a
latitude/longitude grid this has no pole or date-line special cases.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_position(lat: Column, lon: Column) -> Column:
    """Non-null, not NaN, latitude in [-90, 90] and longitude in [-180, 180]."""
    ok = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lmb = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def cell_edge(radius_km: float) -> float:
    """Chord length of an arc of ``radius_km``, padded against rounding."""
    return 2.0 * math.sin(min(radius_km / (2.0 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-12


def grid_cell(lat: Column, lon: Column, radius_km: float) -> Column:
    edge = cell_edge(radius_km)
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / edge).alias("cx"), F.floor(y / edge).alias("cy"), F.floor(z / edge).alias("cz")
    )


def neighbour_cells(lat: Column, lon: Column, radius_km: float) -> Column:
    """The 27 cells around a point's cell, as an array to explode."""
    cell = grid_cell(lat, lon, radius_km)
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[
        F.struct(
            (cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"), (cell["cz"] + dz).alias("cz")
        )
        for dx, dy, dz in offsets
    ])
