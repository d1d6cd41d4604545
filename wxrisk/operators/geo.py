"""Attaching cities to sites and altitude bands by position.

The point-to-point joins (``pairs_within``) are grid equi-joins followed by
an exact haversine filter, so work grows with the number of real
pairs, never with the product of the two tables. Nearest-neighbour questions
go down a tree of cells instead (``wxrisk.operators.cells``), as most of what
lies within their radius is never the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.geo import grid_cell, haversine_km, neighbour_cells, valid_position
from wxrisk.operators.cells import nearest
from wxrisk.session import checkpoint

BAND_BUCKET_M = 100.0
EDGE_BUCKETS = (-10, 100)


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float,
                 lkey: str, rkey: str) -> DataFrame:
    """All (lkey, rkey, distance_km) with distance <= radius_km.

    Both inputs have ``latitude``/``longitude``; rows with invalid positions
    match nothing. The left side is expanded to its neighbouring cells.
    """
    l_ok = left.where(valid_position(F.col("latitude"), F.col("longitude")))
    r_ok = right.where(valid_position(F.col("latitude"), F.col("longitude")))
    lcells = l_ok.select(
        F.col(lkey), F.col("latitude").alias("_llat"), F.col("longitude").alias("_llon"),
        F.explode(neighbour_cells(F.col("latitude"), F.col("longitude"), radius_km)).alias("_cell"),
    )
    rcells = r_ok.select(
        F.col(rkey), F.col("latitude").alias("_rlat"), F.col("longitude").alias("_rlon"),
        grid_cell(F.col("latitude"), F.col("longitude"), radius_km).alias("_cell"),
    )
    dist = haversine_km(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon"))
    return (
        lcells.join(rcells, "_cell")
        .select(F.col(lkey), F.col(rkey), dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(radius_km))
    )


def geo_nearest_join(cities: DataFrame, sites: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Each city with the nearest site within ``radius_km`` (ties: smaller site_id).

    Cities without a site in range, or with invalid coordinates, keep null
    site_id and distance_km.
    """
    cities = checkpoint(cities.select("city", "altitude", "latitude", "longitude"))
    found = nearest(cities, sites.select("latitude", "longitude", F.col("site_id").alias("item")), radius_km)
    return cities.join(found, ["latitude", "longitude"], "left").select(
        "city", "altitude", "latitude", "longitude", F.col("item").alias("site_id"), "distance_km")


def cities_within_radius(cities: DataFrame, sites: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Every (city, site) pair at most ``radius_km`` apart."""
    return pairs_within(cities.select("city", "latitude", "longitude"),
                        sites.select("site_id", "latitude", "longitude"), radius_km, "city", "site_id")


def nearest_city_per_site(sites: DataFrame, cities: DataFrame, radius_km: float = 100.0,
                          carry: list[str] | None = None) -> DataFrame:
    """Each site with the nearest city within ``radius_km`` (ties: city first
    in code-point order); null city and distance when none is in range.

    ``carry`` names further city columns (flags, counts) to bring along with
    the chosen city, so callers need no second join back to the cities.
    """
    carry = list(carry or [])
    found = nearest(sites, cities.select("latitude", "longitude", F.struct("city", *carry).alias("item")), radius_km)
    return sites.join(found, ["latitude", "longitude"], "left").select(
        "site_id", "item.city", "distance_km", *[f"item.{c}" for c in carry])


def _band_match(alt, lo, hi):
    return (alt >= lo) & (hi.isNull() | (alt < hi))


def _altitude_bucket(altitude):
    """Bucket of BAND_BUCKET_M metres; all beyond EDGE_BUCKETS share the edge ones."""
    low, high = EDGE_BUCKETS
    return F.floor(F.least(F.greatest(altitude / BAND_BUCKET_M, F.lit(float(low))), F.lit(float(high)))).cast("int")


def altitude_band_join(cities: DataFrame, bands: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (city, band with lo <= altitude < hi); null hi is open.
    Cities matching no band keep one row with a null band_id (a left join).

    Both sides meet on altitude buckets: each band is listed in the buckets it
    overlaps, an equi-join plus the exact range condition. ``carry`` names
    further city columns to keep.
    """
    carry = list(carry or [])
    first, last = _altitude_bucket(F.col("lo")), F.when(F.col("hi").isNull(), EDGE_BUCKETS[1]).otherwise(_altitude_bucket(F.col("hi")))
    b = bands.where("lo is not null and (hi is null or lo < hi)").select(
        "band_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.explode(F.sequence(first, last)).alias("_band_bucket"))
    c = cities.select("city", "altitude", *carry, F.when(F.col("altitude").isNotNull(), _altitude_bucket(F.col("altitude"))).alias("_bucket"))
    match = (F.col("_bucket") == F.col("_band_bucket")) & _band_match(F.col("altitude"), F.col("_lo"), F.col("_hi"))
    return c.join(b, match, "left").select("city", "altitude", "band_id", *carry)
