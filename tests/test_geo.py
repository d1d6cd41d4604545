import math

from pyspark.sql import functions as F

from wxrisk.functions.geo import EARTH_RADIUS_KM
from wxrisk.operators import geo as G
from wxrisk.plans import geo
from wxrisk.sources.tables import altitude_bands


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))


def test_band_join_equals_comparing_every_pair(spark, odd):
    # Made-up bands and altitudes: overlaps, open ends, edges and values far outside.
    more_bands = [(901, -5000.0, 12.5), (902, 12.5, 12.5), (903, 20000.0, None), (904, 350.0, 9000.0)]
    more_cities = [("Deep", -4000.0), ("Edge", 12.5), ("Orbit", 400000.0), ("None", None), ("NaN", float("nan"))]
    bands = altitude_bands(spark, odd).select("band_id", "lo", "hi").unionByName(
        spark.createDataFrame(more_bands, "band_id long, lo double, hi double"))
    cities = geo.geo_attributes(spark, odd).select("city", "altitude").unionByName(
        spark.createDataFrame(more_cities, "city string, altitude double"))
    plain = cities.join(bands, F.expr("altitude >= lo and (hi is null or altitude < hi)"), "left").select("city", "altitude", "band_id")
    got = G.altitude_band_join(cities, bands)
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


def test_pairs_across_the_date_line_and_poles(spark):
    # Made-up points next to the antimeridian and a pole.
    cities = spark.createDataFrame(
        [("East", 10.0, 179.95), ("Pole", 89.99, 0.0), ("Bad", 91.5, 0.0), ("NaN", float("nan"), 1.0)],
        "city string, latitude double, longitude double")
    sites = spark.createDataFrame(
        [(1, 10.0, -179.95), (2, 89.99, 180.0), (3, 0.0, 0.0), (4, None, None)],
        "site_id long, latitude double, longitude double")
    got = {(r["city"], r["site_id"]): r["distance_km"] for r in G.pairs_within(cities, sites, 25.0, "city", "site_id").collect()}
    assert set(got) == {("East", 1), ("Pole", 2)}
    assert abs(got[("East", 1)] - _hav(10.0, 179.95, 10.0, -179.95)) < 1e-9


def test_radius_is_monotone(spark, small):
    near = {(r["city"], r["site_id"]) for r in geo.cities_within_radius(spark, small, 10.0).collect()}
    far = {(r["city"], r["site_id"]) for r in geo.cities_within_radius(spark, small, 60.0).collect()}
    assert near <= far


def test_nearest_ties_pick_the_smaller_site(spark):
    # Made-up sites sharing one point.
    cities = spark.createDataFrame([("C", 0.0, 50.0, 1.0)], "city string, altitude double, latitude double, longitude double")
    sites = spark.createDataFrame([(9, 50.1, 1.0), (3, 50.1, 1.0), (5, 52.0, 1.0)], "site_id long, latitude double, longitude double")
    row = G.geo_nearest_join(cities, sites, 100.0).first()
    assert row["site_id"] == 3


def test_nearest_equals_comparing_every_pair(spark):
    # Made-up positions: a dense cluster, far ones, one out of range and a broken one.
    cities = [(f"C{i}", 0.0, 50 + (i * 37 % 101) / 400, 1 + (i * 53 % 97) / 300) for i in range(60)]
    cities += [("Far", 0.0, 50.8, 1.2), ("Alone", 0.0, -30.0, 1.0), ("Broken", 0.0, None, 1.0)]
    sites = [(i, 50 + (i * 29 % 89) / 350, 1 + (i * 31 % 83) / 280) for i in range(50)]
    got = {r["city"]: (r["site_id"], r["distance_km"]) for r in G.geo_nearest_join(
        spark.createDataFrame(cities, "city string, altitude double, latitude double, longitude double"),
        spark.createDataFrame(sites, "site_id long, latitude double, longitude double"), 100.0).collect()}
    assert len(got) == len(cities)
    for city, _, lat, lon in cities:
        near = [] if lat is None else [(d, i) for i, a, b in sites if (d := _hav(lat, lon, a, b)) <= 100.0]
        assert got[city][0] == (min(near)[1] if near else None)
