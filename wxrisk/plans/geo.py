"""Position jobs: city positions, nearest sites, radius pairs and altitude bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.operators import cells as C
from wxrisk.operators import geo as G
from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.functions.flags import STANDARD, risk_flags
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, FLAGS_SQL, RUN_HISTORY_SQL, VALIDATION, current
from wxrisk.schemas import FLAG_COLUMNS, HAZARD_NAMES
from wxrisk.sources.tables import altitude_bands, sites


POSITIONS = ["altitude", "latitude", "longitude"]


def geo_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Altitude, latitude and longitude of each city's latest valid record."""
    valid = R.valid_records(current(spark, base, VALIDATION + POSITIONS))
    return K.latest_by(valid, ["city"], "seq", POSITIONS)


def geo_nearest_join(spark: SparkSession, base: str, radius_km: float = 100.0) -> DataFrame:
    """Each city with its nearest site within the radius, if any."""
    return G.geo_nearest_join(geo_attributes(spark, base), sites(spark, base), radius_km)


def cities_within_radius(spark: SparkSession, base: str, radius_km: float = 25.0) -> DataFrame:
    """Every city and site pair within the radius."""
    return G.cities_within_radius(geo_attributes(spark, base), sites(spark, base), radius_km)


def nearest_city_per_site(spark: SparkSession, base: str, radius_km: float = 100.0) -> DataFrame:
    """Each site with its nearest city within the radius, if any."""
    return G.nearest_city_per_site(sites(spark, base), geo_attributes(spark, base), radius_km)


def altitude_band_join(spark: SparkSession, base: str) -> DataFrame:
    """Each city with the altitude band(s) holding its altitude, or null."""
    return G.altitude_band_join(geo_attributes(spark, base), altitude_bands(spark, base))


def city_risk_positions(spark: SparkSession, base: str) -> DataFrame:
    """Per city, the position and the four flags of its latest valid record,
    from one parse of the responses."""
    valid = R.valid_records(current(spark, base, VALIDATION + POSITIONS))
    last = K.latest_by(valid, ["city"], "seq", R.METRIC_COLUMNS + POSITIONS)
    return last.select("city", *POSITIONS, *risk_flags(STANDARD))


def hazard_areas(spark: SparkSession, base: str, radius_km: float = 25.0) -> DataFrame:
    """Cities under the same hazard now, grouped into areas that one warning can
    cover: chains of cities at most ``radius_km`` apart."""
    hazards = F.array(*[F.when(F.col(c) == 1, F.lit(HAZARD_NAMES[c])) for c in FLAG_COLUMNS])
    flagged = city_risk_positions(spark, base).select(F.explode(hazards).alias("kind"), F.col("city").alias("name"), "latitude", "longitude")
    found = C.areas(flagged.where("kind is not null"), radius_km)
    return found.select(F.col("kind").alias("hazard"), F.col("name").alias("city"), "area", F.col("members").alias("cities"))


def risk_by_altitude_band(spark: SparkSession, base: str) -> DataFrame:
    """Cities and flagged cities per altitude band (null band included)."""
    cities = city_risk_positions(spark, base)
    joined = G.altitude_band_join(cities, altitude_bands(spark, base), carry=FLAG_COLUMNS)
    return K.flag_counts(joined, ["band_id"])


def sites_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Sites whose nearest city carries at least one hazard flag now."""
    near = G.nearest_city_per_site(sites(spark, base), city_risk_positions(spark, base), carry=FLAG_COLUMNS)
    return near.where(F.col("city").isNotNull() & K.any_flag()).select(
        "site_id", "city", "distance_km", *FLAG_COLUMNS
    )


def site_exposure_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per site, the runs in which its nearest city carried a hazard.

    One parse feeds both sides: the per-(run, city) winners give the run
    counts, and the latest of them (by seq) gives the city's position. The
    counts are reduced to one row per city before meeting the sites, so many
    sites sharing one city never multiply that city's runs. Records are scored
    first: flags and positions are plain numbers, which Spark aggregates by
    hashing, where structs and labels would have it sort all records.
    """
    valid = R.valid_records(current(spark, base, VALIDATION + POSITIONS))
    scored = valid.select("run_id", "city", "seq", *POSITIONS, *risk_flags(STANDARD))
    per_run = scored.groupBy("run_id", "city").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in POSITIONS + FLAG_COLUMNS])
    counts = ["runs"] + [HAZARD_NAMES[c] for c in FLAG_COLUMNS]
    per_city = per_run.groupBy("city").agg(
        *[F.max_by(p, "seq").alias(p) for p in POSITIONS],
        F.sum(K.any_flag().cast("long")).alias("runs"),
        *[F.sum(F.col(c)).alias(HAZARD_NAMES[c]) for c in FLAG_COLUMNS],
    )
    near = G.nearest_city_per_site(sites(spark, base), per_city, carry=counts)
    return near.where(F.col("city").isNotNull()).select(
        "site_id", "city", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


CITY_POSITIONS_SQL = """
positions AS (
  SELECT city, altitude, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
), valid_sites AS (
  SELECT * FROM sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), valid_cities AS (
  SELECT * FROM positions WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), pairs AS (
  SELECT c.city, s.site_id,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(s.latitude - c.latitude) / 2), 2)
           + cos(radians(c.latitude)) * cos(radians(s.latitude))
             * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_km
  FROM valid_cities c CROSS JOIN valid_sites s
)"""

GEO_ATTRIBUTES_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """
SELECT * FROM positions"""

GEO_NEAREST_JOIN_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """,
best AS (
  SELECT city, site_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY distance_km, site_id) AS rn
    FROM pairs WHERE distance_km <= 100) WHERE rn = 1
)
SELECT p.city, p.altitude, p.latitude, p.longitude, b.site_id, b.distance_km
FROM positions p LEFT JOIN best b ON p.city = b.city"""

CITIES_WITHIN_RADIUS_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """
SELECT city, site_id, distance_km FROM pairs WHERE distance_km <= 25"""

NEAREST_CITY_PER_SITE_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """,
best AS (
  SELECT site_id, city, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY distance_km, city) AS rn
    FROM pairs WHERE distance_km <= 100) WHERE rn = 1
)
SELECT s.site_id, b.city, b.distance_km FROM sites s LEFT JOIN best b ON s.site_id = b.site_id"""

ALTITUDE_BAND_JOIN_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """,
hits AS (
  SELECT p.city, p.altitude, b.band_id FROM positions p JOIN altitude_bands b
    ON p.altitude >= b.lo AND (b.hi IS NULL OR p.altitude < b.hi)
)
SELECT * FROM hits
UNION ALL
SELECT city, altitude, NULL FROM positions WHERE city NOT IN (SELECT city FROM hits)"""

NEAREST_PER_SITE_SQL = """
nearest AS (
  SELECT site_id, city, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY distance_km, city) AS rn
    FROM pairs WHERE distance_km <= 100) WHERE rn = 1
)"""

SITES_AT_RISK_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + "," + NEAREST_PER_SITE_SQL + """,
risk AS (
  SELECT city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
)
SELECT n.site_id, n.city, n.distance_km, r.min_temp, r.max_temp, r.radiations, r.wind_kmh
FROM nearest n JOIN risk r ON n.city = r.city
WHERE r.min_temp = 1 OR r.max_temp = 1 OR r.radiations = 1 OR r.wind_kmh = 1"""

RISK_BY_ALTITUDE_BAND_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + """,
risk AS (
  SELECT city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
), banded AS (
  SELECT p.city, b.band_id FROM positions p LEFT JOIN altitude_bands b
    ON p.altitude >= b.lo AND (b.hi IS NULL OR p.altitude < b.hi)
)
SELECT band_id, count(DISTINCT b.city) AS cities, sum(min_temp) AS frost, sum(max_temp) AS heat,
       sum(radiations) AS uv, sum(wind_kmh) AS wind
FROM banded b JOIN risk r ON b.city = r.city GROUP BY band_id"""

SITE_EXPOSURE_RUNS_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + "," + NEAREST_PER_SITE_SQL + "," \
    + RUN_HISTORY_SQL + """,
per_city AS (
  SELECT city,
         sum(CASE WHEN min_temp = 1 OR max_temp = 1 OR radiations = 1 OR wind_kmh = 1 THEN 1 ELSE 0 END) AS runs,
         sum(min_temp) AS frost, sum(max_temp) AS heat, sum(radiations) AS uv, sum(wind_kmh) AS wind
  FROM run_history GROUP BY city
)
SELECT n.site_id, n.city, coalesce(runs, 0) AS runs, coalesce(frost, 0) AS frost, coalesce(heat, 0) AS heat,
       coalesce(uv, 0) AS uv, coalesce(wind, 0) AS wind
FROM nearest n LEFT JOIN per_city p ON n.city = p.city"""


def site_kind_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per site kind and hazard, how many sites have a nearest city (within
    100 km) carrying that hazard now; kinds with sites in range of a city
    appear for every hazard, with 0 where none is exposed."""
    near = G.nearest_city_per_site(sites(spark, base), city_risk_positions(spark, base), carry=FLAG_COLUMNS)
    kinds = sites(spark, base).select("site_id", "kind")
    per_hazard = near.where(F.col("city").isNotNull()).join(kinds, "site_id").select(
        "kind",
        F.explode(F.array(*[
            F.struct(F.lit(HAZARD_NAMES[c]).alias("hazard"), F.col(c).alias("flag")) for c in FLAG_COLUMNS
        ])).alias("_h"),
    )
    return per_hazard.groupBy("kind", F.col("_h.hazard").alias("hazard")).agg(
        F.sum(F.coalesce(F.col("_h.flag"), F.lit(0))).cast("long").alias("sites")
    )


SITE_KIND_EXPOSURE_SQL = CLASSIFIED_RESPONSES_SQL + "," + CITY_POSITIONS_SQL + "," + NEAREST_PER_SITE_SQL + """,
risk AS (
  SELECT city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
), exposed AS (
  SELECT s.kind, r.* FROM nearest n JOIN sites s ON n.site_id = s.site_id JOIN risk r ON n.city = r.city
)
SELECT kind, 'frost' AS hazard, sum(min_temp) AS sites FROM exposed GROUP BY kind
UNION ALL SELECT kind, 'heat', sum(max_temp) FROM exposed GROUP BY kind
UNION ALL SELECT kind, 'uv', sum(radiations) FROM exposed GROUP BY kind
UNION ALL SELECT kind, 'wind', sum(wind_kmh) FROM exposed GROUP BY kind"""


HAZARD_AREAS_SQL = CLASSIFIED_RESPONSES_SQL.replace("WITH", "WITH RECURSIVE", 1) + "," + CITY_POSITIONS_SQL + """,
risk AS (
  SELECT city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
), flagged AS (
  SELECT hazard, city FROM (
    SELECT city, unnest(['frost', 'heat', 'uv', 'wind']) AS hazard,
           unnest([min_temp, max_temp, radiations, wind_kmh]) AS flag FROM risk) WHERE flag = 1
), near AS (
  SELECT a.city, b.city AS other
  FROM valid_cities a JOIN valid_cities b ON a.city <> b.city
    AND 2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 25
), reach AS (
  SELECT hazard, city, city AS other FROM flagged
  UNION
  SELECT r.hazard, r.city, n.other
  FROM reach r JOIN near n ON r.other = n.city JOIN flagged f ON f.hazard = r.hazard AND f.city = n.other
)
SELECT hazard, city, min(other) AS area, count(*) AS cities FROM reach GROUP BY hazard, city"""
