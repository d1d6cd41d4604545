"""Jobs over landed forecast responses: validation, extraction and current risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.functions import flags
from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.sources.tables import forecast_responses


def current(spark: SparkSession, base: str, derived=R.ALL_DERIVED) -> DataFrame:
    """Current row per seq, described by the payload columns."""
    return R.current_described(forecast_responses(spark, base), derived)


def landed_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per request: the current landed row of each seq."""
    return R.landed_dedup(forecast_responses(spark, base))


def ok_responses(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows with HTTP status 200, copies kept."""
    return R.ok_responses(forecast_responses(spark, base))


def forecast_parse(spark: SparkSession, base: str) -> DataFrame:
    """Per status-200 request: does the body parse, its city and its day count."""
    return R.forecast_parse(current(spark, base, ["parsed", "city", "n_days"]))


def city_identity(spark: SparkSession, base: str) -> DataFrame:
    """City name and payload id of each parsed payload; the payload wins."""
    return R.city_identity(current(spark, base, ["parsed", "city", "payload_id"]))


def first_forecast_day(spark: SparkSession, base: str) -> DataFrame:
    """Date and list length of each payload's first forecast day."""
    return R.first_forecast_day(current(spark, base, ["parsed", "n_days", "forecast_date"]))


VALIDATION = ["reason", "city", "payload_id", "min_temp", "max_temp", "radiations", "wind_kmh"]


def weather_metrics(spark: SparkSession, base: str) -> DataFrame:
    """City, payload id and the four first-day metrics of every valid record."""
    return R.weather_metrics(current(spark, base, VALIDATION))


def rejected_responses(spark: SparkSession, base: str) -> DataFrame:
    """Current responses that are not valid records, with the first reason."""
    return R.rejected_responses(current(spark, base, ["reason"]))


def _flag(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    m = weather_metrics(spark, base)
    return m.select("seq", build(m).alias(name))


def frost_flag(spark: SparkSession, base: str) -> DataFrame:
    """Frost flag (t_min <= 0) of every valid record."""
    return _flag(spark, base, "frost", lambda m: flags.frost_flag(m["min_temp"]))


def heat_flag(spark: SparkSession, base: str) -> DataFrame:
    """Heat flag (t_max >= 35) of every valid record."""
    return _flag(spark, base, "heat", lambda m: flags.heat_flag(m["max_temp"]))


def uv_flag(spark: SparkSession, base: str) -> DataFrame:
    """UV flag (label exactly 'high' or 'very high') of every valid record."""
    return _flag(spark, base, "uv", lambda m: flags.uv_flag(m["radiations"]))


def wind_flag(spark: SparkSession, base: str) -> DataFrame:
    """Wind flag (gust >= 100 km/h) of every valid record."""
    return _flag(spark, base, "wind", lambda m: flags.wind_flag(m["wind_kmh"]))


def last_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid metric record per city over all runs."""
    return K.last_per_city(weather_metrics(spark, base))


def risk_table(spark: SparkSession, base: str) -> DataFrame:
    """Current risk per city: flags of each city's latest valid record."""
    return K.risk_table(K.latest_metrics_per_city(weather_metrics(spark, base)))


def run_metrics(spark: SparkSession, base: str, runs: Column | None = None) -> DataFrame:
    """Valid records with their run and requested id. Only responses for which
    the condition ``runs`` holds are read; it must take or leave whole runs."""
    responses = forecast_responses(spark, base)
    cur = R.current_described(responses if runs is None else responses.where(runs), VALIDATION)
    return R.valid_records(cur).select(
        "run_id", "seq", F.col("id").alias("requested_id"), "city",
        F.col("payload_id").alias("id"), *R.METRIC_COLUMNS,
    )


def latest_run_id(spark: SparkSession, base: str) -> int | None:
    """The greatest run_id present (a one-row aggregate read from the scan)."""
    row = forecast_responses(spark, base).agg(F.max("run_id").alias("r")).first()
    return None if row is None else row["r"]


def weather_risk_for_run(spark: SparkSession, base: str, run: int | None) -> DataFrame:
    """Risk per city using only the records of one run.

    The run filter is applied to the scan, so Parquet statistics (or a
    run_id-partitioned landing table) skip other runs.
    """
    src = forecast_responses(spark, base).where(F.col("run_id") == F.lit(run).cast("int"))
    cur = R.current_described(src, ["reason", "city", *R.METRIC_COLUMNS])
    metrics = R.valid_records(cur).select("seq", "city", *R.METRIC_COLUMNS)
    return K.risk_table(K.latest_metrics_per_city(metrics))


def weather_risk_run(spark: SparkSession, base: str, run: int | None = None) -> DataFrame:
    """The daily risk of one run (default: the latest run present)."""
    if run is None:
        run = latest_run_id(spark, base)
    return weather_risk_for_run(spark, base, run)


# DuckDB SQL over the landed tables (registered as views under their
# names) that states the same results, used to check the Spark jobs.

CLASSIFIED_RESPONSES_SQL = r"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC) AS rn
    FROM forecast_responses) WHERE rn = 1
), j AS (
  SELECT seq, run_id, id, status, fetched_at, landed_at,
         CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
              AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM cur
), t AS (
  SELECT *,
    json_type(b, '$.localita') AS loc_t,
    json_type(b, '$.localita.localita') AS city_t,
    json_type(b, '$.localita.previsione_giorno') AS days_t,
    json_type(b, '$.localita.previsione_giorno[0]') AS day_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio') AS tm_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio.t_min') AS tmin_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio.t_max') AS tmax_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio.raffica') AS gust_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio.descrizione_uv') AS uv_t,
    json_type(b, '$.localita.previsione_giorno[0].tempo_medio.descrizione_uv.en') AS en_t
  FROM j
), c AS (
  SELECT *,
    coalesce(loc_t NOT IN ('OBJECT', 'NULL'), false)
    OR coalesce(city_t NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(days_t NOT IN ('ARRAY', 'NULL'), false)
    OR coalesce(day_t NOT IN ('OBJECT', 'NULL'), false)
    OR coalesce(tm_t NOT IN ('OBJECT', 'NULL'), false)
    OR coalesce(tmin_t NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), false)
    OR coalesce(tmax_t NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), false)
    OR coalesce(gust_t NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), false)
    OR coalesce(uv_t NOT IN ('OBJECT', 'NULL'), false)
    OR coalesce(en_t NOT IN ('VARCHAR', 'NULL'), false) AS wrong
  FROM t
), r AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'transport_error'
         WHEN status <> 200 THEN 'http_status'
         WHEN b IS NULL OR wrong THEN 'malformed'
         WHEN city_t IS DISTINCT FROM 'VARCHAR' THEN 'missing_city'
         WHEN days_t IS DISTINCT FROM 'ARRAY'
              OR json_array_length(b, '$.localita.previsione_giorno') = 0 THEN 'no_forecast_day'
         WHEN tm_t IS DISTINCT FROM 'OBJECT' OR uv_t IS DISTINCT FROM 'OBJECT' OR en_t IS NULL
              OR coalesce(tmin_t, 'NULL') = 'NULL' OR coalesce(tmax_t, 'NULL') = 'NULL'
              OR coalesce(gust_t, 'NULL') = 'NULL' THEN 'missing_metric'
    END AS reason
  FROM c
), classified AS (
  SELECT seq, run_id, id, status, fetched_at, landed_at, reason,
    CASE WHEN city_t = 'VARCHAR' THEN json_extract_string(b, '$.localita.localita') END AS city,
    json_extract_string(b, '$.localita.id') AS payload_id,
    CASE WHEN reason IS NULL THEN
      CAST(json_extract(b, '$.localita.previsione_giorno[0].tempo_medio.t_min') AS DOUBLE) END AS min_temp,
    CASE WHEN reason IS NULL THEN
      CAST(json_extract(b, '$.localita.previsione_giorno[0].tempo_medio.t_max') AS DOUBLE) END AS max_temp,
    CASE WHEN reason IS NULL THEN
      json_extract_string(b, '$.localita.previsione_giorno[0].tempo_medio.descrizione_uv.en') END AS radiations,
    CASE WHEN reason IS NULL THEN
      CAST(json_extract(b, '$.localita.previsione_giorno[0].tempo_medio.raffica') AS DOUBLE) END AS wind_kmh,
    CASE WHEN json_type(b, '$.localita.altitudine') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN CAST(json_extract(b, '$.localita.altitudine') AS DOUBLE)
         WHEN regexp_full_match(json_extract_string(b, '$.localita.altitudine'), '[+-]?[0-9]+(\.[0-9]+)?')
              AND json_type(b, '$.localita.altitudine') = 'VARCHAR'
           THEN CAST(json_extract_string(b, '$.localita.altitudine') AS DOUBLE) END AS altitude,
    CASE WHEN json_type(b, '$.localita.lat') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN CAST(json_extract(b, '$.localita.lat') AS DOUBLE)
         WHEN regexp_full_match(json_extract_string(b, '$.localita.lat'), '[+-]?[0-9]+(\.[0-9]+)?')
              AND json_type(b, '$.localita.lat') = 'VARCHAR'
           THEN CAST(json_extract_string(b, '$.localita.lat') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(b, '$.localita.lon') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN CAST(json_extract(b, '$.localita.lon') AS DOUBLE)
         WHEN regexp_full_match(json_extract_string(b, '$.localita.lon'), '[+-]?[0-9]+(\.[0-9]+)?')
              AND json_type(b, '$.localita.lon') = 'VARCHAR'
           THEN CAST(json_extract_string(b, '$.localita.lon') AS DOUBLE) END AS longitude
  FROM r
)"""

FLAGS_SQL = """
  CASE WHEN isnan(min_temp) THEN 0 ELSE CAST(min_temp <= 0 AS BIGINT) END AS min_temp,
  CASE WHEN isnan(max_temp) THEN 0 ELSE CAST(max_temp >= 35 AS BIGINT) END AS max_temp,
  CAST(coalesce(radiations IN ('high', 'very high'), false) AS BIGINT) AS radiations,
  CASE WHEN isnan(wind_kmh) THEN 0 ELSE CAST(wind_kmh >= 100 AS BIGINT) END AS wind_kmh"""

LANDED_DEDUP_SQL = """
SELECT seq, run_id, id, status, body, attempt, fetched_at, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC) AS rn
  FROM forecast_responses) WHERE rn = 1"""

OK_RESPONSES_SQL = """
SELECT seq, run_id, id, status, body, attempt, fetched_at, landed_at
FROM forecast_responses WHERE status = 200"""

WEATHER_METRICS_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, city, payload_id AS id, min_temp, max_temp, radiations, wind_kmh
FROM classified WHERE reason IS NULL"""

REJECTED_RESPONSES_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, id, reason FROM classified WHERE reason IS NOT NULL"""

FROST_FLAG_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, CASE WHEN isnan(min_temp) THEN 0 ELSE CAST(min_temp <= 0 AS BIGINT) END AS frost
FROM classified WHERE reason IS NULL"""

HEAT_FLAG_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, CASE WHEN isnan(max_temp) THEN 0 ELSE CAST(max_temp >= 35 AS BIGINT) END AS heat
FROM classified WHERE reason IS NULL"""

UV_FLAG_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, CAST(coalesce(radiations IN ('high', 'very high'), false) AS BIGINT) AS uv
FROM classified WHERE reason IS NULL"""

WIND_FLAG_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT seq, CASE WHEN isnan(wind_kmh) THEN 0 ELSE CAST(wind_kmh >= 100 AS BIGINT) END AS wind
FROM classified WHERE reason IS NULL"""

LAST_PER_CITY_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT city, seq, payload_id AS id, min_temp, max_temp, radiations, wind_kmh FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
  FROM classified WHERE reason IS NULL) WHERE rn = 1"""

RISK_TABLE_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT city, """ + FLAGS_SQL + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
  FROM classified WHERE reason IS NULL) WHERE rn = 1"""

WEATHER_RISK_RUN_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT city, """ + FLAGS_SQL + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
  FROM classified WHERE reason IS NULL
    AND run_id = (SELECT max(run_id) FROM forecast_responses)) WHERE rn = 1"""

RISK_BACKFILL_HISTORY_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT run_id, city, """ + FLAGS_SQL + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, city ORDER BY seq DESC) AS rn
  FROM classified WHERE reason IS NULL) WHERE rn = 1"""

LATEST_RUN_RISK_SQL = """
latest_run_risk AS (
  SELECT city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL
      AND run_id = (SELECT max(run_id) FROM forecast_responses)) WHERE rn = 1
)"""

RUN_HISTORY_SQL = """
run_history AS (
  SELECT run_id, city, """ + FLAGS_SQL + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
)"""

PARSED_BODIES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC) AS rn
    FROM forecast_responses) WHERE rn = 1
), p AS (
  SELECT seq, id, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN body END AS b
  FROM cur WHERE status = 200
)"""

FORECAST_PARSE_SQL = PARSED_BODIES_SQL + """
SELECT seq, b IS NOT NULL AS parsed,
       CASE WHEN json_type(b, '$.localita.localita') = 'VARCHAR'
            THEN json_extract_string(b, '$.localita.localita') END AS city,
       CASE WHEN json_type(b, '$.localita.previsione_giorno') = 'ARRAY'
            THEN CAST(json_array_length(b, '$.localita.previsione_giorno') AS INTEGER) END AS n_days
FROM p"""

CITY_IDENTITY_SQL = PARSED_BODIES_SQL + """
SELECT seq, id AS requested_id, json_extract_string(b, '$.localita.localita') AS city,
       json_extract_string(b, '$.localita.id') AS payload_id
FROM p WHERE json_type(b, '$.localita.localita') = 'VARCHAR'"""

FIRST_FORECAST_DAY_SQL = PARSED_BODIES_SQL + """
SELECT seq,
       CASE WHEN json_type(b, '$.localita.previsione_giorno[0].data') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(b, '$.localita.previsione_giorno[0].data'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(json_extract_string(b, '$.localita.previsione_giorno[0].data') AS DATE) END
         AS forecast_date,
       CAST(json_array_length(b, '$.localita.previsione_giorno') AS INTEGER) AS n_days
FROM p WHERE json_type(b, '$.localita.previsione_giorno') = 'ARRAY'
  AND json_array_length(b, '$.localita.previsione_giorno') > 0"""
