"""Threshold profiles and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxrisk.operators import approx as A
from wxrisk.operators import profiles as P
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, last_per_city, run_metrics
from wxrisk.sources.tables import forecast_responses, risk_profiles


def risk_table_custom(spark: SparkSession, base: str) -> DataFrame:
    """Risk per city under every threshold profile."""
    return P.risk_table_custom(last_per_city(spark, base), risk_profiles(spark, base))


def profile_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flagged cities per profile and hazard."""
    return P.profile_flag_counts(risk_table_custom(spark, base))


def approx_distinct_cities_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct cities with a valid record, per run."""
    return A.approx_distinct_cities_per_run(run_metrics(spark, base))


def approx_gust_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate gust percentiles per run."""
    return A.approx_gust_quantiles(run_metrics(spark, base))


def approx_frequent_ids(spark: SparkSession, base: str) -> DataFrame:
    """Requested ids taking at least one percent of all landed responses."""
    responses = forecast_responses(spark, base)
    return A.frequent_ids(responses, responses.count())


# DuckDB SQL over the same tables stating the same results.

RISK_TABLE_CUSTOM_SQL = CLASSIFIED_RESPONSES_SQL + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
)
SELECT p.profile_id, c.city,
  CASE WHEN p.frost_max IS NULL THEN NULL WHEN isnan(c.min_temp) THEN 0
       ELSE CAST(c.min_temp <= p.frost_max AS BIGINT) END AS min_temp,
  CASE WHEN p.heat_min IS NULL THEN NULL WHEN isnan(c.max_temp) THEN 0
       ELSE CAST(c.max_temp >= p.heat_min AS BIGINT) END AS max_temp,
  CASE WHEN p.uv_labels IS NULL THEN NULL
       ELSE CAST(coalesce(list_contains(p.uv_labels, c.radiations), false) AS BIGINT) END AS radiations,
  CASE WHEN p.wind_min IS NULL THEN NULL WHEN isnan(c.wind_kmh) THEN 0
       ELSE CAST(c.wind_kmh >= p.wind_min AS BIGINT) END AS wind_kmh
FROM latest c CROSS JOIN risk_profiles p"""

PROFILE_FLAG_COUNTS_SQL = """
SELECT profile_id, count(*) AS cities, sum(min_temp) AS frost, sum(max_temp) AS heat,
       sum(radiations) AS uv, sum(wind_kmh) AS wind
FROM (""" + RISK_TABLE_CUSTOM_SQL + """) GROUP BY profile_id"""

APPROX_FREQUENT_IDS_SQL = """
SELECT id, count(*) / (SELECT count(*) FROM forecast_responses) AS share_approx
FROM forecast_responses GROUP BY id
HAVING count(*) / (SELECT count(*) FROM forecast_responses) >= 0.01"""
