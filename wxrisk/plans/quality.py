"""Quality and audit jobs over the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.operators import quality as Q
from wxrisk.operators import responses as R
from wxrisk.operators.graph import connected_components
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, VALIDATION, current, run_metrics
from wxrisk.sources.tables import forecast_responses


def rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected requests counted per run and reason."""
    rej = current(spark, base, ["reason"]).where(F.col("reason").isNotNull())
    return Q.rejects_by_reason(rej)


def run_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """One quality line per daily run."""
    return Q.run_quality_summary(forecast_responses(spark, base), current(spark, base, ["reason", "city"]))


def location_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Per requested id, how often fetching it gives a usable forecast."""
    return Q.location_fetch_health(current(spark, base, ["reason"]))


def late_response_audit(spark: SparkSession, base: str) -> DataFrame:
    """Fetches that landed more than six hours late."""
    return Q.late_response_audit(forecast_responses(spark, base))


def uv_label_inventory(spark: SparkSession, base: str) -> DataFrame:
    """First-day UV labels as sent, with counts and whether each flags."""
    return Q.uv_label_inventory(R.valid_records(current(spark, base, VALIDATION)))


def city_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """City names returned for several requested ids."""
    return Q.city_name_collisions(run_metrics(spark, base))


def location_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Requested ids linked through shared city names, grouped into components."""
    edges = run_metrics(spark, base).select(F.col("requested_id").alias("id"), "city").distinct()
    return connected_components(edges)


REJECTS_BY_REASON_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT run_id, reason, count(*) AS rejects FROM classified WHERE reason IS NOT NULL GROUP BY run_id, reason"""

RUN_QUALITY_SUMMARY_SQL = CLASSIFIED_RESPONSES_SQL + """,
volumes AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT seq) AS requests,
         sum(CASE WHEN epoch_us(landed_at) - epoch_us(fetched_at) > 21600000000 THEN 1 ELSE 0 END) AS late
  FROM forecast_responses GROUP BY run_id
), outcomes AS (
  SELECT run_id, count(*) FILTER (WHERE reason IS NULL) AS valid,
         count(DISTINCT city) FILTER (WHERE reason IS NULL) AS cities
  FROM classified GROUP BY run_id
)
SELECT v.run_id, rows, requests, rows - requests AS repeated, coalesce(valid, 0) AS valid,
       requests - coalesce(valid, 0) AS rejected, coalesce(cities, 0) AS cities, late
FROM volumes v LEFT JOIN outcomes o ON v.run_id = o.run_id"""

LOCATION_FETCH_HEALTH_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT id, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS DOUBLE) / count(*) AS valid_share,
       max(run_id) FILTER (WHERE reason IS NULL) AS last_valid_run
FROM classified GROUP BY id"""

LATE_RESPONSE_AUDIT_SQL = """
SELECT seq, fetched_at, min(run_id) AS run_id, min(id) AS id, min(landed_at) AS landed_at,
       CAST(floor((epoch_us(min(landed_at)) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_s
FROM forecast_responses
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 21600000000
GROUP BY seq, fetched_at"""

UV_LABEL_INVENTORY_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT radiations AS label, count(*) AS records,
       coalesce(radiations IN ('high', 'very high'), false) AS flagged
FROM classified WHERE reason IS NULL GROUP BY radiations"""

CITY_NAME_COLLISIONS_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT city, count(DISTINCT id) AS ids, list_sort(list(DISTINCT id)) AS id_list, count(*) AS records
FROM classified WHERE reason IS NULL GROUP BY city HAVING count(DISTINCT id) >= 2"""
