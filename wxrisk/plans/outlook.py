"""Jobs over the later days of the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.operators import outlook as O
from wxrisk.operators import responses as R
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, latest_run_id
from wxrisk.schemas import FLAG_COLUMNS
from wxrisk.sources.tables import forecast_responses


def _outlook(responses: DataFrame) -> DataFrame:
    return O.hazard_outlook(R.valid_records(R.current_described(responses, ["reason", "city", "days"])))


def hazard_outlook(spark: SparkSession, base: str, run: int | None = None) -> DataFrame:
    """For each city, on which of the coming days one run (default: the latest)
    forecasts which hazards."""
    run = latest_run_id(spark, base) if run is None else run
    rows = _outlook(forecast_responses(spark, base).where(F.col("run_id") == F.lit(run).cast("int")))
    return rows.select("city", "day_no", "forecast_date", *FLAG_COLUMNS)


def warning_reliability(spark: SparkSession, base: str) -> DataFrame:
    """How far ahead hazard warnings can be trusted, over all runs."""
    return O.warning_reliability(_outlook(forecast_responses(spark, base)))


def _flag(path: str, test: str) -> str:
    value = f"CAST(json_extract(e, '$.tempo_medio.{path}') AS DOUBLE)"
    return (f"CASE WHEN json_type(e, '$.tempo_medio.{path}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CASE WHEN isnan({value}) THEN 0 ELSE CAST({value} {test} AS BIGINT) END END")


OUTLOOK_SQL = CLASSIFIED_RESPONSES_SQL + """, won AS (
  SELECT run_id, city, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, city ORDER BY seq DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1
), days AS (
  SELECT w.run_id, w.city, b, unnest(range(1, CAST(json_array_length(b, '$.localita.previsione_giorno') AS BIGINT) + 1)) AS day_no
  FROM won w JOIN j ON w.seq = j.seq
), elements AS (
  SELECT run_id, city, day_no, json_extract(b, '$.localita.previsione_giorno[' || (day_no - 1) || ']') AS e FROM days
), outlook AS (
  SELECT run_id, city, CAST(day_no AS INTEGER) AS day_no,
    CASE WHEN json_type(e, '$.data') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(e, '$.data'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(e, '$.data') AS DATE) END AS forecast_date,
    """ + _flag("t_min", "<= 0") + " AS min_temp, " + _flag("t_max", ">= 35") + """ AS max_temp,
    CASE json_type(e, '$.tempo_medio.descrizione_uv.en') WHEN 'NULL' THEN 0 WHEN 'VARCHAR'
      THEN CAST(json_extract_string(e, '$.tempo_medio.descrizione_uv.en') IN ('high', 'very high') AS BIGINT) END AS radiations,
    """ + _flag("raffica", ">= 100") + """ AS wind_kmh
  FROM elements
)"""

HAZARD_OUTLOOK_SQL = OUTLOOK_SQL + """
SELECT * EXCLUDE (run_id) FROM outlook WHERE run_id = (SELECT max(run_id) FROM forecast_responses)"""

WARNING_RELIABILITY_SQL = OUTLOOK_SQL + """, came AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, forecast_date ORDER BY run_id DESC) AS rn
    FROM outlook WHERE day_no = 1 AND forecast_date IS NOT NULL) WHERE rn = 1
), ahead AS (
  SELECT o.*, date_diff('day', f.forecast_date, o.forecast_date) AS lead_days
  FROM outlook o JOIN outlook f ON f.run_id = o.run_id AND f.city = o.city AND f.day_no = 1
  WHERE o.day_no > 1
), judged AS (
  SELECT lead_days, unnest(['frost', 'heat', 'uv', 'wind']) AS hazard,
    unnest([a.min_temp, a.max_temp, a.radiations, a.wind_kmh]) AS said,
    unnest([c.min_temp, c.max_temp, c.radiations, c.wind_kmh]) AS was
  FROM ahead a JOIN came c ON a.city = c.city AND a.forecast_date = c.forecast_date WHERE lead_days >= 1
)
SELECT hazard, CAST(lead_days AS INTEGER) AS lead_days,
  count(*) FILTER (said = 1 AND was = 1) AS hits, count(*) FILTER (said = 1 AND was = 0) AS false_alarms,
  count(*) FILTER (said = 0 AND was = 1) AS misses, count(*) FILTER (said = 0 AND was = 0) AS quiet
FROM judged WHERE said IS NOT NULL AND was IS NOT NULL GROUP BY hazard, lead_days"""
