"""Risk history over all landed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.functions.flags import STANDARD, risk_flags
from wxrisk.operators import documents as D
from wxrisk.operators import history as H
from wxrisk.operators import risk as K
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, RUN_HISTORY_SQL, run_metrics, weather_risk_for_run
from wxrisk.schemas import FLAG_COLUMNS
from wxrisk.session import checkpoint
from wxrisk.sources.tables import forecast_responses, metric_docs


def utc_day(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def risk_backfill_history(spark: SparkSession, base: str) -> DataFrame:
    """The daily risk of every run, tagged with its run_id.

    All runs are scored in one pass: the last-wins aggregation is keyed by
    (run_id, city), so runs never mix. ``plans.store.backfill_snapshots``
    stores the same result one snapshot per run, resumably.
    """
    return K.risk_per_run(run_metrics(spark, base))


def risk_history_filled(spark: SparkSession, base: str) -> DataFrame:
    """The daily risk of every run; where a known city lacks a forecast in a run,
    the last complete metrics that another collector sent on the run's day stand
    in, with their source."""
    history = checkpoint(risk_backfill_history(spark, base))
    runs = forecast_responses(spark, base).groupBy("run_id").agg(utc_day(F.min("fetched_at")).alias("day"))
    entries = D.keyed_to_rows(metric_docs(spark, base), ["source", "received_at"]).where("min_temp is not null and max_temp is not null and wind_kmh is not null")
    last = entries.groupBy("city", utc_day(F.col("received_at")).alias("day")).agg(
        F.max_by(F.struct("source", *FLAG_COLUMNS), F.struct("received_at", "doc_id")).alias("entry"))
    known = last.join(history.select("city").distinct(), "city", "left_semi")
    filled = known.join(runs, "day").join(history, ["run_id", "city"], "left_anti").select("run_id", "city", "entry.*")
    return history.select("run_id", "city", F.lit(None).cast("string").alias("source"), *FLAG_COLUMNS).unionByName(
        filled.select("run_id", "city", "source", *risk_flags(STANDARD)))


def hazard_counts_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Cities and flagged cities per run."""
    return K.flag_counts(risk_backfill_history(spark, base), ["run_id"])


def hazard_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each city's episodes of consecutive runs under the same hazard."""
    return H.hazard_episodes(risk_backfill_history(spark, base))


def risk_changes(spark: SparkSession, base: str) -> DataFrame:
    """Cities whose risk was added, removed or changed between consecutive runs."""
    runs = forecast_responses(spark, base).select("run_id").distinct()
    return H.risk_changes(risk_backfill_history(spark, base), runs)


def latest_two_runs(spark: SparkSession, base: str) -> tuple[int | None, int | None]:
    rows = (
        forecast_responses(spark, base).select("run_id").distinct()
        .orderBy(F.col("run_id").desc()).limit(2).collect()
    )
    ids = [r["run_id"] for r in rows]
    return (ids[0] if ids else None, ids[1] if len(ids) > 1 else None)


def stale_cities(spark: SparkSession, base: str) -> DataFrame:
    """Cities that vanish from the store when the latest run replaces the previous one."""
    latest, previous = latest_two_runs(spark, base)
    return H.stale_cities(weather_risk_for_run(spark, base, latest), weather_risk_for_run(spark, base, previous))


HAZARD_COUNTS_BY_RUN_SQL = CLASSIFIED_RESPONSES_SQL + "," + RUN_HISTORY_SQL + """
SELECT run_id, count(*) AS cities, sum(min_temp) AS frost, sum(max_temp) AS heat,
       sum(radiations) AS uv, sum(wind_kmh) AS wind
FROM run_history GROUP BY run_id"""

RISK_CHANGES_SQL = CLASSIFIED_RESPONSES_SQL + "," + RUN_HISTORY_SQL + """,
runs AS (SELECT DISTINCT run_id FROM forecast_responses),
pairs AS (SELECT r.run_id FROM runs r JOIN runs p ON p.run_id = r.run_id - 1),
cmp AS (
  SELECT coalesce(c.run_id, p.run_id + 1) AS run_id, coalesce(c.city, p.city) AS city,
         c.city IS NOT NULL AS in_cur, p.city IS NOT NULL AS in_prev,
         c.min_temp, c.max_temp, c.radiations, c.wind_kmh,
         (c.min_temp IS DISTINCT FROM p.min_temp OR c.max_temp IS DISTINCT FROM p.max_temp
          OR c.radiations IS DISTINCT FROM p.radiations OR c.wind_kmh IS DISTINCT FROM p.wind_kmh) AS differs
  FROM run_history c FULL OUTER JOIN run_history p ON c.city = p.city AND c.run_id = p.run_id + 1
)
SELECT run_id, city,
       CASE WHEN in_cur AND NOT in_prev THEN 'added' WHEN in_prev AND NOT in_cur THEN 'removed'
            ELSE 'changed' END AS change,
       min_temp, max_temp, radiations, wind_kmh
FROM cmp WHERE run_id IN (SELECT run_id FROM pairs) AND (NOT in_cur OR NOT in_prev OR differs)"""

STALE_CITIES_SQL = CLASSIFIED_RESPONSES_SQL + "," + RUN_HISTORY_SQL + """,
latest_run AS (SELECT max(run_id) AS latest FROM forecast_responses),
previous_run AS (
  SELECT max(run_id) AS previous FROM forecast_responses WHERE run_id < (SELECT latest FROM latest_run))
SELECT city, min_temp, max_temp, radiations, wind_kmh FROM run_history
WHERE run_id = (SELECT previous FROM previous_run)
  AND city NOT IN (SELECT city FROM run_history WHERE run_id = (SELECT latest FROM latest_run))"""

HAZARD_EPISODES_SQL = CLASSIFIED_RESPONSES_SQL + "," + RUN_HISTORY_SQL + """,
flagged AS (
  SELECT run_id, city, 'frost' AS hazard FROM run_history WHERE min_temp = 1
  UNION ALL SELECT run_id, city, 'heat' FROM run_history WHERE max_temp = 1
  UNION ALL SELECT run_id, city, 'uv' FROM run_history WHERE radiations = 1
  UNION ALL SELECT run_id, city, 'wind' FROM run_history WHERE wind_kmh = 1
), islands AS (
  SELECT *, run_id - row_number() OVER (PARTITION BY city, hazard ORDER BY run_id) AS grp FROM flagged
)
SELECT city, hazard, min(run_id) AS first_run, max(run_id) AS last_run,
       CAST(max(run_id) - min(run_id) + 1 AS BIGINT) AS runs
FROM islands GROUP BY city, hazard, grp"""


def ongoing_hazard_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Cities under a hazard in the latest run, with the run the streak began."""
    latest, _ = latest_two_runs(spark, base)
    return H.ongoing_streaks(hazard_episodes(spark, base), latest)


ONGOING_HAZARD_STREAKS_SQL = CLASSIFIED_RESPONSES_SQL + "," + RUN_HISTORY_SQL + """,
flagged AS (
  SELECT run_id, city, 'frost' AS hazard FROM run_history WHERE min_temp = 1
  UNION ALL SELECT run_id, city, 'heat' FROM run_history WHERE max_temp = 1
  UNION ALL SELECT run_id, city, 'uv' FROM run_history WHERE radiations = 1
  UNION ALL SELECT run_id, city, 'wind' FROM run_history WHERE wind_kmh = 1
), islands AS (
  SELECT *, run_id - row_number() OVER (PARTITION BY city, hazard ORDER BY run_id) AS grp FROM flagged
), episodes AS (
  SELECT city, hazard, min(run_id) AS first_run, max(run_id) AS last_run FROM islands GROUP BY city, hazard, grp
)
SELECT city, hazard, first_run AS since_run, CAST(last_run - first_run + 1 AS BIGINT) AS runs
FROM episodes WHERE last_run = (SELECT max(run_id) FROM forecast_responses)"""
