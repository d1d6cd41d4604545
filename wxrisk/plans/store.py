"""Store jobs: the daily run written as the current snapshot, read-backs,
exports, publishing and lookups against snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxrisk.functions.flags import STANDARD, risk_flags
from wxrisk.operators import documents as D
from wxrisk.operators import lookups as L
from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.operators.suggestions import suggested
from wxrisk.plans.forecast import (
    CLASSIFIED_RESPONSES_SQL,
    LATEST_RUN_RISK_SQL,
    VALIDATION,
    latest_run_id,
    weather_risk_for_run,
)
from wxrisk.schemas import ORIGIN, RISK
from wxrisk.session import checkpoint, fresh_dir
from wxrisk.sources.publish import KeyValueClient, publish_documents
from wxrisk.sources.store import SnapshotStore, export_jsonl
from wxrisk.sources.tables import city_lookups, forecast_responses

DEFAULT_LOOKUP_CITY = "Port Ellery"


def run_daily_job(spark: SparkSession, base: str, store_root: str, quarantine_root: str,
                  run: int | None = None, origins: DataFrame | None = None) -> tuple[str, DataFrame]:
    """The daily job for one run: quarantine the run's rejects with their
    reasons, and store the run's risk as the current snapshot (Parquet sorted
    by city, plus one JSON document per city). Returns (version, snapshot).

    The run's responses are parsed once and reused for rejects and risk via
    a checkpoint in the session's checkpoint directory, which also cuts the
    lineage before the writes. Re-running a run yields the same snapshot.

    ``origins`` names requests (seq) and the catalog lines they were made for
    (file_name, line_no): only these count then, and each city keeps its line.
    """
    if run is None:
        run = latest_run_id(spark, base)
    src = forecast_responses(spark, base).where(F.col("run_id") == F.lit(run).cast("int"))
    cur, traced = R.current_described(src, VALIDATION), []
    if origins is not None:
        cur, traced = cur.join(origins, "seq"), ORIGIN.names
    cur = checkpoint(cur)
    rejects = R.rejected_responses(cur).withColumn("run_id", F.lit(run).cast("int"))
    rejects.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/run_id={run}")
    won = K.latest_by(R.valid_records(cur), ["city"], "seq", [*R.METRIC_COLUMNS, *traced])
    risk = won.select("city", *risk_flags(STANDARD), *traced)
    store = SnapshotStore(spark, store_root, StructType(RISK.fields + [ORIGIN[c] for c in traced]))
    version = store.write(risk, label=f"run {run}")
    return version, store.read(version)


def weather_risk_run_stored(spark: SparkSession, base: str) -> DataFrame:
    """The daily job end to end for the latest run; returns the stored snapshot."""
    root = fresh_dir(spark, "weather-risk")
    _, snap = run_daily_job(spark, base, f"{root}/store", f"{root}/rejects")
    return snap


def _stored_latest(spark: SparkSession, base: str) -> SnapshotStore:
    store = SnapshotStore(spark, fresh_dir(spark, "risk-store"))
    store.write(weather_risk_for_run(spark, base, latest_run_id(spark, base)))
    return store


def risk_store_write(spark: SparkSession, base: str) -> DataFrame:
    """Store the latest run's risk as the current snapshot and read it back."""
    return _stored_latest(spark, base).read()


def risk_lookup_all(spark: SparkSession, base: str) -> DataFrame:
    """Every city of the current stored snapshot."""
    return _stored_latest(spark, base).read()


def risk_lookup_city(spark: SparkSession, base: str, name: str = DEFAULT_LOOKUP_CITY) -> DataFrame:
    """The stored row of one city, by exact name (zero or one row)."""
    return _stored_latest(spark, base).lookup(name)


def risk_jsonl_export(spark: SparkSession, base: str) -> DataFrame:
    """The current risk exported as JSON Lines and read back as lines."""
    risk = weather_risk_for_run(spark, base, latest_run_id(spark, base))
    return export_jsonl(risk, fresh_dir(spark, "risk-jsonl"))


def publish_snapshot(spark: SparkSession, base: str, client_factory: Callable[[], KeyValueClient]) -> int:
    """Store the latest run's snapshot and publish its city documents to a
    key-value store; returns their number."""
    store = _stored_latest(spark, base)
    version = store.current_version()
    return publish_documents(D.risk_to_json(store.read(version)), version, client_factory)


def current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return weather_risk_for_run(spark, base, latest_run_id(spark, base))


def risk_lookup_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded lookup answered against the current risk snapshot."""
    return L.answer_lookups(city_lookups(spark, base), current_snapshot(spark, base))


def lookup_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each question that names no known city, the city most likely meant."""
    valid = R.valid_records(R.current_described(forecast_responses(spark, base), ["reason", "city"]))
    known = checkpoint(valid.select("city").distinct())
    asked = city_lookups(spark, base).where("city is not null").groupBy("city").agg(F.count("*").alias("lookups"))
    return suggested(asked.join(known, "city", "left_anti").withColumnRenamed("city", "asked"), known)


def risk_lookup_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each lookup answered with the snapshot current when it was asked."""
    from wxrisk.plans.history import risk_backfill_history

    responses = forecast_responses(spark, base)
    published = responses.groupBy("run_id").agg(F.max("landed_at").alias("published_at"))
    return L.answer_lookups_asof(city_lookups(spark, base), risk_backfill_history(spark, base), published)


RISK_LOOKUP_BATCH_SQL = CLASSIFIED_RESPONSES_SQL + "," + LATEST_RUN_RISK_SQL + """
SELECT l.lookup_id, l.city, s.city IS NOT NULL AS found, s.min_temp, s.max_temp, s.radiations, s.wind_kmh
FROM city_lookups l LEFT JOIN latest_run_risk s ON l.city = s.city"""

RISK_LOOKUP_CITY_SQL = CLASSIFIED_RESPONSES_SQL + "," + LATEST_RUN_RISK_SQL + """
SELECT * FROM latest_run_risk WHERE city = 'Port Ellery'"""
