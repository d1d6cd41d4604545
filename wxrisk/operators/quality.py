"""Data-quality reports over landed responses and valid records.

All of these are aggregations with map-side partial aggregation; the hot
location id and the hot city are combined inside each task before any
shuffle, and distinct counts are planned as two-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.flags import UV_RISK_LABELS

LATE_AFTER_MICROS = 6 * 3600 * 1_000_000


def delay_micros(landed: str = "landed_at", fetched: str = "fetched_at"):
    return F.unix_micros(F.col(landed)) - F.unix_micros(F.col(fetched))


def is_late():
    """Landed more than six hours after it was fetched."""
    return delay_micros() > F.lit(LATE_AFTER_MICROS)


def rejects_by_reason(rejects_with_run: DataFrame) -> DataFrame:
    """Rejected requests per (run_id, reason)."""
    return rejects_with_run.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def run_quality_summary(raw: DataFrame, current: DataFrame) -> DataFrame:
    """One quality line per run.

    ``raw`` is every landed row (copies included); ``current`` is the
    current row per seq with ``reason`` and ``city``.
    """
    volumes = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("requests"),
        F.sum(is_late().cast("long")).alias("late"),
    )
    valid = F.col("reason").isNull()
    outcomes = current.groupBy("run_id").agg(
        F.sum(valid.cast("long")).alias("valid"),
        F.count_distinct(F.when(valid, F.col("city"))).alias("cities"),
    )
    return volumes.join(outcomes, "run_id", "left").select(
        "run_id",
        "rows",
        "requests",
        (F.col("rows") - F.col("requests")).alias("repeated"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"),
        (F.col("requests") - F.coalesce(F.col("valid"), F.lit(0))).cast("long").alias("rejected"),
        F.coalesce(F.col("cities"), F.lit(0)).cast("long").alias("cities"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
    )


def location_fetch_health(current: DataFrame) -> DataFrame:
    """Per requested id: requests, status-200 answers, valid records, share and last valid run."""
    valid = F.col("reason").isNull()
    return current.groupBy("id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("status") == 200).cast("long")).alias("ok"),
        F.sum(valid.cast("long")).alias("valid"),
        F.max(F.when(valid, F.col("run_id"))).alias("last_valid_run"),
    ).select(
        "id", "requests",
        F.coalesce(F.col("ok"), F.lit(0)).cast("long").alias("ok"),
        F.col("valid").cast("long").alias("valid"),
        (F.col("valid") / F.col("requests")).cast("double").alias("valid_share"),
        "last_valid_run",
    )


def late_response_audit(raw: DataFrame) -> DataFrame:
    """Fetches that landed more than six hours after they were received,
    once per (seq, fetched_at)."""
    late = raw.where(is_late())
    return (
        late.groupBy("seq", "fetched_at")
        .agg(F.min("run_id").alias("run_id"), F.min("id").alias("id"), F.min("landed_at").alias("landed_at"))
        .select(
            "seq", "fetched_at", "run_id", "id", "landed_at",
            F.floor(delay_micros() / F.lit(1_000_000)).cast("long").alias("delay_s"),
        )
    )


def uv_label_inventory(valid: DataFrame) -> DataFrame:
    """Distinct first-day UV labels as sent, with counts and whether they flag."""
    return valid.groupBy(F.col("radiations").alias("label")).agg(F.count(F.lit(1)).alias("records")).select(
        "label", "records", F.coalesce(F.col("label").isin(*UV_RISK_LABELS), F.lit(False)).alias("flagged")
    )


def city_name_collisions(valid: DataFrame) -> DataFrame:
    """City names returned for more than one requested id."""
    return (
        valid.groupBy("city")
        .agg(
            F.count_distinct("requested_id").alias("ids"),
            F.sort_array(F.collect_set("requested_id")).alias("id_list"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("ids") >= 2)
    )
