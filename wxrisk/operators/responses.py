"""Landed forecast responses: de-duplication, parsing, validation, extraction.

Scale note: the body is by far the widest column. Parsing is a narrow,
per-row step, so it runs *before* the de-duplicating shuffle and only the
few extracted columns cross the network; the body itself never shuffles.
Copies and superseded fetches are parsed too, which costs a little CPU and
saves the dominant shuffle volume.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.functions.payload import describe_bodies

LANDED_COLUMNS = ["seq", "run_id", "id", "status", "body", "attempt", "fetched_at", "landed_at"]
META_COLUMNS = ["seq", "run_id", "id", "status", "attempt", "fetched_at", "landed_at"]
METRIC_COLUMNS = ["min_temp", "max_temp", "radiations", "wind_kmh"]
ALL_DERIVED = [
    "parsed", "city", "payload_id", "n_days", "forecast_date", "min_temp", "max_temp",
    "radiations", "wind_kmh", "reason", "altitude", "latitude", "longitude",
]


def latest_per_seq(df: DataFrame) -> DataFrame:
    """Keep the current row of each ``seq``: the one with the latest ``fetched_at``.

    Rows equal in ``seq`` and ``fetched_at`` are exact copies, so the choice
    is unique. Spark plans a partial top-1 before the shuffle
    (``WindowGroupLimit``), so replayed copies are dropped map-side.
    """
    w = Window.partitionBy("seq").orderBy(F.col("fetched_at").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def landed_dedup(responses: DataFrame) -> DataFrame:
    """One row per request (seq): its current landed row, all eight columns."""
    return latest_per_seq(responses.select(*LANDED_COLUMNS))


def ok_responses(responses: DataFrame) -> DataFrame:
    """Rows whose HTTP status is exactly 200; a pure filter, pushed into the scan."""
    return responses.where(F.col("status") == 200).select(*LANDED_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's cores when the scan yields
    fewer splits than cores (e.g. one large row group).

    Parsing dominates the cost, so it must run on every core. A scan of a
    large table already has many splits and is left untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def describe(responses: DataFrame, derived: Iterable[str] = ALL_DERIVED) -> DataFrame:
    """Replace ``body`` by the derived payload columns named in ``derived``."""
    src = spread(responses.select(*META_COLUMNS, "body"))
    keep = [c for c in META_COLUMNS if c != "status"]
    out = describe_bodies(src, keep, list(derived))
    return out.select(*META_COLUMNS, *derived)


def parsed_once(described: DataFrame, derived: Iterable[str]) -> DataFrame:
    """The same rows, with their payload columns safe to filter by right away.

    Spark moves a filter on computed columns down to the scan, where it parses
    the body anew for every mention of a value. It leaves a filter on generated
    columns in place, so the ``derived`` columns come out of ``inline`` here. A
    window or a shuffled aggregation between parse and filter does as well.
    """
    derived = list(derived)
    kept = [c for c in described.columns if c not in derived]
    return described.select(*kept, F.inline(F.array(F.struct(*derived))))


def current_described(responses: DataFrame, derived: Iterable[str] = ALL_DERIVED) -> DataFrame:
    """Current row per seq, described by the payload columns, without the body."""
    return latest_per_seq(describe(responses, derived))


def valid_records(described: DataFrame) -> DataFrame:
    """Rows that are valid forecast records (no reject reason)."""
    return described.where(F.col("status").isNotNull() & F.col("reason").isNull())


def weather_metrics(current: DataFrame) -> DataFrame:
    """City, payload id and the four first-day metrics of every valid record."""
    return valid_records(current).select(
        "seq", "city", F.col("payload_id").alias("id"), *METRIC_COLUMNS
    )


def rejected_responses(current: DataFrame) -> DataFrame:
    """Every current row that is not a valid record, with the first reason."""
    return current.where(F.col("reason").isNotNull()).select("seq", "id", "reason")


def forecast_parse(current: DataFrame) -> DataFrame:
    """Status-200 current rows: whether the body parses, its city and day count."""
    return current.where(F.col("status") == 200).select(
        "seq",
        F.coalesce(F.col("parsed"), F.lit(False)).alias("parsed"),
        F.col("city"),
        F.col("n_days").cast("int").alias("n_days"),
    )


def city_identity(current: DataFrame) -> DataFrame:
    """City name and payload id of every parsed status-200 body with a string city."""
    return current.where(
        (F.col("status") == 200) & F.col("parsed") & F.col("city").isNotNull()
    ).select("seq", F.col("id").alias("requested_id"), "city", "payload_id")


def first_forecast_day(current: DataFrame) -> DataFrame:
    """Date of element 0 of the day list, in array order, and the list length."""
    return current.where(
        (F.col("status") == 200) & F.col("parsed") & (F.col("n_days") > 0)
    ).select("seq", "forecast_date", F.col("n_days").cast("int").alias("n_days"))
