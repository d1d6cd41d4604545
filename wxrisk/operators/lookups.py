"""Answering city lookups against risk snapshots.

The match is exact text equality: case, padding, Unicode form and any
path-like prefix matter; a null question finds nothing. The snapshot has
one row per city (per run), so a frequently asked city is a hot key on the
lookup side only: a plain left join, which adaptive execution turns into a
broadcast where the snapshot is small in bytes and whose hot partitions it
splits otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.schemas import FLAG_COLUMNS


def answer_lookups(lookups: DataFrame, snapshot: DataFrame) -> DataFrame:
    """lookup_id, city as asked, found, the four flags and any further columns
    of the snapshot (null if not found)."""
    told = [c for c in snapshot.columns if c != "city"]
    snap = snapshot.select(F.col("city").alias("_city"), F.lit(True).alias("_hit"), *told)
    lookups = lookups.select("lookup_id", "city")
    return lookups.join(snap, F.col("city") == F.col("_city"), "left").select(
        "lookup_id", "city", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), *told
    )


def _day(ts):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")


def run_asof(lookups: DataFrame, published: DataFrame) -> DataFrame:
    """``lookups`` with run_id: the greatest run published at or before asked_at.

    An as-of join without pairing every lookup with every run: runs are
    reduced to a step function "best run published so far" (running max of
    run_id in publication order, one row per run), then gathered by UTC day.
    A lookup meets one row, that of its day, with the day's publications and
    the state carried in from earlier days.
    """
    so_far = Window.orderBy("published_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = published.where("published_at is not null").select("published_at", F.max("run_id").over(so_far).alias("best"))
    by_day = steps.groupBy(_day(F.col("published_at")).alias("day")).agg(
        F.max("best").alias("day_best"), F.collect_list(F.struct("published_at", "best")).alias("steps"))
    asks = lookups.withColumn("day", _day(F.col("asked_at")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = asks.select("day").distinct().join(by_day, "day", "full_outer").select(
        "day", "steps", F.max("day_best").over(earlier).alias("carried"))
    today = F.array_max(F.transform(
        F.filter("steps", lambda s: s["published_at"] <= F.col("asked_at")), lambda s: s["best"]))
    return asks.join(days, "day", "left").select(*lookups.columns, F.greatest(today, "carried").alias("run_id"))


def answer_lookups_asof(lookups: DataFrame, history: DataFrame, published: DataFrame) -> DataFrame:
    """Each lookup answered with the run snapshot current when it was asked.

    ``history`` is (run_id, city, flags); ``published`` is (run_id, published_at).
    """
    asks = run_asof(lookups.select("lookup_id", "city", "asked_at"), published)
    snap = history.select(F.col("run_id").alias("_run"), F.col("city").alias("_city"),
                          F.lit(True).alias("_hit"), *FLAG_COLUMNS)
    return asks.join(snap, (F.col("run_id") == F.col("_run")) & (F.col("city") == F.col("_city")), "left").select(
        "lookup_id", F.col("run_id").cast("int").alias("run_id"), "city",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), *FLAG_COLUMNS,
    )
