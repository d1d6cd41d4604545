"""Hazards forecast for the coming days, and how such forecasts turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.flags import STANDARD, risk_flags
from wxrisk.operators.risk import latest_by
from wxrisk.schemas import FLAG_COLUMNS, HAZARD_NAMES
from wxrisk.session import checkpoint


def hazard_outlook(valid: DataFrame) -> DataFrame:
    """run_id, city, day_no, forecast_date, issued (the first day's date) and the four flags,
    for every day in the record with the greatest seq of each run and city.

    ``valid`` has run_id, seq, city and days. A metric that a later day lacks
    gives a null flag.
    """
    won = latest_by(valid, ["run_id", "city"], "seq", ["days"])
    days = won.select("run_id", "city", F.col("days")[0]["forecast_date"].alias("issued"), F.posexplode("days").alias("place", "day"))
    rows = days.select("run_id", "city", "issued", (F.col("place") + 1).alias("day_no"), "day.*")
    flags = [F.when(F.col("uv_given"), flag).alias(c) if c == "radiations" else flag for c, flag in zip(FLAG_COLUMNS, risk_flags(STANDARD))]
    return rows.select("run_id", "city", "day_no", "forecast_date", "issued", *flags)


def warning_reliability(outlook: DataFrame) -> DataFrame:
    """Per hazard and days ahead: forecasts that came true, false alarms, misses
    and quiet days, judged by the first day of the latest run for that date."""
    outlook = checkpoint(outlook)
    came = outlook.where("day_no = 1 and forecast_date is not null").groupBy("city", "forecast_date").agg(F.max_by(F.struct(*FLAG_COLUMNS), "run_id").alias("came"))
    ahead = outlook.where("day_no > 1").withColumn("lead_days", F.date_diff("forecast_date", "issued")).where("lead_days >= 1")
    each = F.explode(F.array(*[
        F.struct(F.lit(HAZARD_NAMES[c]).alias("hazard"), F.col(c).alias("said"), F.col(f"came.{c}").alias("was")) for c in FLAG_COLUMNS]))
    judged = ahead.join(came, ["city", "forecast_date"]).select("lead_days", each.alias("h")).select("lead_days", "h.*").where("said is not null and was is not null")
    cases = {"hits": (1, 1), "false_alarms": (1, 0), "misses": (0, 1), "quiet": (0, 0)}
    return judged.groupBy("hazard", "lead_days").agg(*[
        F.count_if((F.col("said") == said) & (F.col("was") == was)).alias(name) for name, (said, was) in cases.items()])
