"""From valid forecast records to per-city risk.

"Last wins" is an aggregation, not a sort: ``max_by(record, seq)`` per city
combines map-side, so a city holding a large share of all records (one hot
city is expected) is reduced inside each task before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.flags import STANDARD, Thresholds, risk_flags
from wxrisk.schemas import FLAG_COLUMNS, HAZARD_NAMES


def latest_by(df: DataFrame, keys: list[str], order: str, value_cols: list[str]) -> DataFrame:
    """Per ``keys``, the ``value_cols`` of the row with the greatest ``order``.

    ``order`` must be unique within a key (ties would be arbitrary).
    """
    rec = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order)).alias("_r")
    return df.groupBy(*keys).agg(rec).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])


def last_per_city(metrics: DataFrame) -> DataFrame:
    """One metric record per city: the valid record with the greatest seq."""
    out = latest_by(metrics, ["city"], "seq", ["seq", "id", "min_temp", "max_temp", "radiations", "wind_kmh"])
    return out.select("city", "seq", "id", "min_temp", "max_temp", "radiations", "wind_kmh")


def latest_metrics_per_city(metrics: DataFrame) -> DataFrame:
    """Per city, only the four metrics of the valid record with the greatest
    seq: the narrowest input for scoring, so nothing else is shuffled."""
    return latest_by(metrics, ["city"], "seq", ["min_temp", "max_temp", "radiations", "wind_kmh"])


def risk_table(city_metrics: DataFrame, thresholds: Thresholds = STANDARD) -> DataFrame:
    """City and four 0/1 flags; the flag columns keep the metric names."""
    return city_metrics.select("city", *risk_flags(thresholds))


def risk_per_run(run_metrics: DataFrame) -> DataFrame:
    """Per (run_id, city), the flags of the valid record with the greatest seq in that run.

    ``run_metrics`` needs run_id, seq, city and the four metrics.
    """
    last = latest_by(run_metrics, ["run_id", "city"], "seq", ["seq", "min_temp", "max_temp", "radiations", "wind_kmh"])
    return last.select("run_id", "city", *risk_flags(STANDARD))


def flag_counts(risk: DataFrame, keys: list[str], count_name: str = "cities") -> DataFrame:
    """Rows per key and, per hazard, how many carry flag 1 (null if none assessed)."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for col in FLAG_COLUMNS:
        aggs.append(F.sum(F.col(col)).alias(HAZARD_NAMES[col]))
    return risk.groupBy(*keys).agg(*aggs)


def any_flag(prefix: str = "") -> F.Column:
    return F.greatest(*[F.coalesce(F.col(prefix + c), F.lit(0)) for c in FLAG_COLUMNS]) == 1
