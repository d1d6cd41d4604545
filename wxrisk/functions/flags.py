"""Hazard flags as Column expressions.

The standard thresholds are inclusive: frost when the minimum temperature is
at most 0 degrees C, heat when the maximum is at least 35 degrees C, wind
when the gust is at least 100 km/h, and UV risk when the English UV label is
exactly one of the listed labels. A NaN metric never raises a flag (NaN
compares false), and a null metric gives a null flag rather than a silent 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard thresholds: frost at or below 0 C, heat at or above 35 C,
# wind gusts at or above 100 km/h, and the UV labels that count as risk.
FROST_MAX_C = 0.0
HEAT_MIN_C = 35.0
WIND_MIN_KMH = 100.0
UV_RISK_LABELS = ("high", "very high")


@dataclass(frozen=True)
class Thresholds:
    """One threshold profile; ``None`` means the hazard is not assessed."""

    frost_max: float | None = FROST_MAX_C
    heat_min: float | None = HEAT_MIN_C
    wind_min: float | None = WIND_MIN_KMH
    uv_labels: tuple[str, ...] | None = field(default=UV_RISK_LABELS)


STANDARD = Thresholds()


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def at_most(metric: Column, limit) -> Column:
    """1 when ``metric <= limit``; 0 for NaN; null for a null metric or limit."""
    limit = _as_col(limit).cast("double")
    return F.when(F.isnan(metric), F.lit(0)).otherwise((metric <= limit).cast("long")).cast("long")


def at_least(metric: Column, limit) -> Column:
    """1 when ``metric >= limit``; 0 for NaN; null for a null metric or limit."""
    limit = _as_col(limit).cast("double")
    return F.when(F.isnan(metric), F.lit(0)).otherwise((metric >= limit).cast("long")).cast("long")


def frost_flag(min_temp: Column, frost_max=FROST_MAX_C) -> Column:
    return at_most(min_temp, frost_max)


def heat_flag(max_temp: Column, heat_min=HEAT_MIN_C) -> Column:
    return at_least(max_temp, heat_min)


def wind_flag(wind_kmh: Column, wind_min=WIND_MIN_KMH) -> Column:
    return at_least(wind_kmh, wind_min)


def uv_flag(label: Column, labels=UV_RISK_LABELS) -> Column:
    """1 when the label equals one of ``labels`` exactly (no trimming or case
    folding), else 0; a null label gives 0. ``labels`` may be a Column holding
    an array, in which case a null array gives a null flag."""
    if isinstance(labels, Column):
        hit = F.coalesce(F.array_contains(labels, label), F.lit(False))
        return F.when(labels.isNull(), F.lit(None)).otherwise(hit.cast("long")).cast("long")
    if labels is None:
        return F.lit(None).cast("long")
    if not labels:
        return F.lit(0).cast("long")
    return F.coalesce(label.isin(*labels), F.lit(False)).cast("long")


def risk_flags(thresholds: Thresholds = STANDARD) -> list[Column]:
    """The four flag columns of a metric record, under the metric names."""

    def maybe(limit, build):
        return F.lit(None).cast("long") if limit is None else build(limit)

    return [
        maybe(thresholds.frost_max, lambda x: frost_flag(F.col("min_temp"), x)).alias("min_temp"),
        maybe(thresholds.heat_min, lambda x: heat_flag(F.col("max_temp"), x)).alias("max_temp"),
        uv_flag(F.col("radiations"), thresholds.uv_labels).alias("radiations"),
        maybe(thresholds.wind_min, lambda x: wind_flag(F.col("wind_kmh"), x)).alias("wind_kmh"),
    ]
