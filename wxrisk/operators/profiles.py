"""Risk under alternative threshold profiles.

Every city is assessed under every profile, so the result has their product by
definition. The tables are joined as they are; Spark sends the smaller one to
the tasks of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.operators.risk import flag_counts


def risk_table_custom(city_metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per (profile_id, city) with that profile's four flags; null where
    the profile does not assess the hazard. ``NaN`` metrics carry no risk."""
    below = lambda metric, most: (~F.isnan(metric) & (F.col(metric) <= F.col(most))).cast("long")
    above = lambda metric, least: (~F.isnan(metric) & (F.col(metric) >= F.col(least))).cast("long")
    uv = F.coalesce(F.array_contains("uv_labels", F.col("radiations")), F.lit(False)).cast("long")
    thresholds = profiles.select("profile_id", "frost_max", "heat_min", "wind_min", "uv_labels")
    return city_metrics.crossJoin(thresholds).select(
        "profile_id", "city",
        F.when(F.col("frost_max").isNotNull(), below("min_temp", "frost_max")).alias("min_temp"),
        F.when(F.col("heat_min").isNotNull(), above("max_temp", "heat_min")).alias("max_temp"),
        F.when(F.col("uv_labels").isNotNull(), uv).alias("radiations"),
        F.when(F.col("wind_min").isNotNull(), above("wind_kmh", "wind_min")).alias("wind_kmh"),
    )


def profile_flag_counts(custom: DataFrame) -> DataFrame:
    """Cities assessed and flagged per profile; null where a hazard is not assessed."""
    return flag_counts(custom, ["profile_id"])
