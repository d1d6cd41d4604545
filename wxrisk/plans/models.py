"""Learning jobs over the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.operators import models as M
from wxrisk.plans.forecast import run_metrics


def next_run_frost_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted frost flag of each city for the run after the latest."""
    return M.next_run_frost(run_metrics(spark, base))


def uv_label_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Filled first-day UV labels for records whose label is missing or unusable."""
    return M.uv_label_imputation(run_metrics(spark, base).withColumn("run_id", F.col("run_id").cast("double")))
