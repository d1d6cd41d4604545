"""Readers of the landed Parquet tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Reads declare
their schema, and Catalyst pushes column selection and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxrisk.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def forecast_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecast_responses")


def catalog_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_lines")


def metric_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_docs")


def city_lookups(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_lookups")


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def altitude_bands(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "altitude_bands")


def risk_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "risk_profiles")


def request_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_log")
