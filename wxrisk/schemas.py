"""Declared schemas of the landed tables and of the results.

Every read declares its schema, so a file with drifting types fails loudly
instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATALOG_LINES = _struct(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

FORECAST_RESPONSES = _struct(
    ("seq", LongType()),
    ("run_id", IntegerType()),
    ("id", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("attempt", IntegerType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
)

METRIC_DOCS = _struct(
    ("doc_id", LongType()),
    ("source", StringType()),
    ("received_at", TimestampType()),
    ("doc", StringType()),
)

CITY_LOOKUPS = _struct(
    ("lookup_id", LongType()),
    ("asked_at", TimestampType()),
    ("city", StringType()),
)

SITES = _struct(
    ("site_id", LongType()),
    ("site_name", StringType()),
    ("kind", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

ALTITUDE_BANDS = _struct(
    ("band_id", LongType()),
    ("label", StringType()),
    ("lo", DoubleType()),
    ("hi", DoubleType()),
)

RISK_PROFILES = _struct(
    ("profile_id", LongType()),
    ("profile", StringType()),
    ("frost_max", DoubleType()),
    ("heat_min", DoubleType()),
    ("wind_min", DoubleType()),
    ("uv_labels", ArrayType(StringType())),
    ("updated_at", TimestampType()),
)

REQUEST_LOG = _struct(
    ("seq", LongType()),
    ("run_id", IntegerType()),
    ("line_id", LongType()),
    ("id", StringType()),
    ("requested_at", TimestampType()),
)

TABLES = {
    "request_log": REQUEST_LOG,
    "catalog_lines": CATALOG_LINES,
    "forecast_responses": FORECAST_RESPONSES,
    "metric_docs": METRIC_DOCS,
    "city_lookups": CITY_LOOKUPS,
    "sites": SITES,
    "altitude_bands": ALTITUDE_BANDS,
    "risk_profiles": RISK_PROFILES,
}

# One metric record per city, as extracted from a valid forecast.
CITY_METRICS = _struct(
    ("city", StringType()),
    ("seq", LongType()),
    ("id", StringType()),
    ("min_temp", DoubleType()),
    ("max_temp", DoubleType()),
    ("radiations", StringType()),
    ("wind_kmh", DoubleType()),
)

# The risk table: city and four 0/1 flags under the metric names.
RISK = _struct(
    ("city", StringType()),
    ("min_temp", LongType()),
    ("max_temp", LongType()),
    ("radiations", LongType()),
    ("wind_kmh", LongType()),
)

# The catalog line that a record was requested for.
ORIGIN = _struct(("file_name", StringType()), ("line_no", IntegerType()))

RISK_COLUMNS = ["city", "min_temp", "max_temp", "radiations", "wind_kmh"]
FLAG_COLUMNS = ["min_temp", "max_temp", "radiations", "wind_kmh"]
HAZARD_NAMES = {"min_temp": "frost", "max_temp": "heat", "radiations": "uv", "wind_kmh": "wind"}

LOOKUP_ANSWER = _struct(
    ("lookup_id", LongType()),
    ("city", StringType()),
    ("found", BooleanType()),
    ("min_temp", LongType()),
    ("max_temp", LongType()),
    ("radiations", LongType()),
    ("wind_kmh", LongType()),
)
