"""The location catalog: ';'-separated text files of ``id_localita;localita``.

The catalog arrives as lines (``catalog_lines``: file, line number, text).
Every step is a per-line expression or an aggregation; nothing depends on
the order in which Spark reads the lines, because ``line_id`` carries the
catalog order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.text import (
    BYTE_ORDER_MARK,
    CATALOG_HEADER,
    csv_field,
    has_exactly_two_fields,
    percent_encode,
    strip_cr,
)

DEFAULT_FORECAST_BASE = "https://forecast.invalid/previsioni_localita"
# Daily English forecast, one day, in the provider's json2 format.
FORECAST_PATH_SUFFIX = "/1/en/daily/1?format=json2"


def catalog_scan(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Catalog records: the first line of every file is skipped whatever it
    holds, empty lines are skipped, and each other line gives its first two
    fields exactly as written (quotes removed). Columns of ``lines`` named in
    ``carried`` are kept."""
    text = strip_cr(F.col("line"))
    return (
        lines.where((F.col("line_no") != 1))
        .select("line_id", *carried, text.alias("_text"))
        .where(F.col("_text") != "")
        .select(
            "line_id", *carried,
            csv_field(F.col("_text"), 0).alias("id_localita"),
            csv_field(F.col("_text"), 1).alias("localita"),
        )
    )


def location_ids(records: DataFrame) -> DataFrame:
    """The id column in catalog order (seq = line_id), duplicates kept."""
    return records.select(F.col("line_id").alias("seq"), F.col("id_localita").alias("id"))


def forecast_requests(records: DataFrame, base: str = DEFAULT_FORECAST_BASE, carried: Sequence[str] = ()) -> DataFrame:
    """One request URL per catalog record. Credentials are added by the
    transport at call time and never appear in columns or plans. Columns of
    ``records`` named in ``carried`` are kept."""
    url = F.concat(F.lit(base.rstrip("/") + "/"), percent_encode(F.col("id_localita")), F.lit(FORECAST_PATH_SUFFIX))
    return records.select(F.col("line_id").alias("seq"), F.col("id_localita").alias("id"), url.alias("url"), *carried)


def catalog_validation(lines: DataFrame) -> DataFrame:
    """Lines with a problem, with the first problem that applies."""
    text = strip_cr(F.col("line"))
    first = csv_field(F.col("_text"), 0)
    second = csv_field(F.col("_text"), 1)
    is_header = F.col("_text") == CATALOG_HEADER
    is_bom_header = F.col("_text") == BYTE_ORDER_MARK + CATALOG_HEADER
    problem = (
        F.when(F.col("line_no") == 1,
               F.when(is_header, F.lit(None)).when(is_bom_header, F.lit("bom_header"))
               .otherwise(F.lit("skipped_record")))
        .when(F.col("_text").rlike(r"^[ \t]*$"), F.lit("blank"))
        .when(is_header | is_bom_header, F.lit("header"))
        .when(~has_exactly_two_fields(F.col("_text")), F.lit("field_count"))
        .when(~first.rlike(r"^[0-9]{7}$"), F.lit("bad_id"))
        .when(second.rlike(r"^ *$"), F.lit("empty_name"))
    )
    return (
        lines.select("line_id", "file_name", "line_no", text.alias("_text"))
        .select("line_id", "file_name", "line_no", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def catalog_duplicates(records: DataFrame) -> DataFrame:
    """Ids listed at least twice: listings, distinct files and distinct names."""
    return (
        records.groupBy(F.col("id_localita").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.sort_array(F.collect_set("localita")).alias("names"),
        )
        .where(F.col("records") >= 2)
    )


def strip_leading_zeros(c):
    return F.regexp_replace(c, r"^0+(?=.)", "")


def catalog_ids_never_valid(records: DataFrame, valid: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalog ids that are the requested id of no valid record.

    ``valid`` holds requested ids of valid records; ``requests`` holds
    (id, seq) of every landed row.
    """
    listings = records.groupBy(F.col("id_localita").alias("id")).agg(F.count(F.lit(1)).alias("listings"))
    ok_ids = valid.select(F.col("requested_id").alias("id")).distinct()
    asked = requests.select("id", "seq").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("requests"))
    return (
        listings.join(ok_ids, "id", "left_anti")
        .join(asked, "id", "left")
        .select("id", "listings", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"))
    )


def unanswered_listings(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Listings (run_id, line_id) of which no request landed, with the id last
    asked for, the number of requests and the time of the last."""
    landed = responses.select("seq").distinct().withColumn("landed", F.lit(True))
    return (
        requests.join(landed, "seq", "left")
        .groupBy("run_id", "line_id")
        .agg(
            F.max_by("id", "seq").alias("id"),
            F.count(F.lit(1)).alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
            F.max("landed").alias("landed"),
        )
        .where("landed IS NULL")
        .drop("landed")
    )


def catalog_payload_mismatch(records: DataFrame, valid: DataFrame) -> DataFrame:
    """Catalog (id, name) pairs whose valid payloads name another city or id.

    Both sides are reduced before the join: catalog names to distinct
    (id, name) and valid records to (requested id, city, payload id) with a
    count of distinct seq, so a hot id never multiplies its listings by its
    responses.
    """
    names = records.select(F.col("id_localita").alias("id"), F.col("localita").alias("catalog_name")).distinct()
    payloads = valid.groupBy(F.col("requested_id").alias("id"), "city", "payload_id").agg(
        F.count_distinct("seq").alias("records")
    )
    same_id = F.coalesce(strip_leading_zeros(F.col("payload_id")) == strip_leading_zeros(F.col("id")), F.lit(False))
    same_city = F.col("catalog_name").eqNullSafe(F.col("city"))
    return (
        names.join(payloads, "id")
        .where(~same_city | ~same_id)
        .select("id", "catalog_name", "city", "payload_id", "records")
    )
