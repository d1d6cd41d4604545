"""Jobs over the location catalog, alone or against the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxrisk.operators import catalog as C
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, run_metrics
from wxrisk.sources.tables import catalog_lines, forecast_responses, request_log


def catalog_scan(spark: SparkSession, base: str) -> DataFrame:
    """Catalog records (line_id, id_localita, localita), first line of each file skipped."""
    return C.catalog_scan(catalog_lines(spark, base))


def location_ids(spark: SparkSession, base: str) -> DataFrame:
    """Location ids in catalog order, duplicates kept."""
    return C.location_ids(catalog_scan(spark, base))


def forecast_requests(spark: SparkSession, base: str, url_base: str = C.DEFAULT_FORECAST_BASE) -> DataFrame:
    """One forecast request URL per catalog record."""
    return C.forecast_requests(catalog_scan(spark, base), url_base)


def catalog_validation(spark: SparkSession, base: str) -> DataFrame:
    """Catalog lines with a problem and the first problem found."""
    return C.catalog_validation(catalog_lines(spark, base))


def catalog_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Ids listed more than once, with their files and names."""
    return C.catalog_duplicates(C.catalog_scan(catalog_lines(spark, base), ["file_name"]))


def catalog_ids_never_valid(spark: SparkSession, base: str) -> DataFrame:
    """Catalog ids that never produced a valid forecast."""
    return C.catalog_ids_never_valid(
        catalog_scan(spark, base), run_metrics(spark, base), forecast_responses(spark, base)
    )


def run_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the catalog listings none of whose requests got a landed response."""
    return C.unanswered_listings(request_log(spark, base), forecast_responses(spark, base))


def catalog_payload_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Catalog entries whose payload names another city or id."""
    valid = run_metrics(spark, base).withColumnRenamed("id", "payload_id")
    return C.catalog_payload_mismatch(catalog_scan(spark, base), valid)


# DuckDB SQL over the same tables stating the same results.

CATALOG_RECORDS_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM catalog_lines
), f AS (
  SELECT line_id, file_name,
    regexp_extract(t, '^("(?:[^"]|"")*"|[^;]*)', 1) AS f1,
    CASE WHEN regexp_matches(t, '^(?:"(?:[^"]|"")*"|[^;]*);')
         THEN regexp_extract(t, '^(?:"(?:[^"]|"")*"|[^;]*);("(?:[^"]|"")*"|[^;]*)', 1) END AS f2
  FROM l WHERE line_no <> 1 AND t <> ''
), records AS (
  SELECT line_id, file_name,
    CASE WHEN regexp_full_match(f1, '"(?:[^"]|"")*"') THEN replace(substr(f1, 2, length(f1) - 2), '""', '"')
         ELSE f1 END AS id_localita,
    CASE WHEN regexp_full_match(f2, '"(?:[^"]|"")*"') THEN replace(substr(f2, 2, length(f2) - 2), '""', '"')
         ELSE f2 END AS localita
  FROM f
)"""

CATALOG_SCAN_SQL = CATALOG_RECORDS_SQL + """
SELECT line_id, id_localita, localita FROM records"""

LOCATION_IDS_SQL = CATALOG_RECORDS_SQL + """
SELECT line_id AS seq, id_localita AS id FROM records"""

CATALOG_DUPLICATES_SQL = CATALOG_RECORDS_SQL + """
SELECT id_localita AS id, count(*) AS records, count(DISTINCT file_name) AS files,
       coalesce(list_sort(list(DISTINCT localita) FILTER (WHERE localita IS NOT NULL)), []::VARCHAR[]) AS names
FROM records GROUP BY id_localita HAVING count(*) >= 2"""

_RECORDS_AND_RESPONSES_SQL = CATALOG_RECORDS_SQL + ",\n" + CLASSIFIED_RESPONSES_SQL.replace("WITH ", "", 1)

CATALOG_IDS_NEVER_VALID_SQL = _RECORDS_AND_RESPONSES_SQL + """
SELECT r.id_localita AS id, count(*) AS listings, coalesce(any_value(q.requests), 0) AS requests
FROM records r
LEFT JOIN (SELECT id, count(DISTINCT seq) AS requests FROM forecast_responses GROUP BY id) q
  ON r.id_localita = q.id
WHERE r.id_localita NOT IN (SELECT id FROM classified WHERE reason IS NULL)
GROUP BY r.id_localita"""

CATALOG_PAYLOAD_MISMATCH_SQL = _RECORDS_AND_RESPONSES_SQL + r"""
SELECT n.id, n.catalog_name, c.city, c.payload_id, count(DISTINCT c.seq) AS records
FROM (SELECT DISTINCT id_localita AS id, localita AS catalog_name FROM records) n
JOIN classified c ON c.id = n.id AND c.reason IS NULL
WHERE n.catalog_name IS DISTINCT FROM c.city OR c.payload_id IS NULL
   OR regexp_replace(c.payload_id, '^0+(.)', '\1') <> regexp_replace(n.id, '^0+(.)', '\1')
GROUP BY n.id, n.catalog_name, c.city, c.payload_id"""
