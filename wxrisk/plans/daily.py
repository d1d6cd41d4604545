"""The whole job in one run: catalog files to stored risk and answered lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrisk.operators import catalog as C
from wxrisk.operators import lookups as L
from wxrisk.plans.forecast import latest_run_id
from wxrisk.plans.store import run_daily_job
from wxrisk.sources.catalog_files import read_catalog_lines
from wxrisk.sources.fetch import Transport, fetch_forecasts, land_responses
from wxrisk.sources.tables import catalog_lines, city_lookups, request_log, table_path


def catalog_to_risk_store(
    spark: SparkSession,
    catalog_path: str,
    work_dir: str,
    transport_factory: Callable[[], Transport],
    run_id: int,
    lookups: DataFrame,
    url_base: str = C.DEFAULT_FORECAST_BASE,
    prepare_requests: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the catalog files, fetch a forecast for each record on the
    executors, land the responses once under ``work_dir`` (as the
    ``forecast_responses`` table, partitioned by run_id), score the run, store
    its snapshot and answer ``lookups`` (lookup_id, city) from it.

    ``prepare_requests`` may add columns the transport needs (headers,
    recorded answers).
    """
    requests = C.forecast_requests(C.catalog_scan(read_catalog_lines(spark, catalog_path)), url_base)
    if prepare_requests is not None:
        requests = prepare_requests(requests)
    land_responses(fetch_forecasts(requests, transport_factory), run_id, table_path(work_dir, "forecast_responses"))
    _, snapshot = run_daily_job(spark, work_dir, f"{work_dir}/store", f"{work_dir}/rejects", run_id)
    return L.answer_lookups(lookups, snapshot)


def traced_answers(spark: SparkSession, base: str, catalog_path: str, work_dir: str) -> DataFrame:
    """Answer every recorded lookup from the latest run, naming the catalog
    file and line that each answer was requested for.

    One request is built for each record of the files under ``catalog_path`` and
    kept in ``work_dir``. Only responses to those requests count; the request log
    tells which they are.
    """
    run = latest_run_id(spark, base)
    place = ["file_name", "line_no"]
    C.forecast_requests(C.catalog_scan(read_catalog_lines(spark, catalog_path), place), carried=place).write.parquet(f"{work_dir}/requests")
    requests = spark.read.parquet(f"{work_dir}/requests").select(*place)
    listed = catalog_lines(spark, base).select("line_id", *place).join(requests, place)
    sent = request_log(spark, base).where(F.col("run_id") == F.lit(run).cast("int")).select("seq", "line_id")
    origins = sent.join(listed, "line_id").select("seq", *place)
    _, snapshot = run_daily_job(spark, base, f"{work_dir}/store", f"{work_dir}/rejects", run, origins)
    return L.answer_lookups(city_lookups(spark, base), snapshot)
