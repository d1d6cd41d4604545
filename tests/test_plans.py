"""Physical plans: filters reach the scan, the body is parsed once and
never shuffled, and no Python runs in the scoring path."""

import re

import pytest

from wxrisk.plans import forecast, geo, history, quality, store
from wxrisk.sources.tables import forecast_responses
from wxrisk.streaming import alerts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    forecast.risk_table, forecast.weather_metrics, forecast.rejected_responses, history.risk_backfill_history,
    quality.run_quality_summary, geo.geo_nearest_join, store.risk_lookup_batch,
])
def test_scoring_plans_parse_once_without_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert plan.count("from_json") <= 1
    assert not any(node in plan for node in PYTHON_NODES)


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", [forecast.risk_table, history.risk_backfill_history, quality.location_fetch_health])
def test_key_shuffles_carry_no_body(spark, small, job):
    blocks = _formatted(job(spark, small)).split("\n\n")
    hashed = [b for b in blocks if re.match(r"\(\d+\) Exchange", b.strip()) and "hashpartitioning" in b]
    assert hashed
    for block in hashed:
        inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block).group(1)
        assert not re.search(r"\bbody#", inputs)


def test_run_filter_reaches_the_scan(spark, small):
    plan = _plan(forecast.weather_risk_for_run(spark, small, 3))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_id,3\)", plan)


def test_narrow_queries_do_not_read_the_body(spark, small):
    for df in (quality.late_response_audit(spark, small), forecast.landed_dedup(spark, small).select("seq")):
        scans = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(df))
        assert scans and all("body" not in s for s in scans)


def test_signals_of_alerts_parse_each_body_once(spark, small):
    assert _plan(alerts.signals(forecast_responses(spark, small))).count("from_json") == 1


def test_checking_a_body_does_not_copy_its_list_of_days(spark, small):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        assert "ArrayType(VariantType" not in _plan(forecast.risk_table(spark, small))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_responses_are_parsed_in_compiled_code(spark, small):
    """The JVM compiles no method of over 8000 bytes; it would interpret it for every row."""
    needed = ["reason", "city", "min_temp", "max_temp", "radiations", "wind_kmh", *geo.POSITIONS]
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = forecast.current(spark, small, needed).select("seq", "run_id", "status", *needed)
        code = df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
