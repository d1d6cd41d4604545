import datetime
import math
import os
import tempfile

import pytest

from tests import brute
from wxrisk.plans import forecast, history, profiles, runs
from wxrisk.schemas import FORECAST_RESPONSES
from wxrisk.sources.tables import forecast_responses, risk_profiles


@pytest.fixture(scope="module")
def classified(spark, small):
    rows = [r.asDict() for r in forecast_responses(spark, small).collect()]
    cur = brute.current_rows(rows)
    return {seq: (r, *brute.classify(r["status"], r["body"])) for seq, r in cur.items()}


def test_merge_equals_last_per_city_and_resumes(spark, small):
    root = tempfile.mkdtemp(prefix="merge-test-")
    merged = runs.merge_city_metrics(spark, small, root)
    last = {r["city"]: r for r in forecast.last_per_city(spark, small).collect()}
    got = {r["city"]: r for r in merged.collect()}
    assert set(got) == set(last)
    run_of = {r["seq"]: r["run_id"] for r in forecast_responses(spark, small).select("seq", "run_id").collect()}
    for city, r in last.items():
        assert got[city]["seq"] == r["seq"]
        assert got[city]["run_id"] == run_of[r["seq"]]
    again = runs.merge_city_metrics(spark, small, root)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_backfill_is_resumable_and_equals_history(spark, small):
    root = tempfile.mkdtemp(prefix="backfill-test-")
    first = runs.backfill_snapshots(spark, small, root)
    want = sorted(history.risk_backfill_history(spark, small).collect())
    assert sorted(first.collect()) == want
    again = runs.backfill_snapshots(spark, small, root)
    assert sorted(again.collect()) == want


def test_redone_run_without_valid_records_loses_its_snapshot(spark):
    """Made-up responses of three runs, of which the second is landed anew as failures."""
    body = '{"localita":{"localita":"X","previsione_giorno":[{"tempo_medio":{"t_min":1,"t_max":9,"raffica":1,"descrizione_uv":{"en":"low"}}}]}}'
    base, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="backfill-test-")
    time = datetime.datetime(2026, 10, 1)

    def land(rows, day):
        moment = time + datetime.timedelta(days=day)
        landed = spark.createDataFrame([(seq, run, "1", status, text, 1, moment, moment) for seq, run, status, text in rows], FORECAST_RESPONSES)
        landed.write.mode("append").parquet(f"{base}/forecast_responses.parquet")

    land([(1, 1, 200, body), (2, 2, 200, body), (3, 3, 500, "")], 0)
    assert sorted(r["run_id"] for r in runs.backfill_snapshots(spark, base, root).collect()) == [1, 2]
    land([(2, 2, 200, "broken"), (4, 4, 200, body)], 1)
    assert sorted(r["run_id"] for r in runs.backfill_snapshots(spark, base, root).collect()) == [1, 2, 4]
    assert sorted(r["run_id"] for r in runs.backfill_snapshots(spark, base, root, [2, 9]).collect()) == [1, 4]
    assert len(os.listdir(f"{root}/snapshots")) == 3
    runs.backfill_snapshots(spark, base, root)  # every run is done, those without a valid record too
    assert len(os.listdir(f"{root}/snapshots")) == 3


def test_default_profile_reproduces_risk_table(spark, small):
    custom = profiles.risk_table_custom(spark, small)
    ids = {r["profile_id"]: r for r in risk_profiles(spark, small).collect()}
    default = [pid for pid, r in ids.items() if r["frost_max"] == 0.0 and r["heat_min"] == 35.0
               and r["wind_min"] == 100.0 and list(r["uv_labels"] or []) == ["high", "very high"]]
    assert default
    got = sorted(tuple(r)[1:] for r in custom.where(f"profile_id = {default[0]}").collect())
    assert got == sorted(tuple(r) for r in forecast.risk_table(spark, small).collect())
    counts = {r["profile_id"]: r for r in profiles.profile_flag_counts(spark, small).collect()}
    for pid, p in ids.items():
        assert (counts[pid]["frost"] is None) == (p["frost_max"] is None)
        assert (counts[pid]["uv"] is None) == (p["uv_labels"] is None)
        if p["uv_labels"] == []:
            assert counts[pid]["uv"] == 0


def test_approx_distinct_within_five_percent(spark, small):
    exact = {}
    for r in history.risk_backfill_history(spark, small).collect():
        exact[r["run_id"]] = exact.get(r["run_id"], 0) + 1
    got = {r["run_id"]: r["cities_approx"] for r in profiles.approx_distinct_cities_per_run(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _exact_quantile(values, p):
    n = len(values)
    p = min(max(p, 1 / n), 1.0)
    return sorted(values)[math.ceil(p * n) - 1]


def test_gust_quantiles_within_rank_bounds(spark, small, classified):
    per_run = {}
    for row, reason, rec in classified.values():
        if reason is None and not math.isnan(rec["wind_kmh"]):
            per_run.setdefault(row["run_id"], []).append(rec["wind_kmh"])
    got = {r["run_id"]: r for r in profiles.approx_gust_quantiles(spark, small).collect()}
    assert set(got) == set(per_run)
    for run, vals in per_run.items():
        assert got[run]["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = _exact_quantile(vals, q - 0.01), _exact_quantile(vals, q + 0.01)
            assert lo <= got[run][col] <= hi


def test_frequent_ids(spark, small):
    rows = forecast_responses(spark, small).collect()
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    got = {r["id"]: r["share_approx"] for r in profiles.approx_frequent_ids(spark, small).collect()}
    for i, c in counts.items():
        if c / n >= 0.01:
            assert abs(got[i] - c / n) <= 0.001
    assert all(counts[i] / n >= 0.009 for i in got)
    assert got
