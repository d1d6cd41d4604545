import math

import pytest

from tests import brute
from wxrisk.plans import forecast as P
from wxrisk.sources.tables import forecast_responses


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(spark, base):
    rows = [r.asDict() for r in forecast_responses(spark, base).collect()]
    cur = brute.current_rows(rows)
    out = {}
    for seq, r in cur.items():
        out[seq] = (r, *brute.classify(r["status"], r["body"]))
    return out


def test_landed_dedup_one_row_per_seq(spark, base, expected):
    got = {r["seq"]: r.asDict() for r in P.landed_dedup(spark, base).collect()}
    assert set(got) == set(expected)
    for seq, (row, _, _) in expected.items():
        assert got[seq]["fetched_at"] == row["fetched_at"]
        assert got[seq]["body"] == row["body"]


def test_rejects_match_rules(spark, base, expected):
    got = {r["seq"]: (r["id"], r["reason"]) for r in P.rejected_responses(spark, base).collect()}
    want = {seq: (row["id"], reason) for seq, (row, reason, _) in expected.items() if reason}
    assert got == want


def test_weather_metrics_match_rules(spark, base, expected):
    got = {r["seq"]: r.asDict() for r in P.weather_metrics(spark, base).collect()}
    want = {seq: rec for seq, (_, reason, rec) in expected.items() if reason is None}
    assert set(got) == set(want)
    for seq, rec in want.items():
        g = got[seq]
        for k, v in rec.items():
            assert _same(g[k], v), (seq, k, g[k], v)


def test_valid_and_rejects_partition_requests(spark, base, expected):
    valid = P.weather_metrics(spark, base).select("seq")
    rej = P.rejected_responses(spark, base).select("seq")
    assert valid.count() + rej.count() == len(expected)
    assert valid.union(rej).distinct().count() == len(expected)


def test_risk_table_is_last_valid_record_per_city(spark, base, expected):
    last = {}
    for seq, (_, reason, rec) in expected.items():
        if reason is None and (rec["city"] not in last or seq > last[rec["city"]][0]):
            last[rec["city"]] = (seq, rec)
    want = {city: brute.flags(rec) for city, (_, rec) in last.items()}
    got = {r["city"]: (r["min_temp"], r["max_temp"], r["radiations"], r["wind_kmh"])
           for r in P.risk_table(spark, base).collect()}
    assert got == want


def test_weather_risk_run_uses_only_that_run(spark, base, expected):
    run = max(row["run_id"] for row, _, _ in expected.values())
    last = {}
    for seq, (row, reason, rec) in expected.items():
        if row["run_id"] == run and reason is None:
            if rec["city"] not in last or seq > last[rec["city"]][0]:
                last[rec["city"]] = (seq, rec)
    want = {city: brute.flags(rec) for city, (_, rec) in last.items()}
    got = {r["city"]: tuple(r[1:]) for r in P.weather_risk_run(spark, base).collect()}
    assert got == want
