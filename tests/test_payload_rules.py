"""Hand-written responses covering each validation rule (all bodies are made up for the test)."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxrisk.functions import flags
from wxrisk.functions.payload import describe_bodies


def body(city='"X"', t_min="10", t_max="20", uv='"low"', gust="15", extra_day=True, uv_key=True, gust_key=True):
    tm = [f'"t_min":{t_min}', f'"t_max":{t_max}']
    if gust_key:
        tm.append(f'"raffica":{gust}')
    if uv_key:
        tm.append(f'"descrizione_uv":{{"en":{uv}}}')
    day0 = '{"data":"2026-10-01","tempo_medio":{' + ",".join(tm) + "}}"
    later = ',{"data":"2026-10-02","tempo_medio":{"t_min":-40,"t_max":50,"raffica":300,"descrizione_uv":{"en":"high"}}}'
    return ('{"localita":{"localita":' + city + ',"id":"0001","altitudine":"12","lat":51.5,"lon":"-0.5",'
            '"previsione_giorno":[' + day0 + (later if extra_day else "") + "]}}")


CASES = [
    # seq, status, body, expected reason, expected flags (frost, heat, uv, wind)
    (1, 200, body('"Calm"'), None, (0, 0, 0, 0)),
    (2, 200, body('"On Edge"', "0", "35", '"high"', "100"), None, (1, 1, 1, 1)),
    (3, 200, body('"Just-Inside"', "0.1", "34.9", '"moderate"', "99.9"), None, (0, 0, 0, 0)),
    (4, 200, body('"Hot"', "22", "41", '"very high"', "10"), None, (0, 1, 1, 0)),
    (5, 200, body('"Caps"', "-3", "4", '"High"', "10"), None, (1, 0, 0, 0)),
    (6, 200, body('"Extreme"', "10", "20", '"extreme"', "120"), None, (0, 0, 0, 1)),
    (7, 200, body('"Null UV"', uv="null"), None, (0, 0, 0, 0)),
    (10, 500, body('"Twin"'), "http_status", None),
    (11, 200, body('"Twin"', t_min="null"), "missing_metric", None),
    (12, 204, "", "http_status", None),
    (13, None, None, "transport_error", None),
    (14, 200, body('"Quoted"', t_min='"12"'), "malformed", None),
    (15, 200, body("null"), "missing_city", None),
    (16, 200, body('"No UV"', uv_key=False), "missing_metric", None),
    (17, 200, body('"No Wind"', gust_key=False), "missing_metric", None),
    (18, 200, body('"Not A Number"', "NaN", "NaN", '"low"', "NaN"), None, (0, 0, 0, 0)),
    (19, 200, body('"Boolean"', t_min="true"), "malformed", None),
    (20, 200, "{bad", "malformed", None),
    (21, 200, "", "malformed", None),
    (22, 200, "{'localita':{}}", "malformed", None),
    (23, 200, "{}", "missing_city", None),
    (24, 200, '{"localita":{"localita":"Empty","id":1,"previsione_giorno":[]}}', "no_forecast_day", None),
    (25, 200, '{"localita":{"localita":"NoDays","id":1}}', "no_forecast_day", None),
    (26, 200, '{"localita":"just text"}', "malformed", None),
    (27, 200, body("42"), "malformed", None),
    (28, 200, body('"UV number"', uv="3"), "malformed", None),
    (29, 200, '[]', "malformed", None),
    (30, 200, None, "malformed", None),
    (31, 200, body('"Quoted null city"', t_min='"NaN"'), "malformed", None),
    (32, 200, body('"Caf\\u00e9"'), None, (0, 0, 0, 0)),
    (33, 200, body('"Trailing"') + " xyz", "malformed", None),
    (34, 200, body('"Two"') + " {}", "malformed", None),
    (35, 200, body('"Closed twice"') + "}", "malformed", None),
    (36, 200, body('"Endless"', t_max="Infinity"), "malformed", None),
    (37, 200, body('"Endless"', t_min="-INF"), "malformed", None),
    (38, 200, body('"To \\"Infinity\\" and INF"'), None, (0, 0, 0, 0)),
    (39, 200, " " + body('"Padded"') + "\n", None, (0, 0, 0, 0)),
    (40, 200, body('"Ended"') + ',"end":1', "malformed", None),
    (41, 200, body('"And more"') + ',"x":{}', "malformed", None),
    (42, 200, body('"Ended"') + ',"end":{}} {', "malformed", None),
    (43, 200, body('"Named","localita":"Named again"'), None, (0, 0, 0, 0)),
    (44, 200, body('"Twice"', t_min='1,"t_min":-1'), None, (1, 0, 0, 0)),
]


@pytest.fixture(scope="module")
def described(spark):
    rows = [(seq, status, b) for seq, status, b, _, _ in CASES]
    df = spark.createDataFrame(rows, "seq long, status int, body string")
    out = describe_bodies(df, ["seq"], ["reason", "city", "min_temp", "max_temp", "radiations", "wind_kmh",
                                        "altitude", "latitude", "longitude", "n_days", "parsed"])
    out = out.select("*", flags.frost_flag(F.col("min_temp")).alias("f"), flags.heat_flag(F.col("max_temp")).alias("h"),
                     flags.uv_flag(F.col("radiations")).alias("u"), flags.wind_flag(F.col("wind_kmh")).alias("w"))
    return {r["seq"]: r for r in out.collect()}


@pytest.mark.parametrize("seq,status,body_text,reason,expected", CASES, ids=[str(c[0]) for c in CASES])
def test_rule(described, seq, status, body_text, reason, expected):
    row = described[seq]
    assert row["reason"] == reason
    if expected is not None:
        assert (row["f"], row["h"], row["u"], row["w"]) == expected


def test_first_day_only_and_positions(described):
    row = described[1]
    assert row["min_temp"] == 10.0 and row["wind_kmh"] == 15.0
    assert (row["altitude"], row["latitude"], row["longitude"]) == (12.0, 51.5, -0.5)
    assert row["n_days"] == 2 and row["parsed"] is True


def test_escaped_city_is_decoded(described):
    assert described[32]["city"] == "Café"


def test_nan_metrics_are_kept(described):
    assert math.isnan(described[18]["min_temp"])


@settings(max_examples=25, deadline=None)
@given(a=st.floats(-60, 60, allow_nan=False), b=st.floats(-60, 60, allow_nan=False))
def test_flags_are_monotone(spark, a, b):
    lo, hi = min(a, b), max(a, b)
    df = spark.createDataFrame([(lo, hi)], "lo double, hi double")
    r = df.select(flags.frost_flag(F.col("lo")).alias("fl"), flags.frost_flag(F.col("hi")).alias("fh"),
                  flags.heat_flag(F.col("lo")).alias("hl"), flags.heat_flag(F.col("hi")).alias("hh")).first()
    assert r["fl"] >= r["fh"]
    assert r["hh"] >= r["hl"]
    assert {r["fl"], r["fh"], r["hl"], r["hh"]} <= {0, 1}


def test_ids_have_plain_digits(spark):
    # Made-up ids in several notations.
    ids = {"1e3": "1000", "12": "12", '"1e3"': "1e3", "1.5": "1.5", "123456789012345678901": "123456789012345678901",
           "1" * 45: "1" * 45, "1.5e-9": "0.0000000015", "-2.5E+20": "-250000000000000000000", "1.25e1": "12.5", "-3e-1": "-0.3"}
    rows = [(i, 200, '{"localita":{"localita":"X","id":' + text + "}}") for i, text in enumerate(ids)]
    df = spark.createDataFrame(rows, "seq long, status int, body string")
    got = {r["seq"]: r["payload_id"] for r in describe_bodies(df, ["seq"], ["payload_id"]).collect()}
    assert [got[i] for i in range(len(ids))] == list(ids.values())


def test_positions_are_numbers_or_quoted_plain_numbers(spark):
    # Made-up altitudes in several notations.
    altitudes = {"12": 12.0, "-1.50": -1.5, '"12"': 12.0, '"+3.5"': 3.5, "1.5e-9": 1.5e-9, "1E3": 1000.0, "0.00000001": 1e-8,
                 '"1e3"': None, '"NaN"': None, '" 12"': None, "true": None, "null": None, "[12]": None, '{"m":12}': None}
    rows = [(i, 200, '{"localita":{"localita":"X","altitudine":' + text + "}}") for i, text in enumerate([*altitudes, "NaN"])]
    df = spark.createDataFrame(rows, "seq long, status int, body string")
    got = {r["seq"]: r["altitude"] for r in describe_bodies(df, ["seq"], ["altitude"]).collect()}
    assert [got[i] for i in range(len(altitudes))] == list(altitudes.values())
    assert math.isnan(got[len(altitudes)])
