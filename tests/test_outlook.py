"""Later days of the forecasts, against their plain rules."""

import json

from wxrisk.operators import outlook as O
from wxrisk.operators import responses as R

COLUMNS = "seq long, run_id int, id string, status int, body string, attempt int, fetched_at timestamp, landed_at timestamp"


def day(date, low=5, high=20, gust=10, uv="low"):
    return {"data": date, "tempo_medio": {"t_min": low, "t_max": high, "raffica": gust, "descrizione_uv": {"en": uv}}}


def outlook(spark, records):
    """``records``: (run, city, days), in the order of seq."""
    rows = [(n, run, str(n), 200, json.dumps({"localita": {"localita": city, "previsione_giorno": days}}), 1, None, None)
            for n, (run, city, days) in enumerate(records)]
    return O.hazard_outlook(R.valid_records(R.current_described(spark.createDataFrame(rows, COLUMNS), ["reason", "city", "days"])))


def test_odd_later_days(spark):
    days = [
        day("2024-01-01", low=0),
        day("2024-01-02", low=None, high="40", gust=True, uv=7),  # nothing usable but the date
        {"data": "2024-02-30", "tempo_medio": {"descrizione_uv": {"en": None}}},
        None,
        "sunny",
        day("2024-01-02", low=float("nan"), high=35, gust=100.5, uv="very high"),
        {"data": 20240107, "tempo_medio": [1]},
        day("2024-1-8"),
    ]
    got = {r.day_no: (str(r.forecast_date) if r.forecast_date else None, r.min_temp, r.max_temp, r.radiations, r.wind_kmh)
           for r in outlook(spark, [(1, "A", [day("2023-12-31")]), (1, "A", days)]).collect()}
    nothing = (None, None, None, None)
    assert got == {
        1: ("2024-01-01", 1, 0, 0, 0), 2: ("2024-01-02", *nothing), 3: (None, None, None, 0, None), 4: (None, *nothing),
        5: (None, *nothing), 6: ("2024-01-02", 0, 1, 1, 1), 7: (None, *nothing), 8: (None, 0, 0, 0, 0)}


def test_forecasts_meet_the_day_they_speak_of(spark):
    frost = dict(low=-3)
    records = [
        (1, "A", [day("2024-01-01"), day("2024-01-02", **frost), day("2024-01-03", **frost), day("2024-01-09")]),
        (2, "A", [day("2024-01-02", **frost), day("2024-01-03"), day(None), day("2024-01-01")]),
        (3, "A", [day("2024-01-03", **frost)]),
        (4, "A", [day("2024-01-03")]),  # a later run on the same date has the last word
        (4, "a", [day("2024-01-02")]),  # another city
    ]
    got = {(r.hazard, r.lead_days): (r.hits, r.false_alarms, r.misses, r.quiet) for r in O.warning_reliability(outlook(spark, records)).collect()}
    assert got == {
        ("frost", 1): (1, 0, 0, 1), ("frost", 2): (0, 1, 0, 0),
        **{(h, lead): (0, 0, 0, n) for h in ("heat", "uv", "wind") for lead, n in ((1, 2), (2, 1))}}
