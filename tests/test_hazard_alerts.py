import datetime as dt
import os
import random
import tempfile

from tests import brute
from tests.test_payload_rules import body
from wxrisk.schemas import FORECAST_RESPONSES
from wxrisk.sources.tables import forecast_responses
from wxrisk.streaming.alerts import HazardAlerts

CALM = dt.timedelta(hours=60)


def expected(rows):
    """Alerts by going through the landed rows one by one."""
    signals = {}
    for r in rows:
        _, record = brute.classify(r["status"], r["body"])
        if record and r["landed_at"] - r["fetched_at"] <= dt.timedelta(hours=6):
            for hazard, flag in zip(("frost", "heat", "uv", "wind"), brute.flags(record)):
                if flag:
                    signals.setdefault((record["city"], hazard), set()).add(r["landed_at"])
    clock, told = max(r["landed_at"] for r in rows), []
    for key, times in signals.items():
        last = None
        for at in sorted(times):
            if last is None or at > last + CALM:
                told += [(*key, "end", last + CALM)] if last else []
                told.append((*key, "start", at))
            last = at
        if last + CALM < clock:
            told.append((*key, "end", last + CALM))
    return sorted(told)


def landed(spark, rows):
    """Made-up responses of (city, hour landed, lowest temperature)."""
    day = dt.datetime(2026, 10, 1)
    return spark.createDataFrame(
        [(i, 1, "x", 200, body(f'"{city}"', str(t)), 1, day + dt.timedelta(hours=h), day + dt.timedelta(hours=h))
         for i, (city, h, t) in enumerate(rows)], FORECAST_RESPONSES)


def test_alerts_equal_a_pass_over_the_rows(spark, odd):
    rows = forecast_responses(spark, odd).collect()
    alerts = HazardAlerts(tempfile.mkdtemp(prefix="alerts-"))
    rows.sort(key=lambda r: r["landed_at"])
    edges = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        alerts.process(spark.createDataFrame(rows[low:high], FORECAST_RESPONSES), i)
    got = sorted(map(tuple, alerts.read(spark).collect()))
    assert got == expected(rows) and {a for _, _, a, _ in got} == {"start", "end"}


def test_a_batch_run_again_tells_nothing_twice(spark):
    alerts = HazardAlerts(tempfile.mkdtemp(prefix="alerts-"))
    first, second = landed(spark, [("A", 0, -1), ("B", 1, -1)]), landed(spark, [("A", 50, -1), ("B", 70, 4)])
    for batch, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        alerts.process(batch, number)
    told = sorted((r["city"], r["alert"], r["alerted_at"].day) for r in alerts.read(spark).collect())
    assert told == [("A", "start", 1), ("B", "end", 3), ("B", "start", 1)]


def test_rows_out_of_order_take_nothing_back(spark):
    alerts = HazardAlerts(tempfile.mkdtemp(prefix="alerts-"))
    for number, rows in enumerate([[("A", 0, -1), ("B", 90, 4)], [("A", 30, -1), ("A", 0, -1)], [("A", 80, -1)]]):
        alerts.process(landed(spark, rows), number)
    told = sorted((r["alerted_at"], r["alert"]) for r in alerts.read(spark).collect())
    assert [(at.day, at.hour, alert) for at, alert in told] == [(1, 0, "start"), (3, 12, "end"), (4, 8, "start")]
    assert os.path.isdir(alerts.alerts)
