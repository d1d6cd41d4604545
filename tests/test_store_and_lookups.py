import datetime as dt
import json
import os
import tempfile
import uuid

from wxrisk.operators import lookups as L
from wxrisk.plans import history, store
from wxrisk.schemas import RISK
from wxrisk.sources.publish import publish_documents
from wxrisk.sources.tables import city_lookups, forecast_responses


class FolderClient:
    """A made-up store: each batch is a file of JSON Lines."""

    def __init__(self, folder: str):
        self.folder = folder

    def put_many(self, items: list[tuple[str, str]]) -> None:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w", encoding="utf-8") as out:
            out.writelines(json.dumps({"key": key, "value": value}) + "\n" for key, value in items)

    def close(self) -> None:
        pass


def _risk(spark, rows):
    return spark.createDataFrame(rows, RISK)


def test_publish_is_keyed_by_snapshot_and_city(spark):
    folder = tempfile.mkdtemp(prefix="kv-test-")
    docs = spark.createDataFrame([("A", '{"city":"A"}'), ("B", '{"city":"B"}')], "city string, doc string")
    publish_documents(docs, "v1", lambda: FolderClient(folder))
    publish_documents(docs, "v1", lambda: FolderClient(folder))
    kv = {r["key"]: r["value"] for r in spark.read.schema("key string, value string").json(folder).collect()}
    assert kv == {"risk:v1:A": '{"city":"A"}', "risk:v1:B": '{"city":"B"}', "risk:current": "v1"}


def test_asof_lookups_match_brute_force(spark, small):
    rows = [r.asDict() for r in forecast_responses(spark, small).collect()]
    published = {}
    for r in rows:
        published[r["run_id"]] = max(published.get(r["run_id"], r["landed_at"]), r["landed_at"])
    hist = {(r["run_id"], r["city"]): tuple(r)[2:] for r in history.risk_backfill_history(spark, small).collect()}
    got = {r["lookup_id"]: r for r in store.risk_lookup_asof(spark, small).collect()}
    asks = city_lookups(spark, small).collect()
    assert len(got) == len(asks)
    for a in asks:
        runs = [run for run, t in published.items() if t <= a["asked_at"]]
        run = max(runs) if runs else None
        g = got[a["lookup_id"]]
        assert g["run_id"] == run
        flags = hist.get((run, a["city"]))
        assert g["found"] == (flags is not None)
        assert (g["min_temp"], g["max_temp"], g["radiations"], g["wind_kmh"]) == (flags or (None,) * 4)


def test_asof_with_runs_published_out_of_order(spark):
    day = dt.datetime(2026, 10, 1)
    # Made-up publications: run 2 is published before run 1.
    published = spark.createDataFrame(
        [(1, day + dt.timedelta(hours=30)), (2, day + dt.timedelta(hours=20)), (3, day + dt.timedelta(days=3))],
        "run_id int, published_at timestamp")
    asks = spark.createDataFrame(
        [(1, day + dt.timedelta(hours=1), "X"), (2, day + dt.timedelta(hours=21), "X"),
         (3, day + dt.timedelta(hours=31), "X"), (4, day + dt.timedelta(days=5), "X")],
        "lookup_id long, asked_at timestamp, city string")
    got = {r["lookup_id"]: r["run_id"] for r in L.run_asof(asks, published).collect()}
    assert got == {1: None, 2: 2, 3: 2, 4: 3}


def test_a_city_asked_many_times_is_answered_each_time(spark, small):
    snap = store.current_snapshot(spark, small)
    # Made-up questions: one city asked many times, and a null one.
    hot = spark.range(500).selectExpr("id AS lookup_id", "'Port Ellery' AS city")
    asks = hot.unionByName(spark.createDataFrame([(900, None)], "lookup_id long, city string"))
    got = L.answer_lookups(asks, snap).collect()
    assert sorted(r["lookup_id"] for r in got) == [*range(500), 900]
    known = {r["city"] for r in snap.collect()}
    assert all(r["found"] == (r["city"] in known) for r in got)
