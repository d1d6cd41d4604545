import datetime as dt
import tempfile

from wxrisk.plans import history, runs
from wxrisk.sources.tables import forecast_responses


def snapshots(spark, base):
    return {(r["run_id"], r["city"]): tuple(r)[2:] for r in history.risk_backfill_history(spark, base).collect()}


def changes(before, after):
    none = (None,) * 4
    kinds = {(True, True): "changed", (True, False): "removed", (False, True): "added"}
    return {key: (kinds[key in before, key in after], *before.get(key, none), *after.get(key, none))
            for key in before.keys() | after.keys() if before.get(key) != after.get(key)}


def test_late_corrections_lead_from_the_first_to_the_final_snapshots(spark, odd):
    rows = forecast_responses(spark, odd)
    start = {}
    for r in rows.select("run_id", "fetched_at").collect():
        start[r["run_id"]] = min(start.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    in_time = [r for r in rows.collect() if r["landed_at"] <= start[r["run_id"]] + dt.timedelta(hours=6)]
    folder = tempfile.mkdtemp(prefix="in-time-")
    spark.createDataFrame(in_time, rows.schema).write.parquet(f"{folder}/forecast_responses.parquet")
    got = {(r["run_id"], r["city"]): tuple(r)[2:] for r in runs.late_landing_corrections(spark, odd).collect()}
    assert got and got == changes(snapshots(spark, folder), snapshots(spark, odd))


def test_stored_snapshots_of_any_two_runs_compare(spark, small):
    every = snapshots(spark, small)
    last = max(run for run, _ in every)
    of = {run: {city: flags for (r, city), flags in every.items() if r == run} for run in (last - 1, last)}
    got = {r["city"]: tuple(r)[1:] for r in runs.stored_snapshot_changes(spark, small).collect()}
    assert got == changes(of[last - 1], of[last])
    assert runs.stored_snapshot_changes(spark, small, last, last).count() == 0
