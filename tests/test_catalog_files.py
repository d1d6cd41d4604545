import collections
import os
import tempfile

from wxrisk.operators import catalog as C
from wxrisk.plans import catalog, daily, forecast, runs
from wxrisk.sources.catalog_files import read_catalog_lines
from wxrisk.sources.tables import catalog_lines, city_lookups, forecast_responses, request_log


def test_reader_matches_line_scan(spark, odd):
    lines = catalog_lines(spark, odd)
    rows = lines.orderBy("line_id").collect()
    folder = tempfile.mkdtemp(prefix="catalog-files-")
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["file_name"]].append(r["line"])
    for name, content in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(content) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # several splits for each file
    got = read_catalog_lines(spark, folder).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in got) == [(r["line_id"], r["file_name"], r["line_no"], r["line"]) for r in rows]


def test_reader_on_made_up_files(spark):
    folder = tempfile.mkdtemp(prefix="catalog-files-")
    # Made-up catalog files: a byte-order mark, CRLF endings, quotes, a blank line, no header.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿id_localita;localita\r\n0000007;Old Mill Field\r\n\r\n1000004;\"Hill; Upper\"\r\n1000005;\"Say \"\"Hi\"\"\"\r\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("1000001;Skipped First\n1000002;Kept;extra\n1000003\n")
    got = sorted((r["file_name"], r["id_localita"], r["localita"]) for r in C.catalog_scan(read_catalog_lines(spark, folder), ["file_name"]).collect())
    assert got == sorted([
        ("a.csv", "0000007", "Old Mill Field"), ("a.csv", "1000004", "Hill; Upper"),
        ("a.csv", "1000005", 'Say "Hi"'),
        ("b.csv", "1000002", "Kept"), ("b.csv", "1000003", None),
    ])


def test_answers_name_the_catalog_line_they_were_requested_for(spark, small):
    folder, lines = tempfile.mkdtemp(prefix="catalog-files-"), catalog_lines(spark, small).orderBy("line_id").collect()
    kept = lines[: len(lines) // 2]  # only the first half of the catalog is in the files
    for name in {r["file_name"] for r in kept}:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.writelines(r["line"] + "\n" for r in kept if r["file_name"] == name)
    answers = daily.traced_answers(spark, small, folder, tempfile.mkdtemp(prefix="answers-")).collect()

    run = forecast.latest_run_id(spark, small)
    places = {r["line_id"]: (r["file_name"], r["line_no"]) for r in kept if r["line_no"] > 1 and r["line"]}
    sent = {r["seq"]: places[r["line_id"]] for r in request_log(spark, small).collect()
            if r["run_id"] == run and r["line_id"] in places}
    won = {}
    for r in sorted(forecast.weather_metrics(spark, small).collect(), key=lambda r: r["seq"]):
        if r["seq"] in sent:
            won[r["city"]] = sent[r["seq"]]
    asked = city_lookups(spark, small).collect()
    assert {r["lookup_id"]: (r["found"], r["file_name"], r["line_no"]) for r in answers} == {
        r["lookup_id"]: (r["city"] in won, *won.get(r["city"], (None, None))) for r in asked}
    assert any(r["found"] for r in answers) and len(answers) == len(asked)


def test_unanswered_listings_equal_plain_python(spark, small):
    landed = {r["seq"] for r in forecast_responses(spark, small).select("seq").collect()}
    listings = collections.defaultdict(list)
    for r in request_log(spark, small).collect():
        listings[r["run_id"], r["line_id"]].append(r)
    want = {key: (max(rs, key=lambda r: r["seq"])["id"], len(rs), max(r["requested_at"] for r in rs))
            for key, rs in listings.items() if not any(r["seq"] in landed for r in rs)}
    got = {(r["run_id"], r["line_id"]): tuple(r)[2:] for r in catalog.run_completeness(spark, small).collect()}
    assert want and got == want


class Answers:
    """A made-up forecast service that answers every request with its number."""

    def __init__(self, t_min):
        self.t_min = t_min

    def __call__(self, request):
        day = f'{{"tempo_medio":{{"t_min":{self.t_min},"t_max":9,"raffica":1,"descrizione_uv":{{"en":"low"}}}}}}'
        return 200, f'{{"localita":{{"localita":"City {request["id"]}","id":"{request["id"]}","previsione_giorno":[{day}]}}}}'


def test_two_daily_runs_leave_two_runs_of_history(spark):
    folder, work = tempfile.mkdtemp(prefix="catalog-files-"), tempfile.mkdtemp(prefix="daily-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as out:
        out.write("id_localita;localita\n1;One\n2;Two\n")
    asked = spark.createDataFrame([(1, "City 1"), (2, "One")], "lookup_id long, city string")
    for run, t_min in ((1, -5), (2, 5), (2, 6)):  # the second run is sent twice
        answers = daily.catalog_to_risk_store(spark, folder, work, lambda t_min=t_min: Answers(t_min), run, asked).collect()
        assert {r["lookup_id"]: (r["found"], r["min_temp"]) for r in answers} == {1: (True, int(t_min <= 0)), 2: (False, None)}
    history = runs.backfill_snapshots(spark, work, tempfile.mkdtemp(prefix="history-")).collect()
    assert sorted((r["run_id"], r["city"], r["min_temp"]) for r in history) == [(1, "City 1", 1), (1, "City 2", 1), (2, "City 1", 0), (2, "City 2", 0)]
    assert forecast.landed_dedup(spark, work).count() == 4
