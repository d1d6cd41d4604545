import csv
import re
import urllib.parse

import pytest

from wxrisk.operators import catalog as C
from wxrisk.sources.tables import catalog_lines


@pytest.fixture(scope="module", params=["small", "odd"])
def lines(request, spark):
    return catalog_lines(spark, request.getfixturevalue(request.param))


def split(text):
    return next(csv.reader([text], delimiter=";", quotechar='"'))


def brute_records(rows):
    out = {}
    for r in rows:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        fields = split(text)
        out[r["line_id"]] = (fields[0], fields[1] if len(fields) > 1 else None)
    return out


def test_catalog_scan_matches_csv_reader(lines):
    rows = [r.asDict() for r in lines.collect()]
    want = brute_records(rows)
    got = {r["line_id"]: (r["id_localita"], r["localita"]) for r in C.catalog_scan(lines).collect()}
    assert got == want


def test_location_ids_keep_order_and_duplicates(lines):
    recs = C.catalog_scan(lines)
    ids = C.location_ids(recs).orderBy("seq").collect()
    assert [r["seq"] for r in ids] == sorted(r["line_id"] for r in recs.collect())


def test_forecast_requests_percent_encoding(spark):
    # Made-up ids exercising the encoding rules.
    ids = ["0001234", "a b", "x+y", "tilde~", "star*", "é/?", "  "]
    df = spark.createDataFrame([(i, x, "n") for i, x in enumerate(ids)], "line_id long, id_localita string, localita string")
    got = {r["seq"]: r["url"] for r in C.forecast_requests(df, "https://h/p").collect()}
    for i, x in enumerate(ids):
        assert got[i] == "https://h/p/" + urllib.parse.quote(x, safe="") + "/1/en/daily/1?format=json2"


def brute_problem(r):
    text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
    header = "id_localita;localita"
    if r["line_no"] == 1:
        if text == header:
            return None
        return "bom_header" if text == "﻿" + header else "skipped_record"
    if re.fullmatch(r"[ \t]*", text):
        return "blank"
    if text in (header, "﻿" + header):
        return "header"
    fields = split(text)
    if len(fields) != 2:
        return "field_count"
    if not re.fullmatch(r"[0-9]{7}", fields[0]):
        return "bad_id"
    if re.fullmatch(r" *", fields[1]):
        return "empty_name"
    return None


def test_catalog_validation_matches_rules(lines):
    rows = [r.asDict() for r in lines.collect()]
    want = {r["line_id"]: brute_problem(r) for r in rows if brute_problem(r)}
    got = {r["line_id"]: r["problem"] for r in C.catalog_validation(lines).collect()}
    assert got == want


def test_catalog_duplicates(lines):
    rows = [r.asDict() for r in lines.collect()]
    files = {r["line_id"]: r["file_name"] for r in rows}
    recs = brute_records(rows)
    by_id = {}
    for lid, (i, name) in recs.items():
        by_id.setdefault(i, []).append((files[lid], name))
    want = {i: (len(v), len({f for f, _ in v}), sorted({n for _, n in v if n is not None}))
            for i, v in by_id.items() if len(v) >= 2}
    got = {r["id"]: (r["records"], r["files"], list(r["names"]))
           for r in C.catalog_duplicates(C.catalog_scan(lines, ["file_name"])).collect()}
    assert got == want


def test_long_quoted_names_and_carriage_returns(spark):
    from pyspark.sql import functions as F

    from wxrisk.functions.text import csv_field, has_exactly_two_fields, strip_cr

    name = "a;" * 50_000
    lines = [f'1;"{name}"', '2;"say ""hi"""', "3;abc\r\r", "4;abc\r"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(strip_cr(F.col("line")).alias("line"))
    got = rows.select(csv_field(F.col("line"), 1), has_exactly_two_fields(F.col("line"))).collect()
    assert [tuple(r) for r in got] == [(name, True), ('say "hi"', True), ("abc\r", True), ("abc", True)]


def test_quotes_that_open_within_a_field(spark):
    lines = {
        'x "a;b" y;z': ('x "a;b" y', "z"), '"a"b;c': ('"a"b', "c"), '1;say "hi;ho"': ("1", 'say "hi;ho"'),
        '"open;1': ('"open', "1"), '"a;b";"c""d";e': ("a;b", 'c"d'), ';"': ("", '"'), '""': ("", None),
    }
    rows = [(i, "made up", 2, line) for i, line in enumerate(lines)]
    records = C.catalog_scan(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))
    assert [(r["id_localita"], r["localita"]) for r in records.orderBy("line_id").collect()] == list(lines.values())
