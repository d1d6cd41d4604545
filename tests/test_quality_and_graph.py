import pytest

from tests import brute
from wxrisk.operators.graph import connected_components
from wxrisk.plans import catalog, forecast, quality
from wxrisk.sources.tables import catalog_lines, forecast_responses


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def classified(spark, base):
    rows = [r.asDict() for r in forecast_responses(spark, base).collect()]
    cur = brute.current_rows(rows)
    return {seq: (r, *brute.classify(r["status"], r["body"])) for seq, r in cur.items()}


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, c in edges:
        parent[find(("id", i))] = find(("city", c))
    groups = {}
    for i, c in edges:
        groups.setdefault(find(("id", i)), (set(), set()))
        groups[find(("id", i))][0].add(i)
        groups[find(("id", i))][1].add(c)
    out = {}
    for ids, cities in groups.values():
        for i in ids:
            out[i] = (min(ids), len(ids), len(cities))
    return out


def test_identity_components(spark, base, classified):
    edges = {(row["id"], rec["city"]) for row, reason, rec in classified.values() if reason is None}
    got = {r["id"]: (r["component"], r["ids"], r["cities"])
           for r in quality.location_identity_components(spark, base).collect()}
    assert got == _components(edges)


def test_components_on_a_chain(spark):
    # Made-up edges: a chain a-X-b-Y-c and a separate pair.
    edges = spark.createDataFrame([("c", "Y"), ("b", "Y"), ("b", "X"), ("a", "X"), ("z", "Q")], "id string, city string")
    got = {r["id"]: (r["component"], r["ids"], r["cities"]) for r in connected_components(edges).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "z": ("z", 1, 1)}


def test_forecast_parse_city_identity_first_day(spark, base, classified):
    import json
    parse = {r["seq"]: r for r in forecast.forecast_parse(spark, base).collect()}
    ident = {r["seq"]: r for r in forecast.city_identity(spark, base).collect()}
    first = {r["seq"]: r for r in forecast.first_forecast_day(spark, base).collect()}
    for seq, (row, reason, rec) in classified.items():
        if row["status"] != 200:
            assert seq not in parse
            continue
        try:
            obj = json.loads(row["body"]) if row["body"] is not None else None
        except ValueError:
            obj = None
        ok = isinstance(obj, dict)
        assert parse[seq]["parsed"] == ok
        loc = obj.get("localita") if ok else None
        city = loc.get("localita") if isinstance(loc, dict) and isinstance(loc.get("localita"), str) else None
        days = loc.get("previsione_giorno") if isinstance(loc, dict) else None
        assert parse[seq]["city"] == city
        assert parse[seq]["n_days"] == (len(days) if isinstance(days, list) else None)
        assert (seq in ident) == (city is not None)
        assert (seq in first) == (isinstance(days, list) and len(days) > 0)
        if seq in first:
            assert first[seq]["forecast_date"].isoformat() == days[0].get("data")


def test_catalog_ids_never_valid_and_mismatch(spark, base, classified):
    import csv
    recs = {}
    for r in catalog_lines(spark, base).collect():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "":
            continue
        f = next(csv.reader([text], delimiter=";"))
        recs[r["line_id"]] = (f[0], f[1] if len(f) > 1 else None)
    valid_ids = {row["id"] for row, reason, _ in classified.values() if reason is None}
    all_rows = [r for r in forecast_responses(spark, base).collect()]
    seqs = {}
    for r in all_rows:
        seqs.setdefault(r["id"], set()).add(r["seq"])
    listings = {}
    for i, _ in recs.values():
        listings[i] = listings.get(i, 0) + 1
    want = {i: (n, len(seqs.get(i, ()))) for i, n in listings.items() if i not in valid_ids}
    got = {r["id"]: (r["listings"], r["requests"]) for r in catalog.catalog_ids_never_valid(spark, base).collect()}
    assert got == want

    def same_id(a, b):
        return a is not None and a.lstrip("0") == b.lstrip("0")

    groups = {}
    names = {(i, n) for i, n in recs.values()}
    for seq, (row, reason, rec) in classified.items():
        if reason is not None:
            continue
        for i, n in names:
            if i == row["id"] and (n != rec["city"] or not same_id(rec["id"], row["id"])):
                groups.setdefault((i, n, rec["city"], rec["id"]), set()).add(seq)
    want = {k: len(v) for k, v in groups.items()}
    got = {(r["id"], r["catalog_name"], r["city"], r["payload_id"]): r["records"]
           for r in catalog.catalog_payload_mismatch(spark, base).collect()}
    assert got == want
