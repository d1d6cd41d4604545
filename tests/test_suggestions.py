"""Suggested names, against the distance to every name."""

import random
import unicodedata

from wxrisk.operators.suggestions import suggested
from wxrisk.plans import forecast, store
from wxrisk.sources.tables import city_lookups


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(asked, names):
    def form(name):
        return unicodedata.normalize("NFC", name.strip()).lower()

    best = min(((distance(form(asked), form(n)), n) for n in names if abs(len(form(n)) - len(form(asked))) <= 2), default=(3, None))
    return (best[1], best[0]) if best[0] <= 2 else (None, None)


def check(spark, asked, names):
    got = suggested(spark.createDataFrame([(a, 1) for a in asked], "asked string, lookups long"),
                    spark.createDataFrame([(n,) for n in names], "city string")).collect()
    assert {r.asked: (r.suggestion, r.distance) for r in got} == {a: nearest(a, names) for a in asked}
    assert len(got) == len(asked)


def test_mistyped_names(spark):
    dice = random.Random(7)
    names = {"".join(dice.choices("abé ", k=dice.randrange(13))) for _ in range(300)} | {"Zürich", "ZÜRICH", "𝔘lm", "x" * 5000}
    asked = set()
    for name in sorted(names):
        for edits in range(4):
            letters = list(name)
            for _ in range(edits):
                at = dice.randrange(len(letters) + 1)
                letters[at:at + dice.randrange(2)] = dice.choices("abé𝔘", k=dice.randrange(2))
            asked.add("".join(letters))
    asked |= {"", " ", " zürich\t", "nowhere near any of them"}
    check(spark, sorted(asked), sorted(names))


def test_without_names_or_questions(spark):
    check(spark, ["a", ""], [])
    check(spark, [], ["a"])


def test_recorded_lookups(spark, odd):
    names = [r.city for r in forecast.last_per_city(spark, odd).select("city").collect()]
    lookups = [r.city for r in city_lookups(spark, odd).collect() if r.city is not None]
    want = {a: (lookups.count(a), *nearest(a, names)) for a in set(lookups) - set(names)}
    got = store.lookup_suggestions(spark, odd).collect()
    assert {r.asked: (r.lookups, r.suggestion, r.distance) for r in got} == want and len(got) == len(want)
