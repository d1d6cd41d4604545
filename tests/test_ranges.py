"""Validity ranges and city summaries, against the full history of snapshots."""

import random
from wxrisk.operators import ranges as V
from wxrisk.plans import history

HISTORY = "run_id int, city string, min_temp long, max_temp long, radiations long, wind_kmh long"
RANGES = "city string, from_run int, until_run int, min_temp long, max_temp long, radiations long, wind_kmh long"


def rebuilt(found):
    """{(run, city): flags}; fails where ranges of a city overlap or could be joined."""
    out, ends = {}, {}
    for city, first, until, *flags in sorted(map(tuple, found)):
        before, same = ends.get(city, (first - 1, None))
        assert before < first or before == first and same != flags
        ends[city] = until, flags
        out |= {(run, city): flags for run in range(first, until)}
    return out


def test_runs_done_in_any_order_and_again(spark):
    dice = random.Random(3)
    table, want = spark.createDataFrame([], RANGES), {}
    for doing in ([4, 5, 6], [1], [2, 3], [9], [5], [3, 4, 9], [1, 2, 3, 4, 5, 6, 9]):
        rows = [(run, city, dice.randrange(2), 0, 0, 0) for run in doing for city in "abcde" if run != 6 and dice.random() < 0.8]
        # The row of a run that isn't being done must change nothing.
        table = V.with_runs(table, spark.createDataFrame([*rows, (7, "a", 1, 1, 1, 1)], HISTORY), doing)
        found = table.collect()
        table = spark.createDataFrame(found, RANGES)
        want = {key: flags for key, flags in want.items() if key[0] not in doing} | {(run, city): flags for run, city, *flags in rows}
        assert rebuilt(found) == want
        assert {r["city"]: list(r)[1:] for r in V.snapshot_at(table, 3).collect()} == {c: f for (run, c), f in want.items() if run == 3}
