"""Which known name a mistyped one most likely means.

Of a name cut into three pieces, two edits leave one untouched, and move it by
two places at most. So names within two edits meet on a piece, and only those
that meet are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PIECES = EDITS + 1


def comparable(name: Column) -> Column:
    """``name`` without white space around it, in Unicode form NFC and in lower
    case. Spark has no function for the form, so names go through Python in batches."""

    def formed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.strip()).lower())

    return F.pandas_udf(formed, "string")(name)


def _pieces(form: str, length: str, shifts: str) -> str:
    """SQL: hashes of the pieces that a name of ``length`` has, taken from ``form``
    at their places moved by each of ``shifts``."""
    starts = ["0"]
    for n in range(PIECES - 1):
        starts.append(f"{starts[-1]} + int(({length} + {n}) div {PIECES})")
    size = f"int(({length} + n) div {PIECES})"
    start = "CASE n " + " ".join(f"WHEN {n} THEN {s}" for n, s in enumerate(starts)) + " END"
    inside = f"filter({shifts}, s -> {start} + s >= 0 AND {start} + s + {size} <= char_length({form}))"
    return (f"flatten(transform(sequence(0, {PIECES - 1}), n -> transform({inside}, "
            f"s -> xxhash64({length}, n, substring({form}, {start} + s + 1, {size})))))")


def suggested(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked`` (asked, lookups) with suggestion and distance: the name of ``known``
    (city) with the fewest insertions, deletions and substitutions between the
    comparable forms, up to two; of equally near ones the first in code-point
    order. Both are null where no name is that near."""
    forms = known.where("city is not null").select("city", comparable(F.col("city")).alias("form")).groupBy("form").agg(F.min("city").alias("city"))
    index = forms.select("city", "form", F.explode(F.expr(_pieces("form", "char_length(form)", "array(0)"))).alias("piece"))
    asked = asked.withColumn("asked_form", comparable(F.col("asked")))
    lengths = f"sequence(greatest(char_length(asked_form) - {EDITS}, 0), char_length(asked_form) + {EDITS})"
    wanted = f"array_distinct(flatten(transform({lengths}, l -> {_pieces('asked_form', 'l', f'sequence(-{EDITS}, {EDITS})')})))"
    probes = asked.select("asked_form").distinct().select("asked_form", F.explode(F.expr(wanted)).alias("piece"))
    near = probes.join(index, "piece").select("asked_form", F.levenshtein("asked_form", "form", EDITS).alias("distance"), "city").where("distance >= 0")
    best = near.groupBy("asked_form").agg(F.min(F.struct("distance", "city")).alias("best"))
    return asked.join(best, "asked_form", "left").select("asked", "lookups", F.col("best.city").alias("suggestion"), "best.distance")
