"""Removing long passages that occur more than once in a corpus.

Every byte goes that is covered by a string of 400 bytes which also starts
somewhere else. Sorting all suffixes would need one order over the whole corpus.
Instead each window of 400 bytes names an anchor, the place in it whose hash is
smallest, and a core, 300 bytes at a fixed offset from the anchor. Equal windows
have equal cores, so only places that share a core can hold a repeated window:

1. Texts that are equal as a whole are repeats as a whole.
2. Places are grouped by core. Places whose whole surroundings are equal are
   repeats; one of them stands for all in what follows.
3. Where surroundings differ, hashes of their windows are counted as rows, so that a
   passage may stand in any number of different texts. Every eleventh window is tried
   first, together with the bytes that all windows between two of these share. Only
   where such bytes repeat can a window between them do so, and then it is tried too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.llm.storage import perhaps_in, stored, surely_not_in
from wxrisk.llm.words import chunks, flat, mix, powers

LENGTH = 400
_GRAM, _CORE, _STEP = 32, 300, 100
_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 1 << 64)
_FLUSH = 500_000
#: Every window around a place has a number, how far before the place it starts. These
#: are tried first. Numbers from _STEP on stand for what the windows of one gap share.
_STRIDE = 11
_TRIED = [*range(0, _STEP, _STRIDE), *range(_STEP, _STEP + _STEP // _STRIDE)]


class _Hashes:
    """Hashes of any parts of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data) + 1)[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        own = (self.sums[end] - self.sums[start]) * powers(_INVERSE, len(self.sums))[start]
        return mix(own + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the cores of a text's windows start, their hashes, and the hashes of
    their surroundings."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 2)
    hashes, at = _Hashes(data), np.arange(len(data) - _GRAM + 1)
    # Equal hashes tie: the last one wins, wherever the window stands.
    order = (hashes(at, at + _GRAM) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    width = LENGTH - _GRAM + 1
    padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(order)] = order
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(backward[:n], forward[width - 1 : width - 1 + n])
    anchor = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    start = anchor - (anchor - np.arange(n)) // _STEP * _STEP
    start = np.unique(start)
    low, high = np.maximum(0, start - _STEP + 1), np.minimum(len(data), start + LENGTH)
    around = mix(hashes(low, high) + (start - low).astype(np.uint64))
    return start, hashes(start, start + _CORE), around


def _texts(batches):
    for batch in chunks(batches):
        data, ends = flat(batch.column("text"))
        for i in range(batch.num_rows):
            yield batch, i, data[ends[i] : ends[i + 1]]


def _all_places(batches):
    for batch in chunks(batches):
        rows = []
        for part, i, data in _texts(iter([batch])):
            start, core, around = places(data)
            if len(start):
                key = part.column("key")[i].as_py()
                rows.append((core.view(np.int64), around.view(np.int64), np.full(len(start), key), np.full(len(start), len(data)), start))
        if rows:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["core", "around", "key", "n", "at"])


def _around(at: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of these numbers, or what several of them share, start and end."""
    gap = number >= _STEP
    least = np.where(gap, (number - _STEP) * _STRIDE + 1, number)
    most = np.where(gap, least + _STRIDE - 2, number)
    return at - least, at - most + LENGTH


def _place_windows(batches):
    """The hash of every window asked for around the places of a text."""
    names, out, held = ["core", "window", "key", "at", "number"], [], 0
    for batch in batches:
        for part, i, data in _texts(iter([batch])):
            wanted, hashes = part.column("places")[i].values, _Hashes(data)
            for k in range(0, len(wanted), _FLUSH // _STEP):
                some = wanted.slice(k, _FLUSH // _STEP)
                core, at, numbers = (pc.struct_field(some, c) for c in ("core", "at", "numbers"))
                row, number = pc.list_parent_indices(numbers).to_numpy(), pc.list_flatten(numbers).to_numpy().astype(np.int64)
                core, at = core.to_numpy()[row], at.to_numpy()[row]
                start, end = _around(at, number)
                inside = (start >= 0) & (end <= len(data))
                core, at, number, start, end = (c[inside] for c in (core, at, number, start, end))
                same = mix(hashes(start, end) + number.astype(np.uint64))
                out.append((core, same.view(np.int64), np.full(len(at), part.column("key")[i].as_py()), at, number))
                held += len(at)
                if held >= _FLUSH:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)
                    out, held = [], 0
    if out:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)


def _repeated_windows(documents: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """Those of the windows (numbers) of ``places`` (key, core, at, numbers) that stand
    around two places: key, core, at, number, and the hash (window)."""
    wanted = stored(places.groupBy("key").agg(F.collect_list(F.struct("core", "at", "numbers")).alias("places")), f"{name}-places")
    texts = perhaps_in(documents.select("key", "text"), wanted, "key").join(wanted, "key").dropDuplicates(["key"])
    around = stored(texts.mapInArrow(_place_windows, "core long, window long, key long, at long, number long"), f"{name}-windows")
    often = around.groupBy("core", "window").agg(F.count("*").alias("times")).where("times > 1").select("core", "window")
    return around.join(often, ["core", "window"]).select("key", "core", "at", "number", "window")


def _cut(batches):
    for batch in batches:
        rows = []
        for part, i, data in _texts(iter([batch])):
            spans = sorted((s["low"], s["high"]) for s in part.column("spans")[i].as_py() or ())
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            for low, high in spans:
                if low > at or not runs:
                    kept.update(data[at:low])
                    runs += 1
                    at = low
                if high > at:
                    removed += high - at
                    at = high
            kept.update(data[at:])
            rows.append((part.column("doc_id")[i].as_py(), len(data), removed, runs, kept.hexdigest()))
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Cut every repeated passage out of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256 of
    the bytes that stay. Matches don't cross documents; a passage may repeat
    within one. All occurrences go. A null text counts as empty; a repeated row
    is a copy like any other; other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    long = documents.withColumn("n", F.octet_length("text").cast("long")).where(F.col("n") >= LENGTH)
    copied = long.groupBy("key", "n").agg(F.count("*").alias("texts"))
    copied = stored(copied.where("texts > 1"), "copied-texts").select("key", "n", F.lit(0).cast("long").alias("low"), F.col("n").alias("high"))

    of_core = Window.partitionBy("core")
    found = long.select("text", "key").mapInArrow(_all_places, "core long, around long, key long, n long, at long")
    spot = F.xxhash64("key", "at")
    shared = (
        found.withColumn("spot", spot).withColumns({"a": F.min("spot").over(of_core), "b": F.max("spot").over(of_core)})
        .where("a != b").select("core", "around", "key", "n", "at").distinct()
    )
    shared = stored(shared, "shared-places")
    kinds = shared.groupBy("core", "around").agg(F.count("*").alias("places"), F.min(F.struct("key", "n", "at")).alias("one"))
    kinds = stored(kinds, "kinds-of-places")
    equal = shared.join(kinds.where("places > 1").select("core", "around"), ["core", "around"]).select(
        "key", "n", F.greatest(F.lit(0), F.col("at") - _STEP + 1).alias("low"), F.least("n", F.col("at") + LENGTH).alias("high")).where(F.col("high") - F.col("low") >= LENGTH)

    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    asked = kinds.join(several, "core").select("one.key", "core", "one.at", F.lit(_TRIED).alias("numbers"))
    place, known = ["key", "core", "at"], (F.max("number").alias("most"), F.min("number").alias("least"))
    tried = stored(_repeated_windows(documents, asked, "tried"), "repeated-tries")
    ends = tried.where(F.col("number") < _STEP).groupBy(*place).agg(*known)
    gaps = tried.where(F.col("number") >= _STEP).withColumn("gap", (F.col("number") - _STEP) * _STRIDE)
    # Between windows that repeat, others widen nothing. A gap open at one place is tried at all that share it.
    wider = gaps.join(ends, place, "left").where("most IS NULL OR gap >= most OR gap < least").select("core", "window").distinct()
    inner = F.sequence((F.col("gap") + 1).cast("int"), (F.col("gap") + _STRIDE - 1).cast("int"))
    asked = gaps.join(wider, ["core", "window"], "left_semi").groupBy(*place).agg(F.flatten(F.collect_list(inner)).alias("numbers"))
    ends = ends.union(_repeated_windows(documents, asked, "between").groupBy(*place).agg(*known))
    compared = ends.groupBy("key", "at").agg(F.max("most").alias("most"), F.min("least").alias("least")).select(
        "key", (F.col("at") - F.col("most")).alias("low"), (F.col("at") - F.col("least") + LENGTH).alias("high"))

    spans = copied.union(equal).drop("n").union(compared).groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    spans = stored(spans, "repeated-spans")
    kept = surely_not_in(documents, spans, "key").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cut = perhaps_in(documents, spans, "key").join(spans, "key", "left").select(*kept.columns)
    return kept.union(cut).select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
