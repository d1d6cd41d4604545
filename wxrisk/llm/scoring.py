"""Text quality from labelled examples: support vectors on naive Bayes features.

A text is the set of its runs of one to four bytes and, to show stuttering, of
one to four marks of how long ago each word was last used; how often a run
occurs does not count. Each run weighs as much as naive Bayes would give it, by
the logarithm of how much commoner it is in good texts than in bad ones,
counted over all labelled texts. On these features a linear hinge loss is
fitted to a bounded sample by dual coordinate descent, and texts set aside turn
margins into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wxrisk.llm.storage import perhaps_in
from wxrisk.llm.words import Words, chunks

FEATURES = 1 << 16
LONGEST_RUN = 4
#: Labelled texts of each class that the weights are fitted on, at most.
SAMPLE_A_CLASS = 2000
#: Texts with a lower chance of being good count as bad.
LEAST_CHANCE = 0.3
_SMOOTHING, _COST, _PASSES = 1.0, 1.0, 30


def _recurrence(words: np.ndarray) -> np.ndarray:
    """For each word how long ago the text had it last: 0 never, 1 just before,
    then one more for each doubling."""
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    out = np.zeros(len(words), np.uint32)
    out[order[again + 1]] = 1 + np.log2(order[again + 1] - order[again]).astype(np.uint32)
    return out


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each whole text, the numbers of the features that occur in it, rising."""
    words = Words(texts, lower=False)
    hashes = words.hashes()
    for i, (start, end) in enumerate(pairwise(words.ends)):
        present = np.zeros(FEATURES, bool)
        for kind, codes in enumerate((words.data[start:end].astype(np.uint32), _recurrence(hashes[words.first[i] : words.first[i + 1]]))):
            runs = codes
            for length in range(1, LONGEST_RUN + 1):
                present[((runs + np.uint32(2 * length + kind)) * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
                runs = runs[:-1] * np.uint32(0x85EBCA6B) + codes[length:]
        yield np.flatnonzero(present).astype(np.uint16)


@dataclass
class Model:
    """``ratios`` scales the features, ``weights`` is the separating plane;
    ``slope`` and ``shift`` turn a margin into a chance."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, present: np.ndarray) -> float:
        value = self.ratios[present]
        return float(value @ self.weights[present] / (np.linalg.norm(value) or 1)) + self.bias

    def chance(self, margin) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def _separated(samples: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Plane and bias with the least squared length plus hinge losses; a class's
    losses weigh the same in all, however many samples it has."""
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(samples))
    most = _COST * len(signs) / 2 / np.where(signs > 0, max(1, (signs > 0).sum()), max(1, (signs < 0).sum()))
    order = np.random.default_rng(0)
    for _ in range(_PASSES):
        moved = 0.0
        for i in order.permutation(len(samples)):
            present = samples[i]
            value = ratios[present]
            value = value / (np.linalg.norm(value) or 1)
            gradient = signs[i] * (value @ weights[present] + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), most[i])  # value and bias have length 1 each
            if step := (new - dual[i]) * signs[i]:
                weights[present] += step * value
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit(samples: list[tuple[int, np.ndarray]], holding: np.ndarray, texts: np.ndarray) -> Model:
    """``samples``: (label, features). ``holding[label, feature]`` is how many of
    the ``texts[label]`` labelled texts have the feature. Every fifth sample is
    set aside for the chances."""
    share = (holding + _SMOOTHING) / (holding + _SMOOTHING).sum(1, keepdims=True)
    ratios = np.log(share[1] / share[0])
    aside, used = samples[::5], [s for i, s in enumerate(samples) if i % 5] or samples
    model = Model(ratios, *_separated([s for _, s in used], np.array([2 * label - 1 for label, _ in used]), ratios))
    margins, good = np.array([model.margin(s) for _, s in aside]), np.array([label for label, _ in aside])
    weight = np.where(good, texts[1] / max(1, good.sum()), texts[0] / max(1, (1 - good).sum())) / texts.sum()
    target = np.where(good, (texts[1] + 1) / (texts[1] + 2), 1 / (texts[0] + 2))
    x, at = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(100):  # Newton's method on the logistic loss, in steps of bounded length
        chance = 1 / (1 + np.exp(-np.clip(at @ x, -50, 50)))
        step = np.linalg.solve((x * weight * chance * (1 - chance)) @ x.T + 1e-6 * np.eye(2), x @ (weight * (chance - target)) + 1e-6 * at)
        at = at - step / max(1, np.linalg.norm(step))
    model.slope, model.shift = map(float, at)
    return model


def learned(documents: DataFrame, labels: DataFrame) -> Model | None:
    """A model of the ``labels`` (doc_id, label 0 or 1) of ``documents`` (doc_id,
    text); None if no document has one. Ids with both labels teach nothing."""
    clear = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    texts = documents.select("doc_id", F.col("text").cast("string"))

    def holding(batches):
        held, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        for batch in chunks(batches):
            for label, present in zip(batch.column("label").to_pylist(), features(batch.column("text")), strict=True):
                held[label, present] += 1
                texts[label] += 1
        for label in np.flatnonzero(texts):
            present = np.flatnonzero(held[label])
            yield pa.record_batch([pa.array(np.full(len(present) + 1, label)), pa.array(np.append(present, -1)), pa.array(np.append(held[label, present], texts[label]))], names=["label", "feature", "texts"])

    found = perhaps_in(texts, clear).join(clear, "doc_id").select("text", "label").mapInArrow(holding, "label long, feature long, texts long").groupBy("label", "feature").agg(F.sum("texts").alias("texts")).toPandas()
    if found.empty:
        return None
    counts = np.zeros((2, FEATURES + 1))
    counts[found["label"], found["feature"]] = found["texts"]

    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    labelled = clear.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = labelled.where("label = 0").orderBy(*by_hash).limit(SAMPLE_A_CLASS).union(labelled.where("label = 1").orderBy(*by_hash).limit(SAMPLE_A_CLASS))

    def described(batches):
        for batch in chunks(batches):
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array([f.tobytes() for f in features(batch.column("text"))], pa.binary())], names=["doc_id", "label", "features"])

    once = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = once.select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(described, "doc_id long, label int, features binary").orderBy(*by_hash).collect()
    return fit([(r["label"], np.frombuffer(r["features"], np.uint16)) for r in rows], counts[:, :-1], counts[:, -1])


def scored(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with the column score: the chance, from 0 to 1, that the whole
    text is good. Null counts as empty; without a model every score is 0.5. A
    score that ``documents`` has is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in chunks(batches):
            scores = model.chance(np.array([model.margin(f) for f in features(batch.column("text"))])) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    kept = documents.drop("score")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum, is for measuring accuracy only; so
    are rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, held_out, score and predicted (1 for good) for every row of
    ``documents`` (doc_id, text), having learned from the ``labels`` (doc_id,
    quality) of the documents that are not held out.

    Null and empty texts are judged as empty ones; a text of any length is read
    whole, in memory that follows its length; repeated rows are judged each but
    sampled once; other columns are ignored; no rows give no rows. Without
    labels every score is 0.5.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    return scored(rows, learned(documents, known)).select("doc_id", "held_out", "score", (F.col("score") >= LEAST_CHANCE).cast("int").alias("predicted"))
