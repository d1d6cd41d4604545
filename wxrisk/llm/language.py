"""Language identification: sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters. Document
frequencies come from every text that may be learned from; the weights come
from a bounded sample of labelled texts, by follow-the-regularised-leader with
elastic-net penalties, which leaves most weights at zero. A temperature fitted
on texts set aside turns scores into honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wxrisk.llm.words import chunks

UNKNOWN = "und"
FEATURES = 1 << 15
#: Labelled texts the weights are fitted on: so many of each language, and in all.
SAMPLE_A_LANGUAGE = 400
SAMPLE = 8000
#: The languages with the most labelled texts are learned, up to so many.
MOST_LANGUAGES = 200
_ALPHA, _BETA, _L1, _L2, _PASSES = 0.5, 1.0, 0.002, 0.001, 5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each letter's own code; 32 for every other character."""
    codes = np.arange(0x110000, dtype=np.uint32)
    alpha = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(alpha, codes, 32)


def counts(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in the whole text; None without a letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    if not (codes != 32).any():
        return None
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    runs, found = codes, []
    for _ in range(3):
        found.append((runs * np.uint32(0x9E3779B1)) >> np.uint32(17))
        runs = runs[:-1] * np.uint32(0x85EBCA6B) + codes[len(codes) - len(runs) + 1 :]
    return np.bincount(np.concatenate(found), minlength=FEATURES)


def _values(present: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF values of the features present, each found ``count`` times."""
    value = np.log1p(count) * idf[present]
    return value / np.sqrt((value * value).sum())


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, count: np.ndarray) -> np.ndarray:
        present = np.flatnonzero(count)
        return _values(present, count[present], self.idf) @ self.weights[present]


def fit(samples: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray) -> Model:
    """``samples``: (language number, features present, how often each occurs).
    Every fifth one is set aside for the temperature."""
    k = len(languages)
    z, n = np.zeros((FEATURES, k)), np.zeros((FEATURES, k))
    aside, used = samples[::5], [s for i, s in enumerate(samples) if i % 5] or samples

    def weights(z, n):
        return np.where(np.abs(z) <= _L1, 0.0, -(z - np.sign(z) * _L1) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2))

    vectors = [(label, present, _values(present, count, idf)) for label, present, count in used]
    order = np.random.default_rng(0)
    for _ in range(_PASSES):
        for i in order.permutation(len(vectors)):
            label, present, value = vectors[i]
            own_z, own_n = z[present], n[present]
            w = weights(own_z, own_n)
            error = _softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            more = own_n + gradient * gradient
            z[present] = own_z + gradient - (np.sqrt(more) - np.sqrt(own_n)) / _ALPHA * w
            n[present] = more
    model = Model(languages, idf, weights(z, n).astype(np.float32))
    scores = np.array([_values(present, count, idf) @ model.weights[present] for _, present, count in aside])
    labels = np.array([label for label, *_ in aside])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    return model


def learned(documents: DataFrame, may_learn: Column) -> Model | None:
    """A model of the languages that ``documents`` (doc_id, text, lang) names in
    the rows where ``may_learn`` holds; None if they name none."""
    rows = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(MOST_LANGUAGES).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return None

    def frequencies(batches):
        held, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                if (count := counts(text.as_py())) is not None:
                    held += count > 0
                    texts += 1
        yield pa.record_batch([pa.array(np.append(np.arange(FEATURES), -1)), pa.array(np.append(held, texts))], names=["feature", "texts"])

    found = rows.select("text").mapInArrow(frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    found = found.set_index("feature")["texts"]
    idf = np.log((1 + found[-1]) / (1 + found.drop(-1).sort_index().to_numpy())) + 1

    each = max(1, min(SAMPLE_A_LANGUAGE, SAMPLE // len(languages)))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").where(F.col("lang").isin(languages)).withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= each)

    def sampled(batches):
        for batch in batches:
            held = [counts(t) for t in batch.column("text").to_pylist()]
            keep = pa.array([c is not None for c in held])
            sparse = [(np.flatnonzero(c).astype(np.int32).tobytes(), c[c > 0].astype(np.int32).tobytes()) for c in held if c is not None]
            yield pa.record_batch([batch.column("doc_id").filter(keep), batch.column("lang").filter(keep), pa.array([a for a, _ in sparse], pa.binary()), pa.array([b for _, b in sparse], pa.binary())], names=["doc_id", "lang", "present", "count"])

    texts = rows.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    # Sparse, as the driver holds all samples at once.
    samples = [
        (languages.index(row["lang"]), np.frombuffer(row["present"], np.int32), np.frombuffer(row["count"], np.int32))
        for row in texts.mapInArrow(sampled, "doc_id long, lang string, present binary, count binary").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    ]
    return fit(samples, languages, idf) if samples else None


def predicted(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1). A text that is null or has
    no letter is ``und`` with score 0, as is every text without a model."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in chunks(batches):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column("text").to_pylist() if model else ()):
                if (count := counts(text)) is not None:
                    chance = _softmax(model.scores(count) / model.temperature)
                    best = int(chance.argmax())
                    names[i], scores[i] = model.languages[best], chance[best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum, is for measuring accuracy only; so
    are rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def identified(documents: DataFrame) -> DataFrame:
    """Return doc_id, held_out, lang_pred and score for every row of ``documents``
    (doc_id, text, lang), having learned from the rows that are not held out.

    Null and letterless texts are ``und``; null languages teach nothing;
    repeated rows are judged each; other columns are ignored; no rows give no
    rows.
    """
    model = learned(documents, ~held_out(F.col("doc_id")))
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    return predicted(rows, model).drop("text")
