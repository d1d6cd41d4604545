"""The quality classifier: held-out accuracy, and its features against a plain restatement."""

import zlib

import numpy as np
import pyarrow as pa

from wxrisk.llm import scoring


def test_learns_from_labels_and_judges_the_rest(spark):
    """Made-up prose, and the same kind of words shouted or stuttered."""
    random = np.random.default_rng(7)
    syllables = ["an", "the", "ro", "mi", "est", "ing", "o", "ver"]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(random.choice(syllables, random.integers(1, 4))) for _ in range(random.integers(8, 60))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w.upper() + "!!" if i % 8 else f"{w} {w} {w}" for w in words) if bad else " ".join(words), 0.5))
        labels.append((i, int(not bad)))
    rows += [(1000, None, 0.1), (1001, "", 0.1), (None, "the est", 0.1), (5, rows[5][1], 0.1), (1002, "ro mi " * 400_000, 0.1)]
    labels += [(0, 1), (2000, 1), (None, 0), (1000, None)]  # 0 has both labels and so teaches nothing
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    judged = scoring.judged(documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(judged) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in judged)
    assert all(r["held_out"] == (r["doc_id"] is None or zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in judged)
    held = [r for r in judged if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert len(held) > 90 and np.mean([r["predicted"] == int(r["doc_id"] % 4 != 0) for r in held]) > 0.95


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r["score"] for r in scoring.judged(documents, labels.where("doc_id = 0")).collect()} == {0.5}
    assert scoring.judged(documents.where("doc_id = 0"), labels).count() == 0
    assert all(r["score"] > 0.5 for r in scoring.judged(documents, labels).collect())


def test_features_are_those_of_the_text_alone():
    texts = ["Hello hello\tHello", "", None, "é ", "a b a a b"]
    together = [f.tolist() for f in scoring.features(pa.array(texts))]
    assert together == [f.tolist() for t in texts for f in scoring.features(pa.array([t], pa.string()))]
    assert together[1] == together[2] == [] and len(set(map(tuple, together))) == 4


def test_how_long_ago_words_were_used():
    words = np.array([7, 7, 8, 7, 9, 8, 7], np.uint64)
    assert scoring._recurrence(words).tolist() == [0, 1, 0, 2, 0, 2, 2]
    assert scoring._recurrence(words[:0]).tolist() == []
