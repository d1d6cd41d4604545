"""Packing tokenised texts into training sequences of a set token mixture.

Each source is a queue of tokens, cut into slots. Queues are served by deficit
round-robin: a queue whose served tokens lag furthest behind its share of the
mixture gives the next slot, so every window holds the target proportions to
within a slot of each queue, and what a queue is owed carries over into the
next window. An empty queue drops out and the others go on in proportion.

How far every queue has come when a given slot is served follows from the
weights alone. Tasks therefore place their own texts without waiting for each
other, and deficits carry across partitions as they do across windows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored
from wxrisk.llm.tokens import encoding, ids
from wxrisk.llm.words import chunks

SEQUENCE_TOKENS = 2048
SLOT_TOKENS = 512
END_ID = 1
#: Queues of their own; further sources, the smallest ones, share one more.
MOST_QUEUES = 255
_PRECISION = 1 << 20

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenised(documents: DataFrame, ranks: str) -> DataFrame:
    """One row per row of ``documents``: doc_id, source, n_tokens, ids (16 or 32
    bits each), and where it lies in its task's part of the source."""

    def run(batches):
        coder, part, seen = encoding(ranks), TaskContext.get().partitionId(), defaultdict(int)
        kind = np.uint16 if coder.n_vocab <= 1 << 16 else np.uint32
        for batch in chunks(batches):
            rows = []
            for source, text in zip(batch.column("source").to_pylist(), batch.column("text").to_pylist()):
                own = np.append(ids(coder, text), END_ID).astype(kind)
                rows.append((part, seen[source], len(own), own.tobytes()))
                seen[source] += len(own)
            part_, before, n, data = zip(*rows)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("source"), pa.array(part_, pa.int64()), pa.array(before, pa.int64()), pa.array(n, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "source", "part", "before", "n_tokens", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, source string, part long, before long, n_tokens long, ids binary")


class Mixture:
    """The order in which slots of several queues are served."""

    def __init__(self, tokens: list[int], weights: list[float], slot: int):
        self.tokens, self.slot = np.array(tokens, np.int64), slot
        share = np.array(weights, float) / max(sum(weights), 1e-300)
        self.weights = np.maximum(1, np.rint(share * _PRECISION)).astype(np.int64)

    def begins(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Tokens served before the slots of these queues and numbers. Slot k of
        a queue of weight w is due at time (2k + 1) / w; of slots due together,
        the first queue's goes first."""
        total = np.zeros(len(queue), np.int64)
        due, own = 2 * number + 1, self.weights[queue]
        for other, weight in enumerate(self.weights):
            reach = due * weight
            odd = np.where(other < queue, reach // own, (reach - 1) // own)
            total += np.minimum((odd + 1) // 2 * self.slot, self.tokens[other])
        return total


def _cut(mixture: Mixture, length: int):
    """Pieces of every text: where slots and sequences cut it."""

    def run(batches):
        for batch in batches:
            doc, n = batch.column("doc_id"), batch.column("n_tokens").to_numpy()
            queue, at = batch.column("queue").to_numpy(), batch.column("at").to_numpy()
            first, last = at // mixture.slot, (at + n - 1) // mixture.slot
            count = last - first + 1
            row = np.repeat(np.arange(len(n)), count)
            number = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.maximum(number * mixture.slot, at[row])
            stop = np.minimum((number + 1) * mixture.slot, (at + n)[row])
            place = mixture.begins(queue[row], number) + start - number * mixture.slot
            # A slot can reach into the next sequences: cut it there.
            over = (place + stop - start - 1) // length - place // length + 1
            k = np.arange(over.sum()) - np.repeat(np.cumsum(over) - over, over)
            row, start, stop, place = (np.repeat(x, over) for x in (row, start, stop, place))
            base = place // length * length + k * length
            begin, end = np.maximum(place, base), np.minimum(place + stop - start, base + length)
            begin_in, size = start + begin - place - at[row], end - begin
            data = batch.column("ids")
            kind = np.uint16 if len(n) and len(data[0].as_py()) == 2 * n[0] else np.uint32
            crc, held, own = np.empty(len(row), np.int64), -1, None
            for i, (r, a, b) in enumerate(zip(row.tolist(), begin_in.tolist(), size.tolist())):
                if r != held:
                    held, own = r, np.frombuffer(data[r].as_buffer(), kind).astype("<u4")
                crc[i] = zlib.crc32(own[a : a + b])
            yield pa.record_batch(
                [doc.take(pa.array(row)), pa.array(begin_in), pa.array(size), pa.array(crc), pa.array(n[row]), pa.array(begin // length), pa.array(begin % length)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return run


def packed(documents: DataFrame, ranks: str, targets: dict[str, float] | None = None, length: int = SEQUENCE_TOKENS, slot: int = SLOT_TOKENS) -> DataFrame:
    """Pack every row of ``documents`` (doc_id, source, text) into sequences.

    ``ranks`` is the vocabulary file. ``targets`` weighs the sources; without
    it, each source's share of all tokens is its target, so that all queues last
    to the end. Sources that ``targets`` leaves out have the least weight.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset. Every token lies in exactly one piece and every
    sequence but the last is full. A null or empty text is its end id alone;
    a null source is a source; repeated rows are packed each; other columns are
    ignored; no rows give no pieces.
    """
    rows = stored(tokenised(documents, ranks), "tokens")
    parts = rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens"))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc("tokens"), "source")
    own = [(r["source"], r["tokens"]) for r in sources.limit(MOST_QUEUES).collect()]
    rest = (parts.agg(F.sum("tokens")).first()[0] or 0) - sum(t for _, t in own)
    tokens = [t for _, t in own] + [rest] * (rest > 0)
    weights = [targets.get(name, 0.0) for name, _ in own] + [0.0] * (rest > 0) if targets else tokens
    spark = documents.sparkSession
    queues = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(own)], "source string, queue int")
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        parts.join(F.broadcast(queues), "source", "left").withColumn("queue", F.coalesce("queue", F.lit(len(own))))
        .select("source", "part", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("from"))
    )
    placed = rows.join(parts, ["source", "part"]).select("doc_id", "n_tokens", "ids", F.col("queue").cast("long"), (F.col("from") + F.col("before")).alias("at"))
    return placed.mapInArrow(_cut(Mixture(tokens, weights, slot), length), _PIECES)
