"""Finding benchmark items that leaked into documents, edits included.

An item may differ from its leaked copy by a budget of edits in proportion to
its length. Split into one piece more than the budget, at least one piece must
have survived unchanged. So documents are scanned for exact pieces only, and
just the places around a hit are compared, with Myers' bit-parallel edit
distance: one step per character, whatever the item's length.

Case and runs of white space don't count as differences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.llm.words import chunks, flat

#: One edit for so many characters of an item.
CHARACTERS_AN_EDIT = 20
#: Shorter items are common phrases, not evidence.
LEAST_CHARACTERS = 40
#: Benchmark text that tasks hold at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16_000_000
_GRAM = 8
_BITS = 20


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str) -> list[tuple[int, str]]:
    """The item in one piece more than its edit budget: (offset, piece)."""
    count = len(item) // CHARACTERS_AN_EDIT + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text``, and where that
    part ends; None above ``budget``."""
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score, best = full, 0, len(item), None
    for end, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        rise, fall = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus, minus = fall | (full & ~(diagonal | rise)), rise & diagonal
        if score <= budget and (best is None or score < best[0]):
            best = score, end
    return best


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width) if len(grams) > width else grams[:0]
    return grams


class Index:
    """The pieces of some items, found by their first eight bytes."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.starts: dict[int, list[tuple[int, int, str]]] = defaultdict(list)
        for which, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                self.starts[int.from_bytes(piece.encode()[:_GRAM], "little")].append((which, offset, piece))
        grams = np.array(sorted(self.starts), np.uint64)
        self.grams = grams
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[self._slot(grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, distance) of every item within budget of a part of a text."""
        lowered = pa.array([normal(t) if t else "" for t in texts.to_pylist()], pa.large_string())
        data, ends = flat(lowered)
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        at = at[np.isin(grams[at], self.grams)]
        rows = np.searchsorted(ends, at, "right") - 1
        found: dict[tuple[int, int], int] = {}
        compared: dict[tuple[int, int], int] = {}
        for row, place in zip(rows.tolist(), at.tolist()):
            raw = data[ends[row] : ends[row + 1]]
            begin = place - int(ends[row])
            for which, offset, piece in self.starts[int(grams[place])]:
                code = piece.encode()
                if raw[begin : begin + len(code)].tobytes() != code:
                    continue
                item = self.items[which][1]
                budget, size = len(item) // CHARACTERS_AN_EDIT, len(item.encode())
                before = len(item[:offset].encode())
                # Other pieces of the same copy lead to the same place.
                if compared.get((row, which), -1) >= begin - before + size or found.get((row, which)) == 0:
                    continue
                low, high = max(0, begin - before - 4 * budget), begin - before + size + 4 * budget
                part = raw[low:high].tobytes().decode(errors="ignore")
                best = closest(item, part, budget)
                if best:
                    compared[row, which] = begin - before + size
                    found[row, which] = min(best[0], found.get((row, which), budget))
        for (row, which), distance in found.items():
            yield row, self.items[which][0], distance


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over the whole benchmark, each of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        held = [(r["item_id"], text) for r in rows if len(text := normal(r["text"])) >= LEAST_CHARACTERS]
        if held:
            yield Index(held)


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, item_id and distance (edits) for every benchmark item
    (item_id, text) that a document (doc_id, text) contains within its budget.

    Null and short items and null texts match nothing; a repeated document
    gives repeated rows; other columns are ignored; an empty table on either
    side gives no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, distance int"
    result = None
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            for batch in chunks(batches):
                found = list(shared.value.search(batch.column("text")))
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array([r for r, _, _ in found], pa.int64())), pa.array([i for _, i, _ in found], pa.int64()), pa.array([d for _, _, d in found], pa.int32())],
                    names=["doc_id", "item_id", "distance"])

        part = rows.mapInArrow(run, schema)
        result = part if result is None else result.union(part)
    return documents.sparkSession.createDataFrame([], schema) if result is None else result


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, that contain no benchmark item."""
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            for batch in chunks(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in shared.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
