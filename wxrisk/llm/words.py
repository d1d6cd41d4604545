"""Words and word shingles of whole texts, hashed with numpy.

Texts arrive as Arrow arrays inside Spark tasks. A word is a maximal run of
bytes other than space and ``\\t\\n\\v\\f\\r``, which is the same on UTF-8
bytes as on characters. Hashes are 64-bit and depend on the word alone, so
every task and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins (one
    more entry than texts). Null counts as empty."""
    texts = pa.array([], pa.large_string()) if not len(texts) else texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, a longer text
    alone, so that memory follows the longest text and not the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(flat(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """Where the words of some texts lie, and their hashes.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        data, self.ends = flat(texts)
        self.data = _LOWER[data] if lower else data
        inside = ~_SPACE[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        begins = self.ends[:-1][np.diff(self.ends) > 0]
        opens[begins] = inside[begins]
        lasts = self.ends[1:][np.diff(self.ends) > 0] - 1
        closes[lasts] = inside[lasts]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.ends)

    def hashes(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n + 1)[:n], out=sums[1:])
        own = (sums[self.end] - sums[self.start]) * powers(_BASE_INVERSE, n + 1)[self.start]
        return mix(own + (self.end - self.start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def windows(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` word hashes; with fewer words, of the
    whole sequence; none without words."""
    if not len(words):
        return words
    size_here = min(size, len(words))
    out = np.full(len(words) - size_here + 1, size_here, np.uint64)
    for k in range(size_here):
        out = mix(out * np.uint64(_BASE) + words[k : len(words) - size_here + 1 + k])
    return out
