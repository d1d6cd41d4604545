"""Quality rules: repetition counts and how well public vocabularies fit a text.

Ordinary prose costs a vocabulary few tokens: a tokeniser's fertility tells
prose from noise without any model. Three measures are taken for each text:
characters per token, the share of tokens that had to fall back to single
bytes, and the entropy of the tokens. What is normal differs by language, so
each language has its own rejection bands around its own median.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored
from wxrisk.llm.words import Words, chunks, powers, windows

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Half a band's width, in spreads (from median to the far decile).
BAND_SPREADS = 2.2
#: The measures say little about shorter texts; a language with fewer texts
#: shares the bands of all texts.
BAND_WORDS = 50
BAND_TEXTS = 100
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_CACHED_WORDS = 400_000

_COLUMNS = (
    "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


@lru_cache(maxsize=2)
def _vocabulary(model: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])


def _ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (count[0] of them), start[1], ..."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


class _WordTokens:
    """Token ids of words. No piece spans two words, so each distinct word is encoded once."""

    def __init__(self, pieces):
        self.pieces, self.known = pieces, {}

    def __call__(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, and where each word's begin and how many there are."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        data = words.data.tobytes()
        spelled = [data[words.start[first[i]] : words.end[first[i]]].decode() for i in new]
        fresh = {keys[i]: np.array(ids, np.int64) for i, ids in zip(new, self.pieces.encode(spelled, num_threads=1))}
        if len(self.known) + len(fresh) > _CACHED_WORDS:
            fresh |= {key: self.known[key] for key in keys if key in self.known}
            self.known = {}
        self.known |= fresh
        lists = [self.known[key] for key in keys]
        count = np.array([len(x) for x in lists], np.int64)
        start = np.cumsum(count) - count
        return (np.concatenate(lists) if lists else np.zeros(0, np.int64)), start[which], count[which]


def _duplicate_lines(words: Words, sums: np.ndarray, lo: int, hi: int) -> int:
    """Lines between two byte positions that hold a word and equal an earlier one."""
    ends = np.append(np.flatnonzero(words.data[lo:hi] == 10) + lo, hi)
    starts = np.append(lo, ends[:-1] + 1)
    full = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[full], ends[full]
    hashes = (sums[ends] - sums[starts]) * powers(_LINE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64)
    return len(hashes) - len(np.unique(hashes))


_LINE = 0xD1342543DE82EF95
_LINE_INVERSE = pow(_LINE, -1, 1 << 64)


def _measure(model: str):
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def run(batches):
        pieces, is_byte = _vocabulary(model)
        word_tokens = _WordTokens(pieces)
        for batch in chunks(batches):
            words = Words(batch.column("text"), lower=False)
            hashes, data = words.hashes(), words.data
            flat, start, count = word_tokens(words, hashes)
            lengths = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(symbol[data])])
            chars = np.concatenate([[0], np.cumsum(lengths[words.end] - lengths[words.start])])
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_LINE, len(sums))[: len(data)], out=sums[1:])
            rows = []
            for i in range(batch.num_rows):
                a, b, lo, hi = words.first[i], words.first[i + 1], words.ends[i], words.ends[i + 1]
                repeated = 0
                if b - a >= 5:
                    _, which, often = np.unique(windows(hashes[a:b]), return_inverse=True, return_counts=True)
                    cover = np.zeros(b - a + 1, np.int64)
                    at = np.flatnonzero(often[which] > 1)
                    cover[at] += 1
                    cover[at + 5] -= 1
                    repeated = int((np.cumsum(cover) > 0).sum())
                own = flat[_ragged(start[a:b], count[a:b])]
                share = np.bincount(own)[np.unique(own)] / max(1, len(own)) if len(own) else np.ones(1)
                n_chars = int(chars[b] - chars[a])
                rows.append((
                    int(b - a), n_chars, int(symbols[hi] - symbols[lo]), _duplicate_lines(words, sums, lo, hi) if b > a else 0, repeated,
                    n_chars / len(own) if len(own) else None, float(is_byte[own].mean()) if len(own) else None,
                    float(-(share * np.log2(share)).sum() / np.log2(len(own))) if len(own) > 1 else None))
            kinds = [pa.int64()] * 5 + [pa.float64()] * 3
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("language"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=[c.split()[0] for c in _COLUMNS.split(", ")])

    return run


def judged(documents: DataFrame, model: str, language: str = "lang") -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text and a language column).

    ``model`` is a sentencepiece vocabulary with byte fallback. Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and the three measures. base_failed: under 10 words, or over 20 % of
    the words lie in five-word windows that the text repeats. kept: passed that,
    and, from 50 words, every measure
    lies in the band of its language. A null text has no words
    and fails; a null language is a group; repeated rows are judged each; other
    columns are ignored; no rows give no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language"), F.col("text").cast("string"))
    rows = stored(rows.mapInArrow(_measure(model), _COLUMNS), "fertility")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    deciles = [F.percentile_approx(m, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), F.lit(1000)).alias(m) for m in MEASURES]
    long_enough = F.col("n_words") >= BAND_WORDS
    good = rows.where(~failed & long_enough)
    bands = good.groupBy("language").agg(F.count("*").alias("texts"), *deciles).where(F.col("texts") >= BAND_TEXTS)
    overall = good.agg(*(d.alias("all_" + m) for d, m in zip(deciles, MEASURES)))
    bands = bands.select("language", *(F.col(m).alias("own_" + m) for m in MEASURES))
    rows = rows.join(bands, "language", "left").join(F.broadcast(overall))
    inside = F.lit(True)
    for m in MEASURES:
        band = F.coalesce("own_" + m, "all_" + m)
        spread = F.greatest(band[2] - band[1], band[1] - band[0], F.lit(0.01))
        inside = inside & F.coalesce(F.abs(F.col(m) - band[1]) <= BAND_SPREADS * spread, F.lit(True))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (inside | ~long_enough)).alias("kept"), *MEASURES)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
