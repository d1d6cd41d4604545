"""Byte-level BPE token ids inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: Splits a text before merging: contractions, words, numbers, other signs,
#: white space; each with one space before it. Possessive, so linear in time.
SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
#: Runs of white space that the split's look-ahead must not walk back through.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks; its first free id is the end of text."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def ids(coder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of the whole text; an end-of-text mark in it gives its own id."""
    text = text or ""
    cuts = [0]
    for run in LONG_SPACE.finditer(text) if len(text) >= 5000 else ():
        # The run but its last sign is one word of the split, unless it ends the text.
        cuts += [run.start(), run.end() - (run.end() < len(text))]
    parts = [coder.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
