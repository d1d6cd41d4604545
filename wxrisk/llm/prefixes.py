"""The tree of beginnings that conversations share.

Each node stands for one sequence of first turns. It tells how many
conversations begin so, and how many tokens a cache of its subtree saves.

A conversation becomes its path: one digest for each turn, in order. Sorted
paths put all conversations that share a beginning next to each other, so a
node is an interval of them. How many turns neighbours share (their longest
common prefix) is kept in a sparse table of range minima, in which every
beginning finds the left and the right end of its interval by binary search,
each on its own; what a subtree adds up is a difference of running sums over
the interval. Blocks of sorted paths are worked on separately, and a node that
spans several gets its parts added up, so that no beginning, however common,
needs one task to see all of its conversations.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored
from wxrisk.llm.words import mix
from wxrisk.session import checkpoint

_DIGEST = 16
_KEY = ["high", "low"]
_PART = "high long, low long, parent_high long, parent_low long, depth long, conv_id long, n_convs long, n_leaves long, shared_tokens long, tokens_before long, first_end long, ends string"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (the turns' digests joined) and sizes (bytes of each text)."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    # Texts stay where they are: only their beginnings go along, to order turns of the same number.
    place = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 32).alias("begins"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), place.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def _minima(values: np.ndarray) -> np.ndarray:
    """Sparse table: row k holds the least of each 2**k values in a row."""
    table = [values]
    while (step := 1 << (len(table) - 1)) * 2 <= len(values):
        table.append(np.append(np.minimum(table[-1][:-step], table[-1][step:]), table[-1][-step:]))
    return np.array(table)


def _extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of the interval around ``row`` whose neighbours all
    share ``depth`` turns; ``shared[i]`` is what rows i and i + 1 share."""
    left, right = row.copy(), row.copy()
    if len(shared):
        table = _minima(shared)
        for k in range(len(table) - 1, -1, -1):
            start, last = left - (1 << k), len(shared) - (1 << k)
            left = np.where((start >= 0) & (table[k][np.maximum(start, 0)] >= depth), start, left)
            right = np.where((right <= last) & (table[k][np.clip(right, 0, last)] >= depth), right + (1 << k), right)
    return left, right


def _least(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value from ``left`` to ``right``, for each pair of them."""
    table, k = _minima(values), np.log2(right - left + 1).astype(np.int64)
    return np.minimum(table[k, left], table[k, right + 1 - (1 << k)])


def _block(batch: pa.RecordBatch, following: bytes | None) -> pa.RecordBatch:
    """What the sorted paths of ``batch`` add to each node; ``following`` is the
    path after them."""
    own = batch.column("path").to_pylist()
    n, every = len(own), [*own, following or b""]
    turns = np.frombuffer(b"".join(every), np.uint64).reshape(-1, 2)
    lengths = np.array([len(p) // _DIGEST for p in every])
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(n), lengths[:n])
    at = np.arange(len(row))
    place = at - starts[row]

    beside = place < lengths[row + 1]
    beside[beside] = (turns[at[beside]] == turns[(starts[row + 1] + place)[beside]]).all(1)
    shared = lengths[:n].copy()
    if len(row):
        filled = lengths[:n] > 0
        shared[filled] = np.minimum.reduceat(np.where(beside, lengths[row], place), starts[:n][filled])
    if following is None:
        shared[-1] = -1

    def running(values, add):
        """Per conversation, from its first turn to each one; with a row of zeros at the end for none."""
        total = add.accumulate(np.concatenate([np.zeros_like(values[:1]), values])) if len(values) else values
        undo = np.subtract if add is np.add else add
        return np.concatenate([undo(total[at + 1], total[starts[row]]), np.zeros((1, *values.shape[1:]), values.dtype)]) if len(values) else np.zeros((1, *values.shape[1:]), values.dtype)

    keys = running(mix(turns[: len(row)] ^ mix(place.astype(np.uint64) + np.uint64(1))[:, None]), np.bitwise_xor).view(np.int64)
    tokens = running(np.asarray(batch.column("sizes").flatten(), np.int64), np.add)

    new = np.flatnonzero(place >= np.append(0, shared[:-1])[row])
    node, depth = np.append(row[new], 0), np.append(place[new] + 1, 0)
    left, right = _extents(shared[: n - 1], node, depth)
    here = np.append(new, -1)
    above = np.where(depth > 1, here - 1, -1)

    leaves = np.append(0, np.cumsum(shared < lengths[:n]))
    common = np.where(shared > 0, tokens[np.where(shared > 0, starts[:n] + shared - 1, -1)], 0)
    sums = np.append(0, np.cumsum(common))
    ids = np.asarray(batch.column("conv_id"), np.int64)
    same = (shared[: n - 1] == lengths[: n - 1]) & (lengths[: n - 1] == lengths[1:n])
    run_ends = np.append(np.flatnonzero(~same), n - 1) + 1
    ending = lengths[left] == depth
    stop = run_ends[np.searchsorted(run_ends, left, "right")]
    columns = [
        keys[here, 0], keys[here, 1], keys[above, 0], keys[above, 1], depth, _least(ids, left, right), right - left + 1,
        leaves[right + 1] - leaves[left], sums[right] - sums[left] + np.where(shared[right] >= depth, common[right], 0), tokens[above], ids[left],
    ]
    ends = [",".join(map(str, ids[a:b].tolist())) if e else None for a, b, e in zip(left, stop, ending, strict=True)]
    return pa.record_batch([*map(pa.array, columns), pa.array(ends, pa.string())], names=[c.split()[0] for c in _PART.split(", ")])


def _parts(ordered: DataFrame) -> DataFrame:
    """Each node's parts, one for each block of sorted paths that it reaches."""

    def first(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["part", "path"]).slice(0, 1)
                break
        for _ in batches:
            pass

    firsts = ordered.select("part", "path").mapInArrow(first, "part int, path binary").orderBy("part").collect()
    following = {a["part"]: bytes(b["path"]) for a, b in zip(firsts, firsts[1:])}
    shared = ordered.sparkSession.sparkContext.broadcast(following)

    def run(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield _block(held, batch.column("path")[0].as_py())
                held = batch
        if held is not None:
            yield _block(held, shared.value.get(held.column("part")[0].as_py()))

    return ordered.mapInArrow(run, _PART)


def _end_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order.
    They pass through the hash in pieces and are never held together."""

    def run(batches):
        key = digest = None
        for batch in batches:
            done = []
            for high, low, ends in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ends")), strict=True):
                if key == (high, low):
                    digest.update(b"," + ends.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (high, low), hashlib.sha256(ends.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=[*_KEY, "ends_sha256"])
        if key:
            yield pa.record_batch([pa.array([x]) for x in (*key, digest.hexdigest())], names=[*_KEY, "ends_sha256"])

    ends = parts.where("ends is not null").select(*_KEY, "first_end", "ends")
    return ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "first_end").mapInArrow(run, "high long, low long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row for each distinct beginning of the conversations in
    ``turns`` (conv_id, turn, role, text), from the root of no turns on.

    conv_id is the smallest id of the n_convs conversations that begin so, depth
    the number of turns, parent_conv_id the parent's conv_id (null at the root).
    n_children counts the beginnings one turn longer, n_leaves the nodes without
    children below (the node itself included), ends_sha256 hashes the ids of the
    conversations that end here, ascending and joined by commas. saved_tokens is
    what a cache of the subtree saves, a token for each byte: the last text of
    every node below, once for each further conversation.

    ``conversations`` (conv_id) may name conversations without turns, which end
    at the root. Turns go by number, null first; those of the same number by
    role and text. Repeated rows are turns of their own. Null roles and texts
    are empty ones; rows without conv_id belong to no conversation and are left
    out; other columns are ignored; without conversations there is no root. A
    text of any length counts as one digest; a conversation takes about 100
    bytes a turn in one task.
    """
    sort = ["path", "conv_id"]
    ordered = paths(turns, conversations).repartitionByRange(*sort).sortWithinPartitions(*sort)
    parts = stored(_parts(checkpoint(ordered.withColumn("part", F.spark_partition_id()))), "parts-of-beginnings")
    sums, same = ["n_convs", "n_leaves", "shared_tokens"], ["parent_high", "parent_low", "depth", "tokens_before", "conv_id"]
    nodes = stored(parts.groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in same]), "beginnings")

    above = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    below = nodes.where("depth > 0").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    joined = nodes.join(above, ["parent_high", "parent_low", "depth"], "left").join(below, _KEY, "left").join(_end_digests(parts), _KEY, "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("shared_tokens") - (F.col("n_convs") - 1) * F.col("tokens_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
