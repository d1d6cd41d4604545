"""Near-duplicate texts: an exact Jaccard join through a token-group matrix.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. The join loses no link:

1. Texts with equal shingle sets become one class, so exact copies are
   compared once, however many there are.
2. Every set names its rarest shingles, so many that two similar sets must
   share a twentieth of their size among them (prefix filter), in whatever order
   shingles are. Sets that share fewer are done, and so are most texts that only
   quote a passage from each other.
3. The others are partitioned into groups of similar sets of bounded size. The
   token-group matrix tells which groups hold a shingle; only groups that
   share one meet.
4. Where two groups meet, a set's overlap with the other group's union of
   shingles bounds its similarity with every member. Only sets whose bound
   reaches the threshold are compared, as one matrix product.

Groups that the first comparisons have joined into one component need not
meet again, which keeps very large families of near copies affordable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrisk.llm.storage import perhaps_in, stored
from wxrisk.llm.words import SHINGLE_WORDS, Words, chunks, windows
from wxrisk.operators.graph import components

GROUP_SETS = 256
GROUP_SHINGLES = 500_000
#: The most frequent shingles, which order all others before them. The order
#: alone depends on this bounded list, never the result.
FREQUENT = 100_000
#: A set names one shingle more than the prefix filter needs for each so many it
#: has, and similar sets share as many more.
SPARE_EVERY = 20
_FLUSH = 1_000_000


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Every row's other columns, and the sorted distinct hashes of its text's shingles."""
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        others = [batch.column(c).to_pylist() for c in batch.schema.names if c != "text"]
        for i, row in enumerate(zip(range(batch.num_rows), *others)):
            yield row[1:], np.unique(windows(hashes[words.first[i] : words.first[i + 1]], size))


def _name(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    return tuple(np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64).tolist())


def _describe(size: int):
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_key", "n_shingles", "set_a", "set_b", "shingle", "docs")])

    def run(batches):
        rows, seen, held = [], [], 0

        def frequent():
            shingles, docs = np.unique(np.concatenate(seen), return_counts=True)
            often = docs >= max(3, len(seen) // 1000)
            n = int(often.sum())
            return pa.record_batch([pa.nulls(n, pa.int64())] * 5 + [pa.array(shingles[often].view(np.int64)), pa.array(docs[often])], schema=schema)

        for row, shingles in shingle_sets(batches, size):
            rows.append((*row, len(shingles), *(_name(shingles) if len(shingles) else (None, None)), None, None))
            seen.append(shingles)
            held += len(shingles)
            if len(rows) >= 10_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
                rows = []
            if held >= _FLUSH:
                yield frequent()
                seen, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
        if seen:
            yield frequent()

    return run


def _prefixes(size: int, percent: int, frequent: np.ndarray, order: np.ndarray):
    """Each set's rarest shingles: of n, as many as a similar set could lack, and
    those that both must then share."""

    def run(batches):
        done, out, held = set(), [], 0
        for _, shingles in shingle_sets(batches, size):
            n = len(shingles)
            if not n or (name := _name(shingles)) in done:
                continue
            done.add(name)
            if len(done) > 200_000:
                done.clear()
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                often = frequent[at] == shingles
                rest = at[often]
                shingles = np.concatenate([shingles[~often], frequent[rest[np.argsort(order[rest])]]])
            first = shingles[: n - (percent * n + 99) // 100 + 1 + n // SPARE_EVERY].view(np.int64)
            out.append((first, np.full(len(first), name[0])))
            held += len(first)
            if held >= 200_000:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["shingle", "set_a"])
                out, held = [], 0
        if out:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["shingle", "set_a"])

    return run


def _compare(percent: int, size: int):
    """Links within a group, or between it and the groups that meet it, as stars:
    every set with the smallest it reaches."""

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(shingle_sets(table.select(["doc_id", "side", "text"]).to_batches(), size), key=lambda row: row[0])
        ids = np.array([doc_id for (doc_id, _), _ in rows])
        one = np.array([side == 0 for (_, side), _ in rows])
        sets = [shingles for _, shingles in rows]
        n = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), n)
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        if one.all():
            elsewhere = np.bincount(column)[column] > 1
        else:
            unions = [np.zeros(column.max() + 1, bool) for _ in range(2)]
            for side, union in zip((one, ~one), unions):
                union[column[side[owner]]] = True
            elsewhere = np.where(one[owner], unions[1][column], unions[0][column])
        opened = 100 * np.bincount(owner, elsewhere, len(sets)) >= percent * n
        used = elsewhere & opened[owner]
        _, column = np.unique(column[used], return_inverse=True)
        row = (np.cumsum(opened) - 1)[owner[used]]
        k, width = int(opened.sum()), int(column.max(initial=-1)) + 1
        shared = np.zeros((k, k), np.float32)
        by_column = np.argsort(column, kind="stable")
        column, row = column[by_column], row[by_column]
        for at in range(0, width, 4096):
            lo, hi = np.searchsorted(column, (at, at + 4096))
            part = np.zeros((k, min(4096, width - at)), np.float32)
            part[row[lo:hi], column[lo:hi] - at] = 1
            shared += part @ part.T
        own = n[opened]
        linked = (shared > 0) & (100 * shared >= percent * (own[:, None] + own[None, :] - shared))
        label = np.arange(k)
        while k:
            least = np.minimum(label, np.where(linked, label[None, :], k).min(1))
            least = np.minimum(least, least[least])
            if (least == label).all():
                break
            label = least
        ids = ids[opened]
        far = label != np.arange(k)
        return pa.table({"doc_id": pa.array(ids[far], pa.int64()), "other": pa.array(ids[label[far]] if k else ids[far], pa.int64())})

    return run


def _met(pairs: DataFrame) -> DataFrame:
    """Deal the groups that meet a target group (target, of, sets) into bundles,
    so that the target is read once for each bundle and not for each group."""
    so_far = Window.partitionBy("target").orderBy("of").rowsBetween(Window.unboundedPreceding, 0)
    dealt = pairs.select("target", F.floor(F.sum("sets").over(so_far) / GROUP_SETS).alias("bundle"), "of", F.lit(1).alias("side"))
    return dealt.union(dealt.select("target", "bundle", F.col("target").alias("of"), F.lit(0).alias("side")).distinct())


def _links(sides: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    return sides.join(members, "of").groupBy("target", "bundle").applyInArrow(_compare(percent, size), "doc_id long, other long")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = SHINGLE_WORDS) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``documents``.

    ``documents`` needs doc_id and text; other columns are ignored. Words are
    split at ASCII white space after lower-casing A-Z. component_id is the
    smallest doc_id that can be reached by links of at least ``percent`` % Jaccard
    similarity. Null and blank texts have no shingles and only themselves; a
    repeated row is a copy like any other; a row without doc_id links nothing
    and gets no component. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    documents = documents.withColumn("text_key", F.xxhash64("text"))
    described = stored(documents.select("doc_id", "text_key", "text").mapInArrow(_describe(size), "doc_id long, text_key long, n_shingles long, set_a long, set_b long, shingle long, docs long"), "sets")
    sets = described.where("shingle is null").drop("shingle", "docs")
    classes = sets.where("set_a is not null and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n")).select("set_a", "set_b", "n", F.col("first.doc_id").alias("first_id"), "first.text_key")

    frequent = described.where("shingle is not null").groupBy("shingle").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "shingle").limit(FREQUENT).toPandas()
    keys, docs = frequent["shingle"].to_numpy(np.int64).view(np.uint64), frequent["docs"].to_numpy(np.int64)
    by_key = np.argsort(keys)
    order = np.empty(len(keys), np.int64)
    order[np.lexsort((keys[by_key], docs[by_key]))] = np.arange(len(keys))

    named = documents.where("doc_id is not null").select("text").mapInArrow(_prefixes(size, percent, keys[by_key], order), "shingle long, set_a long")
    same = Window.partitionBy("shingle")
    shared = (
        named.withColumns({"low": F.min("set_a").over(same), "high": F.max("set_a").over(same), "sets": F.count("*").over(same)})
        .where("low != high").select("shingle", "set_a", "sets").distinct()
    )
    shared = stored(shared.join(classes, "set_a").drop("set_b"), "shared")
    links = _group_links(spark, documents, shared, percent, size)
    found = components(links).withColumnRenamed("node", "first_id")
    classes = classes.join(found, "first_id", "left").select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    return sets.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def _least_shared(percent: int) -> Column:
    """How many of its rarest shingles a set of ``n`` shares with any similar set:
    as many as the smaller of the two has to spare, which has ``percent`` % of n
    at least."""
    smallest = F.floor((percent * F.col("n") + 99) / 100)
    return 1 + F.floor(smallest / SPARE_EVERY)


def _group_links(spark: SparkSession, documents: DataFrame, shared: DataFrame, percent: int, size: int) -> DataFrame:
    """Partition the sets of ``shared`` into groups and compare the groups that meet."""
    homes = shared.groupBy("first_id", "text_key", "set_a", "n").agg(F.max(F.struct("sets", "shingle")).getField("shingle").alias("home"), F.count("*").alias("shares"))
    homes = homes.withColumn("least", _least_shared(percent)).where("shares >= least")
    split = homes.groupBy("home").agg(F.greatest(F.ceil(F.count("*") / GROUP_SETS), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("parts"))
    grouped = homes.join(split, "home").select(
        F.col("first_id").alias("doc_id"), "text_key", "least",
        F.xxhash64("home", F.pmod("set_a", "parts")).alias("of"), F.xxhash64("home", F.lit(0).cast("long")).alias("first_of"))
    grouped = stored(grouped, "groups")
    texts = perhaps_in(documents, grouped).join(grouped, ["doc_id", "text_key"])
    members = stored(texts.groupBy("doc_id", "text_key").agg(F.first("of").alias("of"), F.first("text").alias("text")).drop("text_key"), "members")

    sizes = grouped.groupBy("of", "first_of").agg(F.count("*").alias("sets"))
    alone = members.withColumn("side", F.lit(0)).groupBy("of").applyInArrow(_compare(percent, size), "doc_id long, other long")
    parts = sizes.where("of != first_of").select(F.col("first_of").alias("target"), "of", "sets")
    links = stored(alone.union(_links(_met(parts), members, percent, size)), "links")

    found = components(links).withColumnRenamed("node", "doc_id")
    joined = grouped.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).groupBy("of").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("least").alias("least"), F.count("*").alias("sets"))
    matrix = shared.select("shingle", F.col("first_id").alias("doc_id")).join(grouped.select("doc_id", "of"), "doc_id").select("shingle", "of").distinct()
    cell = matrix.join(joined, "of")
    meeting = (
        cell.alias("a").join(cell.alias("b"), "shingle")
        .where("(a.sets, a.of) > (b.sets, b.of) and not (a.low = a.high and b.low = b.high and a.low = b.low)")
        .groupBy(F.col("a.of").alias("target"), F.col("b.of").alias("of"))
        .agg(F.count("*").alias("shares"), F.max(F.greatest("a.least", "b.least")).alias("least"), F.max("b.sets").alias("sets"))
        .where("shares >= least").select("target", "of", "sets")
    )
    return links.union(_links(_met(meeting), members, percent, size))
