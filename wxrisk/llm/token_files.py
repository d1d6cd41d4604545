"""Counting tokens per document in flat token files.

A token file is nothing but ids of fixed width, one document after the other,
each closed by an end-of-document id; there is no index. Files are cut into
ranges of bytes, which tasks scan for that id on their own. A document may begin
in one range or file and end in a later one: each range reports how many tokens
it leaves open, and a running sum over the ranges' summaries, not over their
tokens, tells every document where it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored

BLOCK_TOKENS = 1 << 20
#: Bytes that a task reads at a time of a longer file; a multiple of every width.
RANGE_BYTES = 1 << 26


def _blocks(row: dict, width: int) -> Iterator[bytes]:
    """The bytes of a range, block by block."""
    size = BLOCK_TOKENS * width
    if row["content"] is not None:
        yield from (row["content"][at : at + size] for at in range(0, len(row["content"]), size))
        return
    with open(row["path"].removeprefix("file:"), "rb") as file:
        file.seek(row["start"])
        left = row["size"]
        while left:
            block = file.read(min(size, left))
            if not block:
                raise EOFError(f"{row['path']} is shorter than when it was listed")
            left -= len(block)
            yield block


def _scan(separator: int, width: int):
    """Rows of (path, start, tokens, at): the tokens up to and with each separator
    since the one before it in the range, and where in the file that is; the
    tokens left open have a null ``at``."""
    kind = {2: np.dtype("<u2"), 4: np.dtype("<u4")}[width]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                at = row["start"] // width
                last = at - 1
                for block in _blocks(row, width):
                    ids = np.frombuffer(block, kind)
                    ends = np.flatnonzero(ids == separator) + at
                    at += len(ids)
                    if len(ends):
                        yield _rows(row, np.diff(ends, prepend=last), ends)
                        last = int(ends[-1])
                yield _rows(row, np.array([at - 1 - last]), None)

    return run


def _rows(row: dict, tokens: np.ndarray, ends: np.ndarray | None) -> pa.RecordBatch:
    at = pa.nulls(1, pa.int64()) if ends is None else pa.array(ends)
    n = len(tokens)
    return pa.record_batch(
        [pa.array([row["path"]] * n, pa.string()), pa.array(np.full(n, row["start"]), pa.int64()), pa.array(tokens, pa.int64()), at],
        names=["path", "start", "tokens", "at"])


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of the files as (path, start, size, content). Files in a mounted
    folder are read by the range, so content is null; other stores are read
    through Spark, which takes a file whole."""
    files = spark.read.format("binaryFile").load(folder)
    mounted = F.col("path").startswith("file:")
    listed = files.select("path", "length").agg(
        F.sum(F.when(mounted, F.col("length"))).alias("bytes"), F.count(F.when(~mounted, 1)).alias("elsewhere")).first()
    if listed["elsewhere"]:
        return files.select("path", F.lit(0).cast("long").alias("start"), F.col("length").alias("size"), "content")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(RANGE_BYTES).cast("long"))
    tasks = max(spark.sparkContext.defaultParallelism, 1 + (listed["bytes"] or 0) // RANGE_BYTES)
    return files.select("path", "length", F.explode(starts).alias("start")).repartition(tasks).select(
        "path", "start", F.least(F.lit(RANGE_BYTES), F.col("length") - F.col("start")).alias("size"), F.lit(None).cast("binary").alias("content"))


def document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """Count the tokens of every document in the token files of ``folder``, in the
    order of their names.

    Returns path and ends_at (the file and position of the document's end id)
    and n_tokens (without that id). Documents may span files. A separator right
    after another closes an empty document. Tokens after the last separator
    belong to a document that is not finished, and come with a null ends_at if
    there are any. No files give no rows. Files in a mounted folder (``file:``)
    may have any size; those in other stores hold at most 2 GB each.
    """
    found = stored(_ranges(spark, folder).mapInArrow(_scan(separator, width), "path string, start long, tokens long, at long"), "documents-in-files")
    # Of each range: what it leaves open, and whether it closes any document.
    ranges = found.groupBy("path", "start").agg(
        F.max(F.when(F.col("at").isNull(), F.col("tokens"))).alias("open"), F.min("at").alias("first"))
    earlier = Window.orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("closes", F.coalesce(F.sum(F.when(F.col("first").isNotNull(), 1).otherwise(0)).over(earlier), F.lit(0)))
    # Ranges up to the next one that closes a document add to what is carried.
    within = Window.partitionBy("closes").orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    tail = sums.where("first is not null").select((F.col("closes") + 1).alias("closes"), F.col("open").alias("tail"))
    carried = sums.join(tail, "closes", "left").select(
        "path", "start", "first", (F.coalesce("tail", F.lit(0)) + F.coalesce(F.sum("open").over(within), F.lit(0))).alias("carried"))
    closed = found.where("at is not null").join(carried.where("first is not null"), ["path", "start"]).select(
        "path", F.col("at").alias("ends_at"), (F.col("tokens") - 1 + F.when(F.col("at") == F.col("first"), F.col("carried")).otherwise(0)).alias("n_tokens"))
    last = ranges.orderBy(F.desc("path"), F.desc("start")).limit(1).join(carried.drop("first"), ["path", "start"])
    unfinished = last.select(
        "path", F.lit(None).cast("long").alias("ends_at"), (F.col("open") + F.when(F.col("first").isNull(), F.col("carried")).otherwise(0)).alias("n_tokens")).where("n_tokens > 0")
    return closed.union(unfinished)
