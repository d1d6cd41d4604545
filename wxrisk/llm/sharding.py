"""Placing documents in shards by draws in a weighted tree.

The tree has levels, for example region, rack and shard. At every level each
child draws a number from the document's key and its own name, scaled by the
child's weight, and the best draw wins. A document's place depends on nothing
but its key and the tree. A changed weight moves keys only between the changed
subtree and its siblings; capacity that joins as a subtree of its own takes
keys only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored

ROWS_A_BUCKET = 100_000


@dataclass(frozen=True)
class Node:
    """A subtree: a leaf stands for the shard of its number."""

    name: str
    weight: float = 1.0
    children: tuple["Node", ...] = ()
    shard: int | None = field(default=None)


def tree(regions: int, racks: int, shards: int) -> Node:
    """Equal regions of equal racks of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("all", regions * racks * shards, tuple(
        Node(f"region{r}", racks * shards, tuple(
            Node(f"region{r}/rack{k}", shards, tuple(Node(f"shard{n}", shard=n) for n in (next(number) for _ in range(shards))))
            for k in range(racks)))
        for r in range(regions)))


def joined(root: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own."""
    new = Node(f"region-of-{shard}", weight, (Node(f"rack-of-{shard}", weight, (Node(f"shard{shard}", weight, shard=shard),)),))
    return Node(root.name, root.weight + weight, (*root.children, new))


def _winner(key: Column, children: tuple[Node, ...]) -> Column:
    """Index of the child with the best draw: an exponential with the weight as
    rate, so that the chance to win is the weight's share."""
    draws = []
    for i, child in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(child.weight))).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws)).getField("child") if len(children) > 1 else F.lit(0)


def placed(df: DataFrame, key: str, root: Node, shard: str) -> DataFrame:
    """Add the column ``shard``: the leaf that each row's ``key`` falls to. A
    null key is a key like any other. Subtrees of weight 0 get nothing."""
    level, chosen = [root], F.lit(0)
    step = 0
    while any(node.children for node in level):
        below = [tuple(c for c in node.children if c.weight > 0) or (node,) for node in level]
        starts = [sum(map(len, below[:i])) for i in range(len(below))]
        pick = None
        for i, (children, start) in enumerate(zip(below, starts)):
            winner = _winner(F.col(key), children) + F.lit(start)
            pick = F.when(chosen == i, winner) if pick is None else pick.when(chosen == i, winner)
        df = df.withColumn(f"_{shard}{step}", pick)
        chosen, level, step = F.col(f"_{shard}{step}"), [c for children in below for c in children], step + 1
    shards = F.array(*(F.lit(node.shard) for node in level))
    return df.withColumn(shard, F.get(shards, chosen)).drop(*(f"_{shard}{i}" for i in range(step)))


def numbered(df: DataFrame, group: str, order: str, slot: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each group, in no particular order.

    Groups may hold any share of the rows: each is dealt into buckets of
    bounded size by a hash of ``order``, buckets are numbered on their own and
    start where the ones before them end.
    """
    buckets = 1 + df.count() // ROWS_A_BUCKET
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order, F.lit(7)), F.lit(buckets)))
    sizes = df.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    return df.withColumn("_own", own).join(sizes, [group, "_bucket"]).withColumn(slot, F.col("_start") + F.col("_own") - 1).drop("_bucket", "_own", "_start")


def shards(documents: DataFrame, root: Node, grown: Node) -> DataFrame:
    """Place every row of ``documents`` (doc_id, text) in ``root`` and in ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text and 16), text_crc32, law,
    shard, slot (gapless within the shard) and grown_shard. A null text counts
    as empty; repeated rows lie in the same shard, each in a slot of its own;
    other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = stored(placed(placed(rows, "doc_id", root, "shard"), "doc_id", grown, "grown_shard"), "placed")
    return numbered(rows, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
