"""Connected components over distributed edge lists.

Each round turns every node's neighbourhood into a star around its smallest
member, first towards larger neighbours, then towards smaller ones, so the
number of rounds grows with the logarithm of the longest chain. Rounds go on
until the edge list no longer changes. Lineage is cut every round with
``checkpoint()`` into the session's shared checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.session import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of one orderable type, in either order.

    Returns node and component (the smallest node reachable from it) for every
    node with an edge to another node. Edges with a null end are ignored.
    """
    a, b = edges.columns
    stars = checkpoint(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    before = _state(stars)
    while True:
        both = stars.union(stars.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = (
            both.join(least, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        stars = checkpoint(
            larger.join(least, "node").where(F.col("near") != F.col("least"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .union(least).distinct()
        )
        after = _state(stars)
        if after == before:
            break
        before = after
    centres = stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return stars.select("node", F.col("near").alias("component")).union(centres)


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when the edges are equal."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has (id, city); ids that share a city are linked.

    Returns id, component (smallest id in its component, code-point order),
    ids and cities (component sizes).
    """
    edges = checkpoint(edges.select("id", "city").distinct())
    first = edges.groupBy("city").agg(F.min("id").alias("first"))
    found = components(edges.join(first, "city").select("id", "first"))
    labels = (
        edges.select("id").distinct().join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    labels = checkpoint(labels)
    sizes = edges.join(labels, "id").groupBy("component").agg(
        F.count_distinct("id").alias("ids"), F.count_distinct("city").alias("cities"))
    return labels.join(sizes, "component").select("id", "component", "ids", "cities")
