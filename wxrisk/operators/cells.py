"""Nearest neighbours and distance clusters, over a tree of grid cells.

Points are unit vectors on the sphere, put into cells of several sizes, each
size an eighth of the one above. Every occupied cell knows the box its points
fill, and a box bounds the distance to all of them from both sides. Searches go
down from large cells to small ones and keep only what the bounds leave open, so
that dense regions are not compared point by point, and work grows with the
number of points rather than with its square.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.functions.geo import cell_edge, haversine_km, unit_vector, valid_position
from wxrisk.operators.graph import components
from wxrisk.session import checkpoint

AXES = "xyz"
CELL = [f"cell_{a}" for a in AXES]
#: Sizes of cells, and how many times a cell's edge is split for the next size.
LEVELS, SPLIT_BITS = 3, 3
#: Distances between unit vectors that rounding may change: about 6 micrometres.
ROUNDING = 1e-12


def placed(points: DataFrame, edge: float) -> DataFrame:
    """``points`` (latitude, longitude) with a valid position, with unit vector and smallest cell;
    the largest cells have the given edge."""
    smallest = edge / (1 << SPLIT_BITS * (LEVELS - 1))
    rows = points.where(valid_position(F.col("latitude"), F.col("longitude")))
    rows = rows.withColumns(dict(zip(AXES, unit_vector(F.col("latitude"), F.col("longitude")))))
    return rows.withColumns({c: F.floor(F.col(a) / smallest) for c, a in zip(CELL, AXES)})


def cell_at(level: int) -> list[Column]:
    """The cell of a placed point among those of ``level``; 0 has the largest."""
    return [F.shiftright(c, SPLIT_BITS * (LEVELS - 1 - level)).alias(c) for c in CELL]


def boxes(points: DataFrame, level: int, keys: list[str], *more: Column) -> DataFrame:
    """The occupied cells of ``level``: their box, the cell above (up_*) and ``more`` aggregates."""
    cells = points.select(*keys, *[F.col(c) for c in points.columns if c not in (*keys, *CELL)], *cell_at(level))
    box = [f(a).alias(f"{side}_{a}") for side, f in (("low", F.min), ("high", F.max)) for a in AXES]
    return cells.groupBy(*keys, *CELL).agg(*box, *more).withColumns({f"up_{a}": F.shiftright(c, SPLIT_BITS) for c, a in zip(CELL, AXES)})


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def _bounds(low: str, high: str, other_low: str, other_high: str) -> tuple[Column, Column]:
    """The least and the greatest distance that points of two boxes can have."""
    sides = [[F.col(f"{side}{a}") for side in (low, high, other_low, other_high)] for a in AXES]
    near = _length([F.greatest(c - b, a - d, F.lit(0.0)) for a, b, c, d in sides])
    return near, _length([F.greatest(d - a, b - c) for a, b, c, d in sides])


def _offsets(reach: int) -> list[tuple[int, int, int]]:
    steps = range(-reach, reach + 1)
    return [(i, j, k) for i in steps for j in steps for k in steps]


def _beside(offsets: list[tuple[int, int, int]]) -> Column:
    """The cells at ``offsets`` from a row's own, to be exploded."""
    return F.array(*[F.struct(*[(F.col(c) + n).alias(c) for c, n in zip(CELL, offset)]) for offset in offsets])


def nearest(queries: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """For each distinct position (latitude, longitude) of ``queries`` with a point
    within ``radius_km``: the nearest point's item and its distance_km.

    ``points`` has latitude, longitude and item; of equally near points the
    smallest item wins. Points of one position are one point.
    """
    edge = cell_edge(radius_km)
    points = checkpoint(placed(points.groupBy("latitude", "longitude").agg(F.min("item").alias("item")), edge))
    place = ["latitude", "longitude", *AXES]
    found = placed(queries.select("latitude", "longitude").distinct(), edge).select(*place, *cell_at(0))
    found = found.select(*place, F.explode(_beside(_offsets(1))).alias("cell")).select(*place, "cell.*")
    each = Window.partitionBy("latitude", "longitude")
    near, far = _bounds("", "", "low_", "high_")
    for level in range(LEVELS):
        cells, keys = boxes(points, level, []), CELL
        if level:
            found = found.select(*place, *[F.col(c).alias(f"up_{a}") for c, a in zip(CELL, AXES)])
            keys = [f"up_{a}" for a in AXES]
        found = found.join(cells, keys).select(*place, *CELL, near.alias("near"), far.alias("far"))
        found = found.withColumn("least", F.min("far").over(each)).where(F.col("near") <= F.least("least", F.lit(edge)) + ROUNDING)
    items = points.select(*CELL, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "item")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    pairs = found.select("latitude", "longitude", *CELL).join(items, CELL).select("latitude", "longitude", distance.alias("distance_km"), "item")
    best = pairs.where(F.col("distance_km") <= radius_km).groupBy("latitude", "longitude").agg(F.min(F.struct("distance_km", "item")).alias("best"))
    return best.select("latitude", "longitude", "best.*")


def areas(points: DataFrame, radius_km: float) -> DataFrame:
    """Group the points of each kind that chains of steps of at most ``radius_km`` link.

    ``points`` has kind, name, latitude and longitude. Returns kind, name, area
    (the smallest name in the group) and members (how many names it has). A point without
    a valid position is a group of its own.

    The largest cells are so small that all points in one are linked. Two cells
    near each other are linked as soon as two of their boxes show it; only boxes
    for which the bounds leave it open are split further, down to the points.
    """
    chord = cell_edge(radius_km)
    edge = chord / math.sqrt(3) * (1 - 1e-6)
    points = checkpoint(points.select("kind", "name", "latitude", "longitude"))
    there = checkpoint(placed(points, edge))
    first = F.min("name").alias("first")
    cells = checkpoint(boxes(there, 0, ["kind"], first))

    def sided(frame: DataFrame, side: str) -> DataFrame:
        return frame.select("kind", *[F.col(c).alias(side + c) for c in frame.columns if c != "kind"])

    half = [o for o in _offsets(2) if o > (0, 0, 0)]
    beside = cells.select("kind", *[F.col(c).alias(f"a_{c}") for c in cells.columns if c != "kind"], F.explode(_beside(half)).alias("cell"))
    pairs = beside.select("*", *[F.col(f"cell.{c}").alias(f"b_{c}") for c in CELL]).drop("cell").join(sided(cells, "b_"), ["kind", *[f"b_{c}" for c in CELL]])
    ends, near_far, links = ["kind", "a_first", "b_first"], _bounds("a_low_", "a_high_", "b_low_", "b_high_"), []
    each = Window.partitionBy(*ends)
    for level in range(LEVELS):
        if level:
            finer = boxes(there, level, ["kind"])
            for side in ("a_", "b_"):
                up = [f"{side}up_{a}" for a in AXES]
                pairs = pairs.join(sided(finer, side), ["kind", *up])
        judged = pairs.select(*ends, *[f"{s}{c}" for s in ("a_", "b_") for c in CELL], near_far[0].alias("near"), near_far[1].alias("far"))
        judged = judged.where(F.col("near") <= chord + ROUNDING).withColumn("linked", F.min("far").over(each) < chord * (1 - 1e-6))
        judged = checkpoint(judged)
        links.append(judged.where("linked").select(*ends).distinct())
        pairs = judged.where("not linked").select(*ends, *[F.col(f"{s}{c}").alias(f"{s}up_{a}" if level < LEVELS - 1 else f"{s}{c}") for s in ("a_", "b_") for c, a in zip(CELL, AXES)])
    spots = there.select("kind", *CELL, "latitude", "longitude").distinct()
    for side in ("a_", "b_"):
        pairs = pairs.join(sided(spots, side), ["kind", *[side + c for c in CELL]])
    distance = haversine_km(*[F.col(side + c) for side in ("a_", "b_") for c in ("latitude", "longitude")])
    links.append(pairs.where(distance <= radius_km).select(*ends).distinct())

    node = lambda name: F.struct("kind", F.col(name).alias("name"))
    found = components(reduce(DataFrame.union, links).select(node("a_first").alias("a"), node("b_first").alias("b")))
    found = found.select("node.kind", F.col("node.name").alias("first"), F.col("component.name").alias("area"))
    homes = there.select("kind", "name", *cell_at(0)).join(cells.select("kind", *CELL, "first"), ["kind", *CELL]).join(found, ["kind", "first"], "left")
    homes = homes.select("kind", "name", F.coalesce("area", "first").alias("area"))
    named = points.select("kind", "name").join(homes, ["kind", "name"], "left").withColumn("area", F.coalesce("area", "name"))
    sizes = named.groupBy("kind", "area").agg(F.count("*").alias("members"))
    return named.join(sizes, ["kind", "area"]).select("kind", "name", "area", "members")
