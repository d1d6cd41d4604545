"""Searches over the tree of cells against comparing every pair, on points made up here."""

import numpy as np
import pytest

from wxrisk.operators import cells

POINTS = "kind string, name string, latitude double, longitude double"


def distances(a, b):
    p, q = np.radians(a)[:, None], np.radians(b)[None]
    half = np.sin((q[..., 0] - p[..., 0]) / 2) ** 2 + np.cos(p[..., 0]) * np.cos(q[..., 0]) * np.sin((q[..., 1] - p[..., 1]) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(half)))


def scattered(seed):
    """Dense towns, lone places, and places round the date line and a pole."""
    random = np.random.default_rng(seed)
    towns = [(51 + random.normal(0, 0.003), 1 + random.normal(0, 0.003)) for _ in range(150)]
    towns += [(51.6 + random.normal(0, 0.05), 1.5 + random.normal(0, 0.05)) for _ in range(100)]
    lone = [(random.uniform(49, 54), random.uniform(-3, 3)) for _ in range(120)]
    edges = [(random.uniform(-1, 1), random.choice([-1, 1]) * random.uniform(179.5, 180)) for _ in range(40)]
    pole = [(random.uniform(89.5, 90), random.uniform(-180, 180)) for _ in range(30)]
    return [(float(lat), float(lon)) for lat, lon in towns + lone + edges + pole]


def test_nearest_point_of_every_position(spark):
    asked, points = scattered(1), scattered(2)
    points += [points[0], points[5]]
    got = cells.nearest(
        spark.createDataFrame(asked + [(None, 1.0), (95.0, 1.0)], "latitude double, longitude double"),
        spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "item int, latitude double, longitude double"), 40.0).collect()
    every = distances(np.array(asked), np.array(points))
    expected = {p: int(d.argmin()) for p, d in zip(asked, every) if d.min() <= 40}
    assert {(r["latitude"], r["longitude"]): r["item"] for r in got} == expected and 300 < len(expected) < len(asked)


def grouped(points, radius):
    near = distances(np.array([p for _, p in points]), np.array([p for _, p in points])) <= radius
    label = np.arange(len(points))
    while True:
        new = np.where(near, label[None], len(points)).min(1)
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("radius", [0.5, 8.0, 25.0])
def test_areas_equal_linking_every_pair(spark, radius):
    chain = [(10 + i * 0.9 * radius / 111.2, 20.0) for i in range(70)]  # a long chain of steps just within the radius
    pair = [(-20.0, 10.0), (-20.0 + radius / 111.19492664455873, 10.0), (-21.0, 10.0), (-21.0 + 1.0001 * radius / 111.19492664455873, 10.0)]
    points = sorted((f"{kind} {i:04}", p) for kind in "ab" for i, p in enumerate(scattered(ord(kind)) + chain + pair))
    rows = [(name[0], name, *p) for name, p in points] + [("a", "broken", None, 1.0), ("b", "beyond", 91.0, 1.0)]
    got = {r["name"]: (r["area"], r["members"]) for r in cells.areas(spark.createDataFrame(rows, POINTS), radius).collect()}
    expected = {"broken": ("broken", 1), "beyond": ("beyond", 1)}
    for kind in "ab":
        own = [p for p in points if p[0][0] == kind]
        label = grouped(own, radius)
        expected |= {name: (own[at][0], int((label == at).sum())) for (name, _), at in zip(own, label)}
    assert got == expected


def test_no_points(spark):
    none = spark.createDataFrame([], POINTS)
    assert cells.areas(none, 5.0).count() == 0
    assert cells.nearest(none, none.withColumnRenamed("name", "item"), 5.0).count() == 0
