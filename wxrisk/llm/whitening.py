"""Whitening of embeddings along their main components.

Vectors are rounded down to steps of 1/256, so that sums over them are exact.
Mean and covariance come from each distinct vector once, or a text copied many
times would bend them. The main components are the covariance's eigenvectors
above a level, found by contour integration: a few solves of complex shifted
covariances, summed by quadrature, keep of any vector only its part along those
eigenvectors; Rayleigh-Ritz takes them out of what is left; and counting the
eigenvalues above the level by inertia shows that none is missing. Only sums go
to the driver, whose size follows the vectors' width and not their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored

STEPS = 256
NODES = 8
#: Eigenvalues under this share of their sum are rounding, not components.
LEAST_SHARE = 1e-12
_OUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with v's eigenvalues."""
    a = v.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _above(diagonal: np.ndarray, off: np.ndarray, level: float) -> int:
    """How many eigenvalues lie above ``level``: the positive pivots."""
    pivot, count = 1.0, 0
    for d, b in zip(diagonal, np.append(0.0, off), strict=True):
        pivot = d - level - b * b / pivot
        pivot = pivot or -1e-300
        count += pivot > 0
    return count


def main_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns;
    up to ``most``, and only those that are more than rounding."""
    size, total = len(covariance), float(np.trace(covariance))
    if not total > 0:
        return np.zeros(0), np.zeros((size, 0))
    v = covariance / total
    inertia = _tridiagonal(v)
    most = min(most, _above(*inertia, LEAST_SHARE))
    low, high = LEAST_SHARE, 1.01
    if _above(*inertia, low) > most:  # a level just below the last one wanted
        while high - low > 0.01 * low:
            level = (low + high) / 2
            low, high = (level, high) if _above(*inertia, level) >= most else (low, level)
    wanted, high = _above(*inertia, low), 1.01
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(1j * np.pi / 2 * (nodes + 1))
    space, draw = min(size, 2 * wanted + 4), np.random.default_rng(0)
    while True:
        basis, best = draw.standard_normal((size, space)), np.inf
        while True:
            kept = sum(w / 2 * (t * np.linalg.solve((centre + t) * np.eye(size) - v, basis)).real for t, w in zip(turns, weights, strict=True))
            kept = np.linalg.qr(kept)[0] if space < size else np.eye(size)
            values, inner = np.linalg.eigh(kept.T @ v @ kept)
            basis = (kept @ inner)[:, ::-1]
            values = values[::-1]
            error = np.abs(v @ basis[:, :wanted] - basis[:, :wanted] * values[:wanted]).max()
            if error >= best / 2:
                break
            best = error
        if space == size or (error < 1e-12 and (values > low).sum() == wanted):
            return values[:most] * total, basis[:, :most] / np.linalg.norm(basis[:, :most], axis=0)
        space = min(size, 2 * space)


@dataclass
class Model:
    """n distinct vectors with the sums ``sums``; ``axes`` turns a centred vector
    into whitened components."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sum)^2, exactly; None over 38 digits."""
        largest = max(int(x.max()), -int(x.min()), 1) if x.size else 1
        fits = largest * max(largest, *map(abs, self.sums)) * len(self.sums) < 1 << 63
        x, sums = (x, np.array(self.sums)) if fits else (x.astype(object), np.array(self.sums, object))
        squares, products, rest = (x * x).sum(1).tolist(), (x @ sums).tolist(), sum(s * s for s in self.sums)
        found = (self.n * (self.n * a - 2 * b) + rest for a, b in zip(squares, products, strict=True))
        return [f if f < 10**38 else None for f in found]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _summed_products(vectors: DataFrame, width: int, shown) -> np.ndarray:
    """The sum over all vectors of the outer product of ``shown(vector)``."""

    def partial(batches):
        held = None
        for batch in batches:
            rows = shown(_matrix(batch, width))
            held = rows.T @ rows + (0 if held is None else held)
        if held is not None:
            i, j = np.triu_indices(len(held))
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array(held[i, j])], names=["i", "j", "product"])

    found = vectors.select("x").mapInArrow(partial, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    size = int(found["i"].max()) + 1
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["product"]
    return out


def rounded(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and x, the vector in whole steps, without the vectors that miss an
    entry or hold one that is no finite number."""
    entry = F.transform(column, lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return embeddings.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), F.transform(entry, lambda c: F.floor(c * STEPS)).alias("x"))


def learned(vectors: DataFrame, components: int) -> Model | None:
    """The whitening of ``vectors`` (x); None where they don't differ."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    distinct = distinct.where(F.size("x") == width)

    def partial(batches):
        n, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = _matrix(batch, width)
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.record_batch([pa.array(range(width), pa.int64()), pa.array([n] * width, pa.int64()), pa.array(high), pa.array(low)], names=["dimension", "n", "high", "low"])

    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]
    found = distinct.mapInArrow(partial, "dimension long, n long, high long, low long").groupBy("dimension").agg(*total).orderBy("dimension").collect()
    model = Model(int(found[0]["n"]), [(int(r["high"]) << 32) + int(r["low"]) for r in found], np.zeros((width, 0)), np.zeros(0))
    covariance = _summed_products(distinct, width, model.centred) / model.n
    values, vectors_ = main_components(covariance, components)
    if not len(values):
        return None
    model.axes, model.explained = vectors_ / np.sqrt(values), values / np.trace(covariance)
    check = _summed_products(distinct, width, lambda x: model.centred(x) @ model.axes) / model.n
    model.identity_error = float(np.abs(check - np.eye(len(values))).max())
    return model


def whitened(embeddings: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """Return a row for each usable vector of ``embeddings`` (vec_id, embedding)
    and each of its main components.

    ``whitened`` is the vector's place along the component, with variance 1
    over the n distinct vectors; ``explained`` the component's share of all
    variance; ``deviation`` the squared distance from the mean, times n * n and
    in squared steps (null over 38 digits); ``identity_error`` how far the
    whitened covariance is from the identity.

    Vectors that are null, hold a null, NaN or infinite entry, or are shorter
    than the longest, are left out. Repeated rows give their result each time
    but count once in the fit, ids may be null or repeat, other columns are
    ignored. Vectors of fewer true dimensions than ``components`` have fewer
    components; without vectors that differ there are no rows.
    """
    vectors = rounded(embeddings, column)
    model = learned(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], _OUT)
    shared, width = embeddings.sparkSession.sparkContext.broadcast(model), len(model.sums)

    def run(batches):
        model = shared.value
        k = len(model.explained)
        for batch in batches:
            x = _matrix(batch, width)
            each = np.repeat(np.arange(len(x)), k)
            deviations = pa.array(model.deviations(x), pa.decimal128(38, 0))
            columns = [
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), deviations.take(pa.array(each)), pa.array((model.centred(x) @ model.axes).ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.record_batch(columns, names=[part.split()[0] for part in _OUT.split(", ")])

    return vectors.where(F.size("x") == width).mapInArrow(run, _OUT)
