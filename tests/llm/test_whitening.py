"""Whitening against numpy's own eigenvalue solver, on vectors made up here."""

import numpy as np
import pytest

from wxrisk.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def expected(vectors, components=4):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int).astype(object)
    fit = np.unique(x.astype(int), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(1), (x.astype(float) - sums / n) @ axes / np.sqrt(values), values / centred.var(0).sum()


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    good = (random.standard_normal((60, 9)) * np.linspace(0.1, 2, 9)).tolist()
    good += [good[0]] * 40  # copies count once in the fit
    odd = [None, [], [None] * 9, [1.0] * 8, [float("nan")] * 9, [float("inf")] + [0.0] * 8]
    rows = [(i if i % 7 else None, v, "a", 1) for i, v in enumerate(good)] + [(-1, v, "b", 2) for v in odd]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    n, deviation, whitened, explained = expected(good)
    assert n == 60 and set(got["n"]) == {60} and len(got) == 400 and got["vec_id"].isna().sum() == 15 * 4
    assert set(got["identity_error"]) == {got["identity_error"][0]} and got["identity_error"][0] < 1e-12
    known = got.dropna().sort_values(["vec_id", "component"])
    rows = [i for i in range(100) if i % 7]
    assert known["component"].tolist() == [1, 2, 3, 4] * len(rows)
    assert [int(d) for d in known["deviation"]] == np.repeat(deviation[rows], 4).tolist()
    np.testing.assert_allclose(known["explained"], np.tile(explained, len(rows)), rtol=1e-12)
    ours = known["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(ours * np.sign((ours * whitened[rows]).sum(0)), whitened[rows], atol=1e-10)


def test_few_dimensions_and_none(spark):
    line = [(1, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [2.0, 4.0]), (4, [3.0e30, 3.0e30])]
    got = {r["vec_id"]: r for r in whitening.whitened(spark.createDataFrame(line[:3], "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 3 and got[1]["explained"] == pytest.approx(1) and abs(got[1]["whitened"]) == pytest.approx(1.5**0.5)
    assert whitening.whitened(spark.createDataFrame(line, "vec_id long, embedding array<double>")).count() in (4, 8)
    same = spark.createDataFrame([(1, [0.5]), (2, [0.5])], "vec_id long, embedding array<double>")
    assert whitening.whitened(same).count() == 0 and whitening.whitened(same.where("vec_id > 5")).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [1] * 12, [3, 1, 1, 1, 1, 1, 1e-9], [1, 0, 0], [1e9] + [1] * 40, [2] * 6 + [1] * 30])
def test_components_of_known_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    covariance = (axes * values) @ axes.T
    found, vectors = whitening.main_components((covariance + covariance.T) / 2, 4)
    expected = [v for v in sorted(values, reverse=True)[:4] if v > 0]
    np.testing.assert_allclose(found, expected, rtol=1e-6)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(covariance @ vectors, vectors * found, atol=1e-13 * sum(values))
