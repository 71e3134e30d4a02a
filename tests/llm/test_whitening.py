"""Components of embeddings against numpy's own eigenvectors, on small vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from stationflow.llm import whitening
from stationflow.llm.spectral import largest_components


@pytest.mark.parametrize(
    "values",
    [
        [2.0],
        [1.0, 1.0, 1.0],
        [0.0, 0.0, 0.0],
        [3.0, 2.0, 1.0],
        [5.0] * 3 + [1.0] * 20,
        list(range(40)),
        [10.0**-k for k in range(16)],
        [1 + 1e-9, 1.0, 0.5],
    ],
)
def test_components_of_a_symmetric_matrix(values):
    n = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    for k in (n, min(4, n)):
        found, vectors = largest_components(a, k)
        assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * max(1, max(values)))
        assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-13
        assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * max(1, max(values))


def table(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, n int")


def plain(vectors: np.ndarray, k: int):
    """Whitened components (up to sign), deviations and shares of variance."""
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    e, v = np.linalg.eigh(covariance)
    e, v = e[::-1][:k], v[:, ::-1][:, :k]
    return (x - sums / n) @ v / np.sqrt(e), ((n * x - sums) ** 2).sum(axis=1), e / np.trace(covariance)


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(0, 1, (400, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 40).astype(np.float32)
    vectors[100:250] = vectors[0]
    short = rng.normal(0, 1, (30, 2)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v.tolist()) for i, v in enumerate(short)]
    rows += [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [5.0])]
    found = whitening.whiten(table(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * 400 + 2 * 30 and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for part, own, k in ((vectors, found[found["vec_id"] < 1000], 4), (short, found[found["vec_id"].between(1000, 1999)], 2)):
        whitened, deviation, explained = plain(part, k)
        got = own["whitened"].to_numpy().reshape(-1, k)
        assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-9)
        assert (own["deviation"].to_numpy().reshape(-1, k) == deviation[:, None]).all()
        assert np.allclose(own["explained"].to_numpy()[:k], explained, rtol=1e-12)
        assert (own["n"] == len(np.unique(part, axis=0))).all()


def test_large_components_stay_exact(spark):
    rows = [(1, [2.0**40, 0.0]), (2, [-(2.0**40), 1.0]), (3, [0.0, 5.0])]
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table(spark, rows)).collect()}
    x = np.array([[2**48, 0], [-(2**48), 256], [0, 1280]], object)
    for i, deviation in enumerate(((3 * x - x.sum(axis=0)) ** 2).sum(axis=1)):
        assert found[i + 1, 1].deviation == (int(deviation) if deviation < 2**63 else None)


def test_vectors_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(table(spark, rows)).count() == 0


def test_every_usable_embedding_has_its_components(spark, tmp_path):
    rng = np.random.default_rng(6)
    table(spark, [(i, rng.normal(0, 1, 5).tolist()) for i in range(50)] + [(50, None)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).groupBy("vec_id").count().where("count = 4").count() == 50
