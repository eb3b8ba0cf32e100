import numpy as np
import pytest

from panelrank.llm.whitening import polar_factor, principal_components, split_spectrum, whiten


def test_splitting_matches_a_direct_solver():
    rng = np.random.default_rng(1)
    for values in ([5.0, 3.0, 1.0, 0.0], [2.0] * 5, [1e6, 1.0, 1.0, 1e-6, 0.0], list(np.geomspace(1e-9, 1, 60)), list(rng.random(40))):
        turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        a = turn * values @ turn.T
        a = (a + a.T) / 2
        vectors = split_spectrum(a)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
        inside = vectors.T @ a @ vectors
        assert np.abs(inside - np.diag(np.diag(inside))).max() < 1e-12 * max(values)
        assert np.allclose(np.sort(np.diag(inside)), np.linalg.eigvalsh(a), atol=1e-12 * max(values))
    sign = polar_factor(np.diag([3.0, -1e-9, 2.0]))
    assert np.allclose(sign, np.diag([1.0, -1.0, 1.0]), atol=1e-10)
    assert principal_components(np.zeros((3, 3)), 2)[0].size == 0


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5]) @ rng.standard_normal((6, 6)) + 40
    rows = [(i, [float(v) for v in np.float32(x)]) for i, x in enumerate(data)]
    rows += [(900 + i, rows[i][1]) for i in range(50)] + [rows[0]]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, []), (1005, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], "key long, v array<float>, x string").repartition(4)
    got = whiten(df, "key", "v", 4).toPandas()
    assert len(got) == 4 * len(rows) and set(got.key) == {r[0] for r in rows}
    x = np.array([np.floor(64 * np.float64(r[1])) + 1_000_000 for r in rows]).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert (got.n == n).all() and got.identity_error.max() < 1e-9
    by_key = {r[0]: v for r, v in zip(rows, x, strict=True)}
    for component in range(1, 5):
        part = got[got.component == component]
        value, vector = values[-component], vectors[:, -component]
        direct = np.array([(by_key[k] - total / n) @ vector / np.sqrt(value) for k in part.key])
        sign = np.sign(direct @ part.whitened.to_numpy())
        assert np.allclose(part.whitened, sign * direct, atol=1e-9)
        assert part.explained.iloc[0] == pytest.approx(value / values.sum(), rel=1e-9)
        assert all(d == sum(int(e) ** 2 for e in n * by_key[k] - total) for k, d in zip(part.key, part.deviation))


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding").count() == 0
