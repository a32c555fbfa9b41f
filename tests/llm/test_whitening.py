import math

import numpy as np
import pytest

from estela.llm import whitening
from estela.llm.whitening import whiten, whitened_components


def plain_whitening(vectors, components, weighted=True):
    steps = [tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in vectors]
    fit = steps if weighted else sorted(set(steps))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in fit])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    deviations = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in steps]
    rows = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in steps])
    return n, deviations, rows @ directions[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def made_up_vectors(rows, size, seed=8):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) * 0.3).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[5] *= 1000
    return vectors.astype(float).tolist()


@pytest.mark.parametrize(("weighted", "common"), [(True, 0.001), (True, 0.2), (False, 0.2)])
def test_whitening_equals_plain_numpy(spark, monkeypatch, weighted, common):
    monkeypatch.setattr(whitening, "COMMON_SHARE", common)
    vectors = made_up_vectors(90, 6)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [0.5, 0.5]]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(None, v, "y", 2) for v in odd]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, size int"), components=4, weighted=weighted)
    got = {r.vec_id: r for r in got.collect()}
    n, deviations, whitened, explained = plain_whitening(vectors, 4, weighted)
    assert sorted(got) == list(range(90))
    assert {r.n for r in got.values()} == {n}
    assert [got[i].deviation for i in range(90)] == deviations
    found = np.array([got[i].whitened for i in range(90)])
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.abs(found * signs - whitened).max() < 1e-9
    assert np.allclose(got[0].explained, explained)
    assert 0 <= got[0].identity_error < 1e-9


def test_one_row_per_component(spark, tmp_path):
    vectors = made_up_vectors(200, 40)
    rows = [(i % 150, v) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_components(spark, str(tmp_path)).collect()
    assert len(got) == 200 * 32 and {r.component for r in got} == set(range(1, 33))


def test_vectors_that_do_not_vary(spark):
    rows = [(i, [1.0, 2.0, float(i)]) for i in range(5)] + [(9, [1e300, 0.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 5
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in got)
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")).collect()
    assert [(r.deviation, r.whitened, r.identity_error) for r in same] == [(0, [None, None], 0.0)] * 3


def test_no_usable_vectors(spark):
    got = whiten(spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<double>"))
    assert got.columns[0] == "vec_id" and got.collect() == []
