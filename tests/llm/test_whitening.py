"""Whitened embeddings against NumPy on all rows at once. All vectors are made up."""

import numpy as np
import pytest

from seqframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n string, id string, weight int"


def found_for(spark, tmp_path, rows):
    spark.createDataFrame([(*r, 1, "n", "i", 2) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(tmp_path)).collect()


def test_whitening_equals_all_rows_at_once(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) / 20).astype(np.float32)
    vectors[50:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, [float("inf")] * 12), (404, [])]
    got = found_for(spark, tmp_path, rows + odd + rows[:1])

    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    x = np.vstack([x, x[:1]])
    n, sums = len(x), x.sum(0)
    covariance = np.cov(x.T, bias=True)
    e, axes = np.linalg.eigh(covariance)
    e, axes = e[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - sums / n) @ axes / np.sqrt(e)
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    for r in got:
        k = r.component - 1
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id, k]), abs=1e-6)
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(e[k] / np.trace(covariance))
        assert r.identity_error < 1e-9
    # One sign for all rows.
    for k in range(8):
        signs = {np.sign(r.whitened * want[r.vec_id, k]) for r in got if r.component == k + 1 and abs(r.whitened) > 1e-6}
        assert len(signs) == 1


def test_lengths_are_whitened_on_their_own(spark, tmp_path):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0]), (4, [2.0]), (5, [2.0] * 3)]
    got = found_for(spark, tmp_path, rows)
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in got) == [
        (1, 1, 2, 1), (2, 1, 2, 1), (3, 1, 2, 1), (4, 1, 2, 1)]


def test_whitening_of_nothing(spark, tmp_path):
    assert found_for(spark, tmp_path, []) == []


def test_deviations_beyond_64_bits():
    model = whitening.Whitening(1 << 33, np.array([0]), np.eye(1), np.ones(1), np.ones(1))
    assert whitening.deviations(model, np.array([[1 << 33], [0]])) == [None, 0]
    model = model._replace(rows=3, sums=np.array([5]))
    assert whitening.deviations(model, np.array([[7], [(1 << 62)]])) == [256, None]
