"""Intervals and model comparisons against plain statements of them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe.operators import resampling
from seqframe.operators.metrics import auc_ks
from seqframe.plans import significance
from tests.compare import assert_same, duck


def test_draws_follow_the_chances():
    drawn = resampling.draws(np.arange(3000, dtype=np.int64), 1000)
    assert drawn.shape == (3000, 1000)
    assert drawn.mean() == pytest.approx(1, abs=0.01) and drawn.var() == pytest.approx(1, abs=0.01)
    # Neither keys nor resamples depend on each other.
    assert abs(np.corrcoef(drawn[:200])[np.triu_indices(200, 1)]).mean() < 0.04
    assert abs(np.corrcoef(drawn.T[:200])[np.triu_indices(200, 1)]).mean() < 0.04


@pytest.mark.parametrize("slice_rows", [2000, 7])
def test_resamples_equal_repeated_rows(spark, monkeypatch, slice_rows):
    """Each resample's figures are those of the pairs taken as often as they were drawn."""
    monkeypatch.setattr(resampling, "SLICE_ROWS", slice_rows)
    draw = np.random.default_rng(1)
    rows = [(f"m{i % 2}", int(draw.integers(60)), float(draw.choice([0.5, round(draw.random(), 2)])), int(draw.integers(2)))
            for i in range(300)]
    pairs = spark.createDataFrame(rows, "model string, key long, prob double, label int")
    got = resampling.resampled_metrics(pairs, "model", "key", resamples=9).collect()
    hashes = dict(spark.range(60).select("id", F.xxhash64("id")).collect())
    times = dict(zip(hashes, resampling.draws(np.array(list(hashes.values())), 9).tolist()))
    again = spark.createDataFrame([(f"{m} {b}", p, y) for m, k, p, y in rows for b in range(9) for _ in range(times[k][b])],
                                  "model string, prob double, label int")
    want = {r.model: (r.auc, r.ks) for r in auc_ks(again, ["model"]).collect()}
    assert len(got) == len(want) == 18
    for r in got:
        assert (r.auc, r.ks) == pytest.approx(want[f"{r.model} {r.resample}"])


def test_intervals_match_a_plain_bootstrap(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    draw = np.random.default_rng(2)
    pairs = significance.stored_oot_pairs(spark, data_dir).toPandas()
    got = {(r.model_version, r.metric): r for r in significance.score_confidence_intervals(spark, data_dir).collect()}
    for model, rows in pairs.groupby("model_version"):
        rows = rows.sort_values("prob")
        codes, keys = rows["apply_no"].factorize()
        first = np.flatnonzero(np.diff(rows["prob"], prepend=-1))
        auc, ks = [], []
        for _ in range(2000):
            times = np.bincount(draw.integers(len(keys), size=len(keys)), minlength=len(keys))[codes]
            p, n = (np.add.reduceat(times * (rows["label"] == y).to_numpy(), first) for y in (1, 0))
            up = np.cumsum(n)
            auc.append((p * (up - n / 2)).sum() / (p.sum() * n.sum()))
            ks.append(np.abs(np.cumsum(p) / p.sum() - up / n.sum()).max())
        for name, values in (("auc", auc), ("ks", ks)):
            low, high = np.quantile(values, [0.025, 0.975])
            r = got[model, name]
            assert 0 <= r.low <= r.high <= 1
            assert abs(r.low - low) < 0.15 * (high - low) and abs(r.high - high) < 0.15 * (high - low)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_model_comparison_equals_all_duels(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(significance.compare_models(spark, data_dir), duck(data_dir), significance.COMPARE_MODELS_SQL)
