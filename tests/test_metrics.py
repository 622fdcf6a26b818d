"""Metric operators on hand-worked cases."""

import math

import pytest

from seqframe.functions.scores import two_logit_loss
from seqframe.operators import metrics as M
from seqframe.operators.approx import approx_auc, heavy_hitters


def _pairs(spark, probs, labels):
    return spark.createDataFrame([("m", float(p), int(y)) for p, y in zip(probs, labels)],
                                 "g string, prob double, label int")


@pytest.mark.parametrize("probs,labels,auc,ks,acc,prec,rec,f1", [
    ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], 0.75, 0.5, 0.75, 1.0, 0.5, 0.666667),
    ([0.5, 0.5, 0.5, 0.5], [0, 0, 1, 1], 0.5, 0.0, 0.5, 0.0, 0.0, 0.0),
    ([0.2, 0.9], [0, 0], 0.0, 1.0, 0.5, 0.0, 0.0, 0.0),
])
def test_classification_cases(spark, probs, labels, auc, ks, acc, prec, rec, f1):
    pairs = _pairs(spark, probs, labels)
    r = M.auc_ks(pairs, ["g"]).collect()[0]
    assert math.isclose(r.auc, auc, abs_tol=1e-6) and math.isclose(r.ks, ks, abs_tol=1e-6)
    c = M.confusion_metrics(pairs, ["g"]).collect()[0]
    for got, want in ((c.accuracy, acc), (c.precision, prec), (c.recall, rec), (c.f1, f1)):
        assert math.isclose(got, want, abs_tol=1e-6)
    a = approx_auc(pairs, ["g"]).collect()[0]
    assert math.isclose(a.auc, auc, abs_tol=0.002)


def test_auc_equals_pairwise_definition(spark):
    import random
    rnd = random.Random(5)
    probs = [round(rnd.random(), 2) for _ in range(300)]
    labels = [int(rnd.random() < 0.3) for _ in range(300)]
    pos = [p for p, y in zip(probs, labels) if y == 1]
    neg = [p for p, y in zip(probs, labels) if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = M.auc_ks(_pairs(spark, probs, labels), ["g"]).collect()[0].auc
    assert math.isclose(got, want, abs_tol=1e-9)


@pytest.mark.parametrize("probs", [[1e-9, 2e-9, 1e-7, 3e-6], [1 - 3e-6, 1 - 1e-7, 1 - 2e-9, 1 - 1e-9], [0, 1e-12, 1 - 1e-12, 1]])
def test_approximate_auc_of_very_sure_scores(spark, probs):
    assert approx_auc(_pairs(spark, probs, [0, 1, 0, 1]), ["g"]).first().auc == 0.75


@pytest.mark.parametrize("expected,actual,value", [
    ([1, 2, 3, 4], [1, 2, 3, 4], 0.0),
    ([1, 2, 3, 4], [1, 3, 3, 4], 0.274653),
    ([1, 2, 3, 4], [3, 3, 4, 4], 6.907742),
    ([1, 1, 1, 1], [0, 0, 0, 0], 27.630993),
])
def test_psi_cases(spark, expected, actual, value):
    rows = [("m", "expected", float(x)) for x in expected] + [("m", "actual", float(x)) for x in actual]
    samples = spark.createDataFrame(rows, "g string, sample string, v double")
    edges = M.quantile_edges(samples.where("sample = 'expected'"), ["g"], "v", bins=2)
    shares = M.bin_shares(samples, edges, ["g"], "v", bins=2)
    got = M.psi_from_shares(shares, ["g"]).collect()[0].psi
    assert math.isclose(got, value, abs_tol=1e-5)


def test_log_loss_case(spark):
    df = spark.createDataFrame([([0.0, 0.0], 1), ([0.0, math.log(3)], 1)], "z array<double>, y int")
    got = df.select(two_logit_loss("z", "y").alias("l")).groupBy().avg("l").collect()[0][0]
    assert math.isclose(got, 0.490415, abs_tol=1e-6)


def test_heavy_hitters_bound(spark):
    import random
    rnd = random.Random(1)
    values = [f"t{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "token string").repartition(6)
    got = {r.token: r["count"] for r in heavy_hitters(df, "token", 20, counters=200).collect()}
    from collections import Counter
    exact = Counter(values)
    for t, c in got.items():
        assert 0 <= exact[t] - c <= len(values) / 201


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np

    from seqframe.operators import ranking
    rnd = random.Random(3)
    values = [(g, float(rnd.randint(0, 50))) for g in range(3) for _ in range(rnd.randint(1, 200))]
    df = spark.createDataFrame(values, "g int, v double")
    fractions = [0.1, 0.25, 0.5, 0.9]
    got = {r.g: r.quantiles for r in ranking.exact_quantiles(df, ["g"], "v", fractions).collect()}
    for g, qs in got.items():
        want = np.percentile([v for gg, v in values if gg == g], [q * 100 for q in fractions])
        assert np.allclose(qs, want)


def test_weighted_log_loss_cases(spark):
    df = spark.createDataFrame([("m", [0.0, 0.0], 1, 1.0), ("m", [0.0, math.log(3)], 1, 3.0)],
                               "g string, z array<double>, y int, w double")
    df = df.withColumn("loss", two_logit_loss("z", "y"))
    plain = M.weighted_log_loss(df, ["g"]).collect()[0].log_loss
    weighted = M.weighted_log_loss(df, ["g"], weight_col="w").collect()[0].log_loss
    zero = M.weighted_log_loss(df.withColumn("w", df.w * 0), ["g"], weight_col="w").collect()[0].log_loss
    assert math.isclose(plain, 0.490415, abs_tol=1e-6)
    assert math.isclose(weighted, 0.389048, abs_tol=1e-6)
    assert zero == 0.0
