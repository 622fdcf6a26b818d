"""Score drift from stored summaries, against the scores themselves."""

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqframe.functions.scores import logits_to_prob
from seqframe.plans import score_drift


def probs_by_month(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/score_log.parquet").select(
        "model_version", F.trunc("scored_at", "month").alias("month"), logits_to_prob("logits").alias("prob"))
    found = defaultdict(list)
    for r in log.where("prob is not null").collect():
        found[r.model_version, r.month].append(r.prob)
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_months_equal_the_scores_within_bounds(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    probs = probs_by_month(spark, data_dir)
    got = score_drift.score_drift_between_months(spark, data_dir).collect()
    assert {(r[0], r[1], r[2]) for r in got} == {(m, a, b) for m, a in probs for n, b in probs if m == n and a < b}
    for r in got:
        expected, actual = (probs[r.model_version, m] for m in (r.expected_month, r.actual_month))
        n = len(expected)
        for i, edge in enumerate(r.edges, 1):
            assert bisect.bisect_left(expected, edge) <= (i / 10 + 0.005) * n + 1
            assert bisect.bisect_right(expected, edge) >= (i / 10 - 0.005) * n - 1
        for shares, values in ((r.expected_shares, expected), (r.actual_shares, actual)):
            at = [0, *[bisect.bisect_left(values, e) for e in r.edges], len(values)]
            assert all(abs(s - (b - a) / len(values)) <= 0.01 for s, a, b in zip(shares, at, at[1:]))
        pairs = [(max(e, 1e-6), max(a, 1e-6)) for e, a in zip(r.expected_shares, r.actual_shares)]
        assert r.psi == pytest.approx(sum((a - e) * math.log(a / e) for e, a in pairs))


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    def add(name, day, size):
        rows = [(i, i, "m", dt.datetime(2026, 1, day, 12), [0.0, i / size]) for i in range(size)]
        spark.createDataFrame(rows, score_drift.SCORE_LOG_SCHEMA).toPandas().to_parquet(
            f"{tmp_path}/score_log.parquet/{name}.parquet", coerce_timestamps="us")

    def counts():
        found = score_drift.score_summaries(spark, str(tmp_path), str(tmp_path / "out"))
        return {r.day.day: r.n for r in found.groupBy("day").agg(
            F.sum(F.kll_sketch_get_n_double("sketch")).alias("n")).collect()}

    (tmp_path / "score_log.parquet").mkdir()
    add("a", 1, 10)
    assert counts() == {1: 10}
    add("b", 2, 20)
    assert counts() == counts() == {1: 10, 2: 20}
    runs = sorted((tmp_path / "out").glob("*/run-*"))
    assert [spark.read.parquet(f"{r}/summary").count() for r in runs] == [1, 1]
    add("a", 3, 30)
    assert counts() == {2: 20, 3: 30}
    # Old scores can go: their summaries stay.
    (tmp_path / "score_log.parquet" / "b.parquet").unlink()
    found = score_drift.score_summaries(spark, str(tmp_path), str(tmp_path / "out"))
    drift = score_drift.score_drift(found, ("2026-01-01", "2026-01-03"), ("2026-01-03", "2026-01-04")).collect()
    assert len(drift) == 1 and drift[0].psi > 0
