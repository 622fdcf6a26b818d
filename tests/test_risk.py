"""Default rates by app, calibration, segments, vocabulary extension and backtest."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators import metrics as M
from seqframe.operators.calibration import pooled_rates
from seqframe.plans import applists, backtest, evaluation, examples, preprocess, risk
from tests.pyref import parse


def latest_lists(spark, data_dir):
    return {r.apply_no: {t for t in parse(r.app_name)[1] or [] if t is not None}
            for r in applists.latest_app_list(spark, data_dir).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_default_rate_by_app(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    lists = latest_lists(spark, data_dir)
    labels = [(r.order_id, r.dpd5_ever) for r in spark.read.parquet(f"{data_dir}/loan_outcome.parquet").collect()
              if r.dpd5_ever in (0, 1) and r.order_id is not None and r.order_id in lists]
    rows, late = Counter(), Counter()
    for key, label in labels:
        for app in lists[key]:
            rows[app] += 1
            late[app] += label
    everyone, all_late = len(labels), sum(label for _, label in labels)
    got = {r.token: r for r in risk.default_rate_by_app(spark, data_dir).collect()}
    assert got.keys() == rows.keys()
    for app, r in got.items():
        others = everyone - rows[app]
        assert (r.rows, r.positives) == (rows[app], late[app])
        assert r.positive_rate == pytest.approx(late[app] / rows[app])
        assert r.other_rate == (pytest.approx((all_late - late[app]) / others) if others else None)


def test_pooled_rates():
    assert pooled_rates(np.array([1, 1, 2, 4]), np.array([1, 0, 1, 4])).tolist() == [0.5, 0.5, 0.5, 1]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_calibrated_scores(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    scores = risk.calibrate_logged_scores(spark, data_dir).cache()
    assert scores.count() == spark.read.parquet(f"{data_dir}/score_log.parquet").count()
    by_model = defaultdict(list)
    for r in scores.where("calibrated_prob is not null").collect():
        by_model[r.model_version].append((r.prob, r.calibrated_prob))
    for found in by_model.values():
        found.sort()
        assert all(a[1] <= b[1] for a, b in zip(found, found[1:])) and 0 <= found[0][1] and found[-1][1] <= 1
    pairs = evaluation.scored_pairs(spark, data_dir, cutoff=None).where("prob is not null").select(
        "score_id", "label", (F.col("apply_time") < config.OOT_CUTOFF).alias("fitted")).join(scores, "score_id").cache()
    fitted = {r.model_version for r in pairs.where("fitted").select("model_version").distinct().collect()}
    assert by_model.keys() == fitted
    assert scores.where(F.col("model_version").isin(*fitted) & F.col("prob").isNotNull()
                        & F.col("calibrated_prob").isNull()).isEmpty()
    for model in by_model:
        rows = pairs.where(F.col("model_version") == model).toPandas()
        old, new = rows[rows.fitted], rows[~rows.fitted]
        if min(Counter(old.label).get(k, 0) for k in (0, 1)) < 100 or new.label.sum() < 100:
            continue
        assert abs(old.calibrated_prob.mean() - old.label.mean()) < 0.01
        assert ((new.calibrated_prob - new.label) ** 2).mean() <= ((new.prob - new.label) ** 2).mean() + 0.005
        auc = [M.auc_ks(pairs.where(~F.col("fitted") & (F.col("model_version") == model)), ["model_version"], c)
               .first().auc for c in ("prob", "calibrated_prob")]
        assert auc[1] >= auc[0] - 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_hold_similar_apps(spark, data_root, scale):
    lists = latest_lists(spark, f"{data_root}/{scale}")
    segment = {r.apply_no: r.segment for r in risk.segment_applicants(spark, f"{data_root}/{scale}").collect()}
    assert segment.keys() == lists.keys()
    assert all((s is None) == (not lists[k]) and (s is None or 0 <= s < 8) for k, s in segment.items())
    with_apps = sorted((k for k in lists if lists[k]), key=str)[:700]
    alike = {True: [], False: []}
    for a, b in combinations(with_apps, 2):
        alike[segment[a] == segment[b]].append(len(lists[a] & lists[b]) / len(lists[a] | lists[b]))
    if len(with_apps) >= 500:
        assert np.mean(alike[True]) >= 1.2 * np.mean(alike[True] + alike[False])
        assert max(Counter(segment[k] for k in with_apps).values()) <= 0.7 * len(with_apps)


def test_extended_vocabulary_keeps_saved_ids(spark, sf001):
    saved = {r.token: r.id for r in spark.read.parquet(f"{sf001}/saved_vocab.parquet").collect()}
    lists = [(r.apply_no, parse(r.app_name)[1]) for r in applists.union_app_sources(spark, sf001).collect()]
    counts = Counter(t for _, tokens in lists for t in tokens or [] if t is not None and t not in saved)
    new = sorted((t for t in counts if counts[t] >= 2), key=lambda t: (-counts[t], t))[:6]
    ids = saved | {t: max(saved.values()) + 1 + i for i, t in enumerate(new)}
    got = preprocess.extend_vocab_and_encode(spark, sf001, 2, len(saved) + 6)
    want = Counter((k, None if tokens is None else tuple(ids.get(t, 1) for t in tokens)) for k, tokens in lists)
    assert len(new) == 6 and want == Counter(
        (r.apply_no, None if r[2] is None else tuple(r[2])) for r in got.collect())


def test_preprocessing_takes_other_columns_and_keys(spark, sf0001, tmp_path):
    for name in ("applist_main", "applist_backfill", "applist_partner"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").withColumnRenamed("app_name", "raw").write.parquet(
            f"{tmp_path}/in/{name}.parquet")
    paths = preprocess.run_preprocess(spark, f"{tmp_path}/in", f"{tmp_path}/out", 2, input_col="raw", output_col="ids",
                                      sort_key="firstInstallTime", extract_key="versionName", descending=False)
    got = Counter((r.apply_no, str(r.raw)) for r in spark.read.parquet(paths["encoded"]).select("apply_no", "raw", "ids").collect())
    assert got == Counter((r.apply_no, str(parse(r.app_name, "firstInstallTime", "versionName", False)[1]))
                          for r in applists.union_app_sources(spark, sf0001).collect())


def test_backtest_scores_every_later_month(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = backtest.backtest_risk_classifier(spark, data_dir).cache()
    rows = examples.build_cls_examples(spark, data_dir).selectExpr(
        "order_id", "cast(trunc(apply_time, 'month') as date) month", "label").collect()
    first = min(r.month for r in rows)
    assert Counter(map(tuple, scores.drop("prob").collect())) == Counter(tuple(r) for r in rows if r.month > first)
    assert scores.where("prob is null or prob < 0 or prob > 1").isEmpty()
    row = M.auc_ks(scores.where("month >= '2026-01-01'"), []).first()
    assert min(row.positives, row.pairs - row.positives) < 100 or row.auc >= 0.58
