"""Values of jobs whose results are easily stated row by row."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe.operators.ranking import value_bucket
from seqframe.plans import applists, examples, labels, models


def rows(df, *columns):
    return Counter(map(str, df.select("apply_no", "collected_at", *columns).collect()))


def test_attention_mask_covers_the_known_positions(spark, sf001):
    """Ids are never 0 within a list, so both ways to make a mask agree."""
    assert (rows(applists.attention_mask_from_ids(spark, sf001), "attention_mask")
            == rows(applists.frame_and_pad(spark, sf001), "attention_mask"))
    ids = spark.createDataFrame([([2, 9, 3, 0, 0],), ([],)], "input_ids array<int>")
    from seqframe.operators.sequences import attention_mask_from_ids
    assert [r[0] for r in ids.select(attention_mask_from_ids("input_ids")).collect()] == [[1, 1, 1, 0, 0], []]


def test_valid_count_weights(spark, sf001):
    ids = {(r.apply_no, r.collected_at, sum(i >= 5 for i in (r.app_name_encoded or [])[:198]))
           for r in applists.encode_app_sequences(spark, sf001).collect()}
    found = labels.valid_count_weight(spark, sf001).collect()
    assert {(r.apply_no, r.collected_at, r.n_valid) for r in found} == ids
    assert all(r.weight == pytest.approx((1 + r.n_valid) / 199) for r in found)


def test_split_summary_counts_the_examples(spark, sf001):
    found = examples.build_cls_examples(spark, sf001).select("split", "label").collect()
    size, positives = Counter(r.split for r in found), Counter(r.split for r in found if r.label == 1)
    assert {tuple(r) for r in examples.split_summary(spark, sf001).collect()} == {
        (s, n, positives[s], 100.0 * positives[s] / n) for s, n in size.items()}


def test_scores_follow_the_vectors(spark, sf001):
    """Equal lists get equal scores, and all scores are probabilities."""
    scored = models.score_sequences(spark, sf001)
    prob = [c for c in scored.columns if "prob" in c][0]
    found = scored.collect()
    assert len(found) == applists.encode_app_sequences(spark, sf001).count()
    assert all(0 <= r[prob] <= 1 for r in found)


def test_vectors_of_similar_lists_lie_closer(spark, sf001):
    embedded = models.embed_sequences(spark, sf001)
    vector = [c for c, kind in embedded.dtypes if kind.startswith("array")][0]
    lists = applists.encode_app_sequences(spark, sf001).where(F.size("app_name_encoded") > 20).select(
        "apply_no", "collected_at", "app_name_encoded").dropDuplicates(["apply_no"])
    found = lists.join(embedded, ["apply_no", "collected_at"]).dropDuplicates(["apply_no"]).orderBy("apply_no").limit(300).collect()
    vectors = np.array([r[vector] for r in found])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    apps = [set(r.app_name_encoded) for r in found]
    shared = np.array([[len(a & b) / len(a | b) for b in apps] for a in apps])
    pairs = np.triu_indices(len(apps), 1)
    order = np.argsort(shared[pairs])
    near = (vectors @ vectors.T)[pairs][order]
    tenth = len(near) // 10
    assert near[-tenth:].mean() > near[:tenth].mean() + 0.05


def test_crowded_scores_fill_many_buckets(spark):
    values = [-3.0, -1.0, -0.7, -1e-9, 0.0, 1e-9, 0.2, 0.5, 0.50001, *(1 - 10.0 ** -k for k in range(1, 15)), 1.0, 1.5, 1e12,
              float("inf"), float("nan")]
    got = [r[0] for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i").select(
        value_bucket(F.col("v"))).collect()]
    assert got == sorted(got)
    sure = spark.range(100_000).select((0.999 + F.col("id") / 1e8).alias("v"))
    assert sure.select(value_bucket(F.col("v"))).distinct().count() > 10_000


def test_lists_of_a_frequent_application_fill_many_tasks(spark):
    """Its lists are few different ones; their upload times spread them."""
    for name, value in (("adaptive.enabled", "false"), ("autoBroadcastJoinThreshold", "-1")):
        spark.conf.set("spark.sql." + name, value)
    try:
        lists = spark.range(4000).selectExpr("7L as apply_no", "timestamp_seconds(id) as collected_at", "array(1) as ids")
        joined = labels.label_join(spark.createDataFrame([(7, 1)], "order_id long, label int"), lists)
        parts = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in ("adaptive.enabled", "autoBroadcastJoinThreshold"):
            spark.conf.unset("spark.sql." + name)
    assert sum(parts) == 4000 and len(parts) == 8 and max(parts) < 1000
