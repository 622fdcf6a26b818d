"""Model jobs: held-out accuracy, row coverage and batch invariance."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from seqframe.operators import encoder as enc
from seqframe.operators import metrics as M
from seqframe.plans import applists, examples, models


def test_risk_classifier_held_out(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = models.train_risk_classifier(spark, data_dir)
    oot = examples.build_cls_examples(spark, data_dir).where(F.col("split") == "oot")
    assert Counter(map(tuple, scored.select("order_id", "label").collect())) == \
        Counter(map(tuple, oot.select("order_id", "label").collect()))
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    row = M.auc_ks(scored.withColumn("g", F.col("label").isNotNull()), ["g"]).collect()[0]
    if row.positives >= 100 and row.pairs - row.positives >= 100:
        assert row.auc >= 0.60


def test_embeddings_do_not_depend_on_batching(spark, sf001):
    framed = applists.framed_inputs(applists.encode_app_sequences(spark, sf001))
    emb = models._encoder(spark, sf001)
    a = {(r.apply_no, str(r.collected_at)): r.embedding for r in
         enc.embed(framed, emb, ["apply_no", "collected_at"]).collect()}
    b = {(r.apply_no, str(r.collected_at)): r.embedding for r in
         enc.embed(framed.repartition(3), emb, ["apply_no", "collected_at"]).collect()}
    assert a == b


def test_pooling_memory_does_not_grow_with_the_batch():
    vectors = np.ones((100, 32), np.float32)
    ids = np.full((5000, 200), 7, np.int32)
    tracemalloc.start()
    pooled = enc.pool(ids, np.ones_like(ids), vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (pooled == 1).all() and peak < 50 << 20


def test_neighbours_are_summed_by_distance():
    rows = [[2, 5, 6, 1, 7, 3, 0], [], None, [2, 7, 3], [6, 6, 5]]
    vectors = np.random.default_rng(1).random((2, 9))
    vectors[:, 0] = 0  # Padding has no vector.
    want = np.zeros((2, 9))
    for row in rows:
        words = [x for x in row or [] if x == 1 or x >= 5]
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                if 0 < abs(i - j) <= 2:
                    want[:, a] += vectors[:, b] * (1 - abs(i - j) / 3)
    got = enc._neighbour_sums(pa.array(rows, pa.list_(pa.int32())), vectors, 2)
    assert np.allclose(got, want)


def test_embeddings_are_trained_alike_on_any_number_of_tasks(spark):
    # Apps 5 to 9 are installed together, and so are 10 to 14.
    rng = np.random.default_rng(3)
    rows = [([2, *(rng.permutation(5) + 5 * (1 + i % 2)).tolist(), 3, 0],) for i in range(400)]
    lists = spark.createDataFrame(rows, "ids array<int>")

    def trained(parts):
        *_, last = enc.embeddings_by_pass(lists.repartition(parts), "ids", 15, 4)
        vectors = {r.id: np.array(r.vector) for r in last.collect()}
        return np.array([[vectors[a] @ vectors[b] for b in range(5, 15)] for a in range(5, 15)])

    one, many = trained(1), trained(7)
    assert np.allclose(one, many, atol=1e-3)
    assert one[:5, :5].min() > 0 > one[:5, 5:].max()


def test_very_large_scores_give_finite_losses(spark, sf001):
    model = models._encoder(spark, sf001).value
    valid = examples.build_mlm_examples(spark, sf001).where(F.col("split") == "valid").limit(50)
    large = spark.sparkContext.broadcast(model._replace(vectors=model.vectors * 100))
    losses = [r.loss for r in enc.masked_predictions(valid, large, ["apply_no"]).collect()]
    assert losses and all(math.isfinite(x) and x > -1e-3 for x in losses)


def test_masked_positions_are_scored_by_all_cores(spark, sf001):
    valid = examples.build_mlm_examples(spark, sf001).where(F.col("split") == "valid").coalesce(1)
    preds = enc.masked_predictions(valid, models._encoder(spark, sf001), ["apply_no"])
    assert preds.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_masked_predictions_cover_masked_positions(spark, sf001):
    valid = examples.build_mlm_examples(spark, sf001).where(F.col("split") == "valid")
    selected = valid.select(F.size(F.filter("labels", lambda x: x != -100)).alias("n")) \
        .agg(F.sum("n")).collect()[0][0]
    preds = models.predict_masked_tokens(spark, sf001)
    assert preds.count() == selected
    assert preds.where(F.col("loss").isNull() | (F.col("loss") < 0)).count() == 0


def test_masked_predictions_use_the_context(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    preds = models.predict_masked_tokens(spark, data_dir).cache()
    rows = preds.groupBy("apply_no", "collected_at").agg(F.countDistinct("pred_id").alias("n"))
    assert rows.where("n > 1").count() > 100
    # Always giving each id its share among the masked ones, the best that ignores the list.
    shares = [r["count"] for r in preds.groupBy("label").count().collect()]
    n = sum(shares)
    blind = -sum(c / n * math.log(c / n) for c in shares)
    loss = models.masked_log_loss(spark, data_dir).first()
    assert loss.positions == n and loss.masked_log_loss < 0.9 * blind


def test_classifier_head_and_held_out_report(spark, sf001):
    head = {r.dim: r.coefficient for r in models.fit_classifier_head(spark, sf001).collect()}
    assert sorted(head) == list(range(-1, models.VECTOR_SIZE)) and all(map(math.isfinite, head.values()))
    report = models.evaluate_oot_model(spark, sf001).first()
    oot = examples.build_cls_examples(spark, sf001).where("split = 'oot'")
    assert (report.pairs, report.positives) == (oot.count(), oot.where("label = 1").count())
    assert 0 <= report.auc <= 1 and 0 < report.log_loss < 1
