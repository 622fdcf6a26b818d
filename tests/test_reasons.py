"""What each app adds to a risk score."""

import math
import os

import pytest
from pyspark.sql import functions as F

from seqframe.operators.metrics import auc_ks
from seqframe.plans import reasons
from seqframe.plans.labels import binary_labels


def test_contributions_of_made_up_applicants(spark):
    """An app of late payers adds to the score, one of punctual payers lowers it."""
    rows = [(["lender", "chat"], 1.0, 40.0), (["chat"], 0.0, 40.0), (["bank", "chat"], 0.0, 40.0), ([], 1.0, 5.0)]
    base, found = reasons.fit_contributions(spark.createDataFrame(rows, "apps array<string>, label double, weight double"))
    by_app = dict(map(tuple, found.collect()))
    assert by_app["lender"] > 0.5 > 0 > by_app["bank"]
    people = spark.createDataFrame([(1, ["bank", "new", "lender", "also new"]), (2, [])], "apply_no long, apps array<string>")
    got = {r.apply_no: r for r in reasons.explained_scores(people, base, found).collect()}
    assert got[1].apps == ["lender", "also new", "new", "bank"]
    assert got[1].contributions == [by_app["lender"], 0, 0, by_app["bank"]]
    assert got[1].prob == pytest.approx(1 / (1 + math.exp(-base - by_app["lender"] - by_app["bank"])))
    assert (got[2].apps, got[2].contributions) == ([], [])
    assert got[2].prob == pytest.approx(1 / (1 + math.exp(-base)))


def test_one_label_explains_nothing(spark):
    one = spark.createDataFrame([(["a"], 1.0, 1.0)], "apps array<string>, label double, weight double")
    for examples in (one, one.limit(0)):
        base, found = reasons.fit_contributions(examples)
        assert base == 0 and found.count() == 0


def test_scores_separate_later_applications(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = reasons.explain_risk_scores(spark, data_dir)
    labels = binary_labels(spark.read.parquet(f"{data_dir}/loan_outcome.parquet")).where("apply_time >= '2026-03-01'")
    pairs = labels.join(scores, F.col("order_id") == F.col("apply_no")).select("prob", F.col("dpd5_ever").alias("label"))
    assert auc_ks(pairs.withColumn("all", F.lit(1)), ["all"]).first().auc >= 0.6
