"""Backtest of the risk classifier: retrain for every month on earlier months only.

Run standalone::

    python -m seqframe.plans.backtest --data-dir IN [--label-col dpd5_ever] [--no-sample-weight]
"""

from __future__ import annotations

import argparse
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators import metrics as M
from seqframe.plans.applists import app_vocab
from seqframe.plans.examples import build_cls_examples
from seqframe.plans.labels import count_weight, year_weight
from seqframe.session import build_session, output_path
from seqframe.sources.sinks import run_once, write_table

# Months trained side by side.
PARALLEL = 4
SCORES = "order_id long, month date, label int, prob double"


def _featured(examples: DataFrame, vocab_size: int) -> DataFrame:
    """Add ``features``: which apps are there, and how many known and unknown ones."""
    known = F.filter("input_ids", lambda x: x >= config.FIRST_APP_ID)
    unknown = F.filter("input_ids", lambda x: x == config.UNK_ID)
    rows = examples.withColumns({
        "apps": F.transform(known, lambda x: x.cast("string")), "n_known": F.size(known),
        "log_known": F.log1p(F.size(known)), "log_unknown": F.log1p(F.size(unknown))})
    apps = CountVectorizerModel.from_vocabulary([str(i) for i in range(vocab_size)], "apps", "app_set")
    return PipelineModel([apps.setBinary(True), VectorAssembler(
        inputCols=["app_set", "log_known", "log_unknown"], outputCol="features")]).transform(rows)


def run_backtest(spark: SparkSession, data_dir: str, output_dir: str, label_col: str = config.LABEL_COL,
                 use_sample_weight: bool = True) -> None:
    """Write ``scores`` and a ``report`` per month into the new folder ``output_dir``."""
    examples = build_cls_examples(spark, data_dir, label_col=label_col).select(
        "order_id", "apply_time", F.trunc("apply_time", "month").alias("month"), "input_ids", "label")
    months = sorted(r.month for r in examples.select("month").distinct().collect())
    rows = _featured(examples, app_vocab(spark, data_dir).count())
    learner = LogisticRegression(weightCol="weight", regParam=0.05, maxIter=25, family="binomial")

    def one_month(month) -> tuple:
        weight = count_weight(F.col("n_known")) * year_weight("apply_time", str(month))
        train = rows.where(F.col("month") < F.lit(month)).withColumn(
            "weight", weight if use_sample_weight else F.lit(1.0))
        model = learner.fit(train.select("features", "label", "weight"))

        def with_prob(df: DataFrame) -> DataFrame:
            return model.transform(df).withColumn("prob", vector_to_array("probability")[1])

        write_table(with_prob(rows.where(F.col("month") == F.lit(month))).select("order_id", "label", "prob"),
                    f"{output_dir}/scores/month={month}")
        hit = F.when(F.col("label") == 1, F.col("prob")).otherwise(1 - F.col("prob"))
        losses = with_prob(train).select("weight", F.lit(1).alias("all"),
                                         (-F.log(F.greatest(hit, F.lit(1e-12)))).alias("loss"))
        return month, M.weighted_log_loss(losses, ["all"], weight_col="weight").first().log_loss

    with ThreadPoolExecutor(PARALLEL) as pool:
        losses = spark.createDataFrame(list(pool.map(one_month, months[1:])), "month date, training_loss double")
    if len(months) < 2:
        write_table(spark.createDataFrame([], SCORES), output_dir + "/scores")
    scores = spark.read.schema(SCORES).parquet(output_dir + "/scores")
    report = M.auc_ks(scores, ["month"]).join(losses, "month")
    write_table(report.coalesce(1), output_dir + "/report")


def backtest_risk_classifier(spark: SparkSession, data_dir: str, label_col: str = config.LABEL_COL,
                             use_sample_weight: bool = True) -> DataFrame:
    """Each application's default probability by a model that knew only earlier months."""
    folder = run_once(spark, output_path(spark, "backtest_risk_classifier"), lambda f: run_backtest(
        spark, data_dir, f, label_col, use_sample_weight))
    return spark.read.schema(SCORES).parquet(folder + "/scores").select("order_id", "month", "label", "prob")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir")
    parser.add_argument("--label-col", default=config.LABEL_COL)
    parser.add_argument("--no-sample-weight", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name="backtest_risk_classifier")
    folder = run_once(spark, args.output_dir or output_path(spark, "backtest_risk_classifier"),
                      lambda f: run_backtest(spark, args.data_dir, f, args.label_col, not args.no_sample_weight))
    report = spark.read.parquet(folder + "/report").orderBy("month")
    print(json.dumps([r.asDict() for r in report.collect()], default=str))


if __name__ == "__main__":
    main()
