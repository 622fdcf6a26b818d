"""Risk scores that can be explained: what each installed app adds to an applicant's score."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.plans.labels import binary_labels
from seqframe.plans.risk import latest_apps
from seqframe.session import output_path
from seqframe.sources.sinks import run_once, write_table
from seqframe.sources.tables import read_table

PENALTY = 0.05


def fit_contributions(examples: DataFrame, apps: str = "apps", label: str = "label",
                      weight: str = "weight") -> tuple[float, DataFrame]:
    """The base value, and the ``contribution`` of each app (``token``), to the log odds of the label.

    Fitted on the most frequent apps, at most as many as a vocabulary holds;
    others contribute nothing. With only one label among the examples there is
    nothing to tell apart, and with none no base either: both give zeros.
    """
    schema = "token string, contribution double"
    spark = examples.sparkSession
    examples = examples.where(F.size(apps) > 0)
    if examples.select(label).distinct().count() < 2:
        return 0.0, spark.createDataFrame([], schema)
    # Standardised apps would let rare ones weigh as much as frequent ones.
    counts, model = Pipeline(stages=[
        CountVectorizer(inputCol=apps, outputCol="features", binary=True, vocabSize=config.MAX_VOCAB_SIZE),
        LogisticRegression(labelCol=label, weightCol=weight, regParam=PENALTY, standardization=False,
                           maxIter=100)]).fit(examples).stages
    return float(model.intercept), spark.createDataFrame(
        [(token, float(c)) for token, c in zip(counts.vocabulary, model.coefficients.toArray())], schema)


def explained_scores(applicants: DataFrame, base: float, contributions: DataFrame, key: str = "apply_no",
                     apps: str = "apps") -> DataFrame:
    """``prob`` of each applicant, with its ``apps`` and ``contributions``, largest first."""
    per_app = (applicants.select(key, F.explode_outer(apps).alias("token")).join(contributions, "token", "left")
               .select(key, F.when(F.col("token").isNotNull(), F.struct(
                   (-F.coalesce("contribution", F.lit(0.0))).alias("less"), "token")).alias("app")))
    # collect_list leaves out the null of an applicant without apps.
    ranked = per_app.groupBy(key).agg(F.sort_array(F.collect_list("app")).alias("ranked")).select(
        key, F.col("ranked.token").alias("apps"), F.transform("ranked.less", lambda x: -x).alias("contributions"))
    odds = F.aggregate("contributions", F.lit(0.0), lambda total, x: total + x) + F.lit(base)
    return ranked.select(key, (1 / (1 + F.exp(-odds))).alias("prob"), F.lit(base).alias("base"), "apps",
                         "contributions")


def explain_risk_scores(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF,
                        output_dir: str | None = None) -> DataFrame:
    """Default probability of every application, and what each app of its latest list adds to it.

    Learned from outcomes of applications before ``cutoff``. The base value
    and the contributions are written, so that later scores can be explained
    by the same ones.
    """
    def build(folder: str) -> None:
        write_table(latest_apps(spark, data_dir), folder + "/apps")
        known = binary_labels(read_table(spark, data_dir, "loan_outcome")).where(
            F.col("apply_time") < F.to_timestamp(F.lit(cutoff)))
        # Repeated outcomes add to a weight instead of repeating the list.
        label = F.col("dpd5_ever").cast("double").alias("label")
        outcomes = known.groupBy(F.col("order_id").alias("apply_no"), label).agg(
            F.count(F.lit(1)).cast("double").alias("weight"))
        base, contributions = fit_contributions(spark.read.parquet(folder + "/apps").join(outcomes, "apply_no"))
        write_table(contributions.coalesce(1), folder + "/contributions")
        write_table(spark.createDataFrame([(base,)], "base double").coalesce(1), folder + "/base")

    folder = run_once(spark, output_dir or output_path(spark, "explain_risk_scores"), build)
    return explained_scores(spark.read.parquet(folder + "/apps"), spark.read.parquet(folder + "/base").first().base,
                            spark.read.parquet(folder + "/contributions"))
