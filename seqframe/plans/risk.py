"""Which apps go with late payment, what logged scores mean as default rates,
and how applicants fall into groups of similar apps."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import parse_app_lists as parse_lists
from seqframe.functions.scores import logits_to_prob
from seqframe.operators.calibration import fit_calibration, odds_bucket
from seqframe.plans.applists import latest_snapshots
from seqframe.plans.evaluation import scored_pairs
from seqframe.plans.labels import binary_labels
from seqframe.session import output_path
from seqframe.sources.sinks import run_once, write_table
from seqframe.sources.tables import read_table

SEGMENTS = 8
# Apps are hashed to so many dimensions before clustering.
APP_DIMENSIONS = 4096


def latest_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``apply_no`` and the distinct ``apps`` of its latest list ([] for lists without any)."""
    apps = F.array_distinct(F.filter("tokens", lambda t: t.isNotNull()))
    return parse_lists(latest_snapshots(spark, data_dir), status_col=None).select(
        "apply_no", F.coalesce(apps, F.array().cast("array<string>")).alias("apps"))


def labelled_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ``apps`` of each application with its number of ``outcomes``, and of ``late`` ones.

    Outcomes are counted per application first, so repeated ones add to a
    count instead of repeating the list.
    """
    outcomes = binary_labels(read_table(spark, data_dir, "loan_outcome")).groupBy(
        F.col("order_id").alias("apply_no")).agg(
        F.count(F.lit(1)).alias("outcomes"), F.sum("dpd5_ever").alias("late"))
    return latest_apps(spark, data_dir).join(outcomes, "apply_no")


def default_rate_by_app(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Default rate of applicants who have an app, next to that of those who lack it."""
    folder = run_once(spark, output_dir or output_path(spark, "default_rate_by_app"),
                      lambda f: write_table(labelled_apps(spark, data_dir), f + "/labelled"))
    labelled = spark.read.parquet(folder + "/labelled")
    everyone, late = labelled.agg(F.sum("outcomes"), F.sum("late")).first()
    per_app = (labelled.select(F.explode("apps").alias("token"), "outcomes", "late").groupBy("token")
               .agg(F.sum("outcomes").alias("rows"), F.sum("late").alias("positives")))
    return per_app.select(
        "token", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"),
        F.try_divide(F.lit(late) - F.col("positives"), F.lit(everyone) - F.col("rows"))
        .cast("double").alias("other_rate"))


def calibrate_logged_scores(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF,
                            output_dir: str | None = None) -> DataFrame:
    """Every logged score as a realistic default probability.

    Each model is calibrated on outcomes of applications before ``cutoff``;
    one without any gives null. The fitted tables are written.
    """
    pairs = scored_pairs(spark, data_dir, cutoff=None).where(
        F.col("prob").isNotNull() & (F.col("apply_time") < F.to_timestamp(F.lit(cutoff))))
    folder = run_once(spark, output_dir or output_path(spark, "calibrate_logged_scores"),
                      lambda f: write_table(fit_calibration(pairs, "model_version"), f + "/calibration"))
    fitted = spark.read.parquet(folder + "/calibration")
    scores = read_table(spark, data_dir, "score_log").select(
        "score_id", "model_version", logits_to_prob("logits").alias("prob"))
    return (scores.withColumn("bucket", odds_bucket(F.col("prob")))
            .join(fitted, ["model_version", "bucket"], "left")
            .select("score_id", "model_version", "prob",
                    F.when(F.col("prob").isNotNull(), F.col("calibrated")).alias("calibrated_prob")))


def segment_applicants(spark: SparkSession, data_dir: str, segments: int = SEGMENTS, seed: int = config.SEED,
                       output_dir: str | None = None) -> DataFrame:
    """Group applications by the apps of their latest list; null for those without apps.

    Lists are compared by the angle between their app sets, so that long and
    short ones can share a segment.
    """
    folder = run_once(spark, output_dir or output_path(spark, "segment_applicants"),
                      lambda f: write_table(latest_apps(spark, data_dir), f + "/apps"))
    latest = spark.read.parquet(folder + "/apps")
    some = latest.where(F.size("apps") > 0)
    none = latest.where(F.size("apps") == 0).select("apply_no", F.lit(None).cast("int").alias("segment"))
    if some.isEmpty():
        return none
    clusters = Pipeline(stages=[
        HashingTF(inputCol="apps", outputCol="counts", numFeatures=APP_DIMENSIONS, binary=True),
        Normalizer(inputCol="counts", outputCol="features"),
        KMeans(k=segments, seed=seed, predictionCol="segment")]).fit(some)
    return clusters.transform(some).select("apply_no", "segment").unionByName(none)
