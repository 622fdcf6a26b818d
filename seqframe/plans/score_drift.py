"""Drift of model scores between any two periods, from stored daily summaries.

A summary is a quantile sketch of one model's scores on one day. Sketches can
be merged, so every period of whole days is compared without reading its
scores again, and new scores only add new sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.scores import logits_to_prob
from seqframe.plans.preprocess import param_key
from seqframe.session import configure, output_path
from seqframe.sources.increments import updated_summary
from seqframe.sources.tables import SCORE_LOG_SCHEMA, table_path

# Entries kept on each level of a sketch: ranks are off by about 0.15 % at most.
SKETCH_SIZE = 2000
# Quantiles that stand for a period's scores when shares are counted.
STEPS = 1000


def daily_scores(scores: DataFrame) -> DataFrame:
    """One sketch per file, model and UTC day of the usable scores."""
    probs = scores.select("path", "model_version", F.to_date("scored_at").alias("day"),
                          logits_to_prob("logits").cast("double").alias("prob"))
    return probs.where(F.col("prob").isNotNull()).groupBy("path", "model_version", "day").agg(
        F.kll_sketch_agg_double("prob", F.lit(SKETCH_SIZE)).alias("sketch"))


def score_summaries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the stored summaries of the score log up to date and read them."""
    configure(spark)
    table = table_path(data_dir, "score_log")
    store = f"{output_dir or output_path(spark, 'score_summaries')}/{param_key(table=table, size=SKETCH_SIZE)}"
    return updated_summary(spark, table, SCORE_LOG_SCHEMA, store, daily_scores)


def compare_periods(expected: DataFrame, actual: DataFrame, bins: int = config.PSI_BINS,
                    floor: float = config.PSI_FLOOR) -> DataFrame:
    """Stability of each model's scores between two periods.

    Both tables have a ``sketch`` per ``model_version``, and columns of their own
    that name the period. The edges are quantiles of the expected scores; a
    score equal to an edge belongs to the bin above it.
    """
    edges = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / bins) for i in range(1, bins)]))
    # Spark reads ranks of constants only, so scores below an edge are counted among evenly spaced quantiles.
    steps = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)]))
    both = expected.withColumn("edges", edges).withColumn("__sf_e", steps).drop("sketch").join(
        actual.withColumn("__sf_a", steps).drop("sketch"), "model_version")

    def shares(values: str) -> Column:
        below = F.transform("edges", lambda e: F.size(F.filter(values, lambda v: v < e)) / STEPS)
        return F.zip_with(F.concat(below, F.array(F.lit(1.0))), F.concat(F.array(F.lit(0.0)), below), lambda a, b: a - b)

    both = both.withColumn("expected_shares", shares("__sf_e")).withColumn("actual_shares", shares("__sf_a"))
    terms = F.zip_with("expected_shares", "actual_shares", lambda e, a: (
        F.greatest(a, F.lit(floor)) - F.greatest(e, F.lit(floor))) * F.log(
        F.greatest(a, F.lit(floor)) / F.greatest(e, F.lit(floor))))
    return both.drop("__sf_e", "__sf_a").withColumn(
        "psi", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))


def _merged(summaries: DataFrame, *period: Column) -> DataFrame:
    return summaries.groupBy("model_version", *period).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def score_drift(summaries: DataFrame, expected: tuple[str, str], actual: tuple[str, str]) -> DataFrame:
    """Compare two periods, each from its first day to before its last, by model."""
    first, second = [_merged(summaries.where((F.col("day") >= a) & (F.col("day") < b))) for a, b in (expected, actual)]
    return compare_periods(first, second)


def score_drift_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores between every two months with scores."""
    months = _merged(score_summaries(spark, data_dir), F.trunc("day", "month").alias("month"))
    pairs = compare_periods(months.withColumnRenamed("month", "expected_month"),
                            months.withColumnRenamed("month", "actual_month"))
    return pairs.where("expected_month < actual_month").select(
        "model_version", "expected_month", "actual_month", "edges", "expected_shares", "actual_shares", "psi")
