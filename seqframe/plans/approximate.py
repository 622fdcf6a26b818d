"""Approximate jobs for quick evaluation of very large inputs in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators.approx import approx_auc, heavy_hitters
from seqframe.plans.preprocess import stored_tokens
from seqframe.plans.evaluation import MODEL, _score_samples, stored_oot_pairs


def approx_top_app_tokens(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """About the ``top`` most frequent app names, each count within 0.00025 of all
    occurrences, from mergeable per-partition summaries."""
    tokens = stored_tokens(spark, data_dir).select(F.explode_outer("tokens").alias("token")) \
        .where(F.col("token").isNotNull())
    return heavy_hitters(tokens, "token", top)


def approx_quantile_edges(spark: SparkSession, data_dir: str, bins: int = config.PSI_BINS,
                          cutoff: str = config.OOT_CUTOFF, accuracy: int = 10000) -> DataFrame:
    """Decile edges of each model's pre-cutoff scores with rank error <= n / accuracy."""
    fractions = [i / bins for i in range(1, bins)]
    expected = _score_samples(spark, data_dir, cutoff).where(F.col("sample") == "expected")
    edges = expected.groupBy(*MODEL).agg(
        F.percentile_approx("prob", fractions, accuracy).alias("__sf_inner"))
    full = F.concat(F.array(F.lit(float("-inf"))), F.col("__sf_inner").cast("array<double>"),
                    F.array(F.lit(float("inf"))))
    return (edges.select(*MODEL, full.alias("__sf_full"))
            .select(*MODEL, "__sf_full", F.posexplode(F.slice("__sf_full", 1, bins)).alias("bin", "low"))
            .select(*MODEL, F.col("bin").cast("int").alias("bin"), F.col("low").cast("double"),
                    F.element_at("__sf_full", F.col("bin") + 2).cast("double").alias("high")))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model on the OOT pairs from score intervals that narrow towards 0 and 1."""
    return approx_auc(stored_oot_pairs(spark, data_dir), MODEL)


def approx_distinct_apps(spark: SparkSession, data_dir: str, log_size: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct app names per upload month (main table).

    ``log_size`` is the sketch's size as a power of two; 16 gives an error of about 0.4 %.
    """
    parsed = stored_tokens(spark, data_dir).where(F.col("source") == "main")
    tokens = parsed.select(F.trunc("collected_at", "month").alias("month"),
                           F.explode_outer("tokens").alias("token"))
    # Sketches leave out empty names, but not their hashes.
    hashed = F.when(F.col("token").isNotNull(), F.xxhash64("token"))
    return tokens.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(log_size))).cast("long").alias("approx_distinct"))
