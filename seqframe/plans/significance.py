"""How far chance alone could explain a model's figures, or a model's lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.scores import logits_to_prob
from seqframe.operators.metrics import auc_ks, score_curve
from seqframe.operators.resampling import resampled_metrics
from seqframe.plans.evaluation import MODEL, PROB_SQL, stored_oot_pairs
from seqframe.plans.labels import binary_labels, label_join
from seqframe.session import output_path
from seqframe.sources.sinks import run_once, write_table
from seqframe.sources.tables import read_table

COVERAGE = 0.95
# Standard errors that a difference must exceed to count.
SURE = 1.96


def score_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS of each model on the out-of-time pairs, with a bootstrap interval over applications."""
    pairs = stored_oot_pairs(spark, data_dir)
    tails = [(1 - COVERAGE) / 2, (1 + COVERAGE) / 2]
    limits = resampled_metrics(pairs, *MODEL, "apply_no").groupBy(*MODEL).agg(
        *[F.percentile(m, F.array(*map(F.lit, tails))).alias(m + "_limits") for m in ("auc", "ks")])
    found = auc_ks(pairs, MODEL).join(limits, MODEL)
    metrics = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(m + "_limits")[0].alias("low"),
                        F.least(F.col(m + "_limits")[1], F.lit(1.0)).alias("high")) for m in ("auc", "ks")]
    return found.select(*MODEL, F.explode(F.array(*metrics)).alias("m")).select(*MODEL, "m.*")


def paired_scores(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Labelled applications with the latest score of every two models that scored them.

    Applications whose outcome rows disagree on the label are left out.
    """
    outcomes = binary_labels(read_table(spark, data_dir, "loan_outcome")).where(
        F.col("apply_time") >= F.to_timestamp(F.lit(cutoff)))
    labels = (outcomes.groupBy(F.col("order_id").alias("apply_no"))
              .agg(F.min("dpd5_ever").alias("label"), F.max("dpd5_ever").alias("other"))
              .where("label = other").drop("other"))
    scores = read_table(spark, data_dir, "score_log").select(
        "apply_no", "model_version", "scored_at", "score_id", logits_to_prob("logits").alias("prob"))
    latest = scores.where(F.col("prob").isNotNull()).groupBy("apply_no", "model_version").agg(
        F.max_by("prob", F.struct("scored_at", "score_id")).alias("prob"))
    # Models are few, so an application's scores fit into one row.
    models = latest.groupBy("apply_no").agg(F.sort_array(F.collect_list(F.struct("model_version", "prob"))).alias("m"))
    pairs = F.flatten(F.transform("m", lambda a, i: F.transform(
        F.slice("m", i + 2, F.size("m")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return labels.join(models, "apply_no").select("apply_no", "label", F.explode(pairs).alias("pair")).select(
        "apply_no", "label", F.col("pair.a.model_version").alias("model_a"), F.col("pair.b.model_version").alias("model_b"),
        F.col("pair.a.prob").alias("a"), F.col("pair.b.prob").alias("b"))


def _with_placements(rows: DataFrame, side: str) -> DataFrame:
    """Add ``place_<side>``: the share of the other class on the right side of each score, ties half."""
    models = ["model_a", "model_b"]
    curve = score_curve(rows, models, side)
    at = F.struct(*models, side)
    places = curve.select(
        at.alias("at"), F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.col("N")).alias("of_positives"),
        (1 - F.try_divide(F.col("cum_pos") - F.col("pos") / 2, F.col("P"))).alias("of_negatives"))
    placed = label_join(places, rows.withColumn("__sf_at", at), "at", "__sf_at")
    return placed.select(*rows.columns, F.when(F.col("label") == 1, F.col("of_positives"))
                         .otherwise(F.col("of_negatives")).alias("place_" + side))


def compare_models(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """AUC of every two models on the applications both scored, and whether one is really better.

    The standard error of the difference comes from how each application is
    placed among those of the other class, so it allows for both models being
    right or wrong about the same ones. With one class only, AUCs are 0.
    """
    folder = run_once(spark, output_path(spark, "compare_models"),
                      lambda f: write_table(paired_scores(spark, data_dir, cutoff), f + "/pairs"))
    placed = _with_placements(_with_placements(spark.read.parquet(folder + "/pairs"), "a"), "b")
    positive, differs = F.col("label") == 1, F.col("place_a") - F.col("place_b")
    spread = [F.try_divide(F.var_samp(F.when(c, differs)), F.count_if(c)) for c in (positive, ~positive)]
    enough = (F.count_if(positive) >= 2) & (F.count_if(~positive) >= 2)
    found = placed.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(positive).alias("positives"),
        *[F.coalesce(F.avg(F.when(positive, F.col("place_" + s))), F.lit(0.0)).alias("auc_" + s) for s in "ab"],
        F.when(enough, F.sqrt(spread[0] + spread[1])).alias("std_error"))
    lead = F.col("auc_a") - F.col("auc_b")
    better = F.when(F.abs(lead) > SURE * F.col("std_error"), F.when(lead > 0, F.col("model_a")).otherwise(F.col("model_b")))
    return found.select("model_a", "model_b", "applications", "positives", "auc_a", "auc_b", lead.alias("difference"),
                        "std_error", better.alias("better"))


# DuckDB statement of ``compare_models``: every positive against every negative.
COMPARE_MODELS_SQL = f"""
WITH outcome AS (
  SELECT order_id AS apply_no, min(dpd5_ever) AS label FROM loan_outcome
  WHERE dpd5_ever IN (0, 1) AND order_id IS NOT NULL AND apply_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY order_id HAVING min(dpd5_ever) = max(dpd5_ever)),
latest AS (
  SELECT apply_no, model_version AS model, arg_max(prob, (scored_at, score_id)) AS prob
  FROM (SELECT *, {PROB_SQL} AS prob FROM score_log) WHERE prob IS NOT NULL GROUP BY ALL),
pair AS (
  SELECT a.model AS model_a, b.model AS model_b, apply_no, label, a.prob AS a, b.prob AS b
  FROM outcome JOIN latest a USING (apply_no) JOIN latest b USING (apply_no) WHERE a.model < b.model),
duel AS (
  SELECT p.model_a, p.model_b, p.apply_no AS pos, n.apply_no AS neg,
         CASE WHEN p.a > n.a THEN 1.0 WHEN p.a = n.a THEN 0.5 ELSE 0 END AS a,
         CASE WHEN p.b > n.b THEN 1.0 WHEN p.b = n.b THEN 0.5 ELSE 0 END AS b
  FROM pair p JOIN pair n ON p.model_a = n.model_a AND p.model_b = n.model_b AND p.label = 1 AND n.label = 0),
pos AS (SELECT model_a, model_b, var_samp(d) / count(*) AS v, count(*) AS n
        FROM (SELECT model_a, model_b, avg(a) - avg(b) AS d FROM duel GROUP BY model_a, model_b, pos) GROUP BY ALL),
neg AS (SELECT model_a, model_b, var_samp(d) / count(*) AS v, count(*) AS n
        FROM (SELECT model_a, model_b, avg(a) - avg(b) AS d FROM duel GROUP BY model_a, model_b, neg) GROUP BY ALL),
auc AS (SELECT model_a, model_b, avg(a) AS auc_a, avg(b) AS auc_b FROM duel GROUP BY ALL),
size AS (SELECT model_a, model_b, count(*) AS applications, count(*) FILTER (WHERE label = 1) AS positives
         FROM pair GROUP BY ALL),
found AS (
  SELECT model_a, model_b, applications, positives, coalesce(auc_a, 0) AS auc_a, coalesce(auc_b, 0) AS auc_b,
         coalesce(auc_a - auc_b, 0) AS difference,
         CASE WHEN pos.n >= 2 AND neg.n >= 2 THEN sqrt(pos.v + neg.v) END AS std_error
  FROM size LEFT JOIN auc USING (model_a, model_b) LEFT JOIN pos USING (model_a, model_b)
  LEFT JOIN neg USING (model_a, model_b))
SELECT *, CASE WHEN abs(difference) > 1.96 * std_error THEN CASE WHEN difference > 0 THEN model_a ELSE model_b END END
          AS better FROM found
"""
