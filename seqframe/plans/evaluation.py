"""Evaluation jobs over logged scores and loan outcomes.

The out-of-time (OOT) pairs are every logged score joined to every matured
(0/1) outcome of the same application at or after the cutoff; repeats on
either side multiply and pairs without a usable probability are dropped.
All metrics are grouped aggregations over such pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.scores import is_two_logits, logits_to_prob, predict, two_logit_loss
from seqframe.operators import metrics as M
from seqframe.operators.ranking import fixed_table
from seqframe.plans.labels import binary_labels
from seqframe.session import output_path
from seqframe.sources.sinks import reuse_or_run, run_once, write_table
from seqframe.sources.tables import read_table

MODEL = ["model_version"]


def logits_to_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged score as a positive-class probability and a 0.5 prediction."""
    df = read_table(spark, data_dir, "score_log")
    prob = logits_to_prob("logits")
    return df.select("score_id", prob.alias("prob")).withColumn("pred", predict("prob"))


def scored_pairs(spark: SparkSession, data_dir: str, cutoff: str | None = config.OOT_CUTOFF,
                 require_time: bool = True) -> DataFrame:
    """Logged scores joined to matured outcomes of the same application.

    With ``cutoff`` only applications at or after it are kept (the OOT
    pairs); with ``cutoff=None`` every dated application is kept.
    """
    scores = read_table(spark, data_dir, "score_log").select(
        "score_id", "apply_no", "model_version", "scored_at", "logits",
        logits_to_prob("logits").alias("prob"))
    outcomes = binary_labels(read_table(spark, data_dir, "loan_outcome"))
    if require_time or cutoff is not None:
        outcomes = outcomes.where(F.col("apply_time").isNotNull())
    if cutoff is not None:
        outcomes = outcomes.where(F.col("apply_time") >= F.to_timestamp(F.lit(cutoff)))
    outcomes = outcomes.select(F.col("order_id"), F.col("dpd5_ever").alias("label"), "apply_time")
    return scores.join(outcomes, scores["apply_no"] == outcomes["order_id"], "inner").drop("order_id")


def oot_pairs(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """The OOT pairs with a usable probability (joined on the fly)."""
    return scored_pairs(spark, data_dir, cutoff).where(F.col("prob").isNotNull())


def stored_oot_pairs(spark: SparkSession, data_dir: str,
                     cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """The OOT pairs, joined once per input and cutoff and then read back.

    The metric jobs share them: the score-to-outcome join, the expensive
    part at scale, runs once. Reuse is keyed by the cutoff, the code version
    and the size and age of both input tables.
    """
    from seqframe.plans.preprocess import inputs_of, param_key
    key = param_key(data_dir=data_dir, cutoff=cutoff,
                    inputs=inputs_of(spark, data_dir, ("score_log", "loan_outcome")))
    pairs = oot_pairs(spark, data_dir, cutoff).select(
        "score_id", "apply_no", "model_version", "prob", "label")
    folder = reuse_or_run(spark, output_path(spark, "oot_pairs", key),
                          lambda f: write_table(pairs, f + "/pairs"))
    return spark.read.parquet(folder + "/pairs")


def evaluate_logged_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """AUC and KS per model on the OOT pairs; the pairs are written with their keys."""
    pairs = oot_pairs(spark, data_dir, cutoff).select(
        "score_id", "apply_no", "model_version", "prob", "label")
    folder = run_once(spark, output_dir or output_path(spark, "evaluate_logged_scores"),
                      lambda f: write_table(pairs, f + "/oot_pairs"))
    saved = spark.read.parquet(folder + "/oot_pairs")
    return M.auc_ks(saved, MODEL).select("model_version", "pairs", "positives", "auc", "ks")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model on the OOT pairs."""
    return M.auc_ks(stored_oot_pairs(spark, data_dir), MODEL).select("model_version", "auc")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS separation per model on the OOT pairs."""
    return M.auc_ks(stored_oot_pairs(spark, data_dir), MODEL).select("model_version", "ks")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of 0.5-threshold predictions per model."""
    return M.confusion_metrics(stored_oot_pairs(spark, data_dir), MODEL)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest OOT AUC (ties to the smallest name)."""
    auc = M.auc_ks(stored_oot_pairs(spark, data_dir), MODEL).select("model_version", "auc")
    return auc.orderBy(F.col("auc").desc(), F.col("model_version").asc()).limit(1)


def metrics_by_model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS per model and application month over all matured pairs."""
    pairs = scored_pairs(spark, data_dir, cutoff=None).where(F.col("prob").isNotNull())
    pairs = pairs.withColumn("month", F.trunc("apply_time", "month"))
    return M.auc_ks(pairs, ["model_version", "month"]).select(
        "model_version", "month", "pairs", "positives", "auc", "ks")


def log_loss_by_model(spark: SparkSession, data_dir: str,
                      cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Mean two-logit cross-entropy per model and period (train / oot)."""
    pairs = scored_pairs(spark, data_dir, cutoff=None).where(is_two_logits("logits"))
    period = F.when(F.col("apply_time") < F.to_timestamp(F.lit(cutoff)), "train").otherwise("oot")
    return (pairs.select("model_version", period.alias("period"),
                         two_logit_loss("logits", "label").alias("loss"))
            .groupBy("model_version", "period")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("loss").alias("log_loss")))


def _score_samples(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    df = read_table(spark, data_dir, "score_log")
    prob = logits_to_prob("logits")
    sample = F.when(F.col("scored_at") < F.to_timestamp(F.lit(cutoff)), "expected").otherwise("actual")
    return (df.select("model_version", sample.alias("sample"), prob.alias("prob"))
            .where(F.col("prob").isNotNull()))


def _expected_edges(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    samples = _score_samples(spark, data_dir, cutoff)
    return M.quantile_edges(samples.where(F.col("sample") == "expected"), MODEL, "prob")


def quantile_edges(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Decile edges of each model's pre-cutoff score sample."""
    return _expected_edges(spark, data_dir, cutoff).select("model_version", "bin", "low", "high")


def bin_shares(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Floored share of the expected and actual samples in each decile bin."""
    samples = _score_samples(spark, data_dir, cutoff)
    edges = _expected_edges(spark, data_dir, cutoff)
    return M.bin_shares(samples, edges, MODEL, "prob")


def psi(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Population stability index of each model's scores, before vs after the cutoff."""
    shares = bin_shares(spark, data_dir, cutoff)
    return M.psi_from_shares(shares, MODEL)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency score bands per model on the OOT pairs."""
    return M.score_bands(stored_oot_pairs(spark, data_dir), MODEL)


def score_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's score PSI in every month against its first month in service."""
    df = read_table(spark, data_dir, "score_log")
    scores = (df.select("model_version", F.trunc("scored_at", "month").alias("month"),
                        logits_to_prob("logits").alias("prob"))
              .where(F.col("prob").isNotNull()))
    first = fixed_table(scores.groupBy("model_version").agg(F.min("month").alias("__sf_first")))
    tagged = scores.join(first, MODEL, "inner")
    expected = tagged.where(F.col("month") == F.col("__sf_first")).withColumn("sample", F.lit("expected"))
    later = tagged.where(F.col("month") > F.col("__sf_first")).withColumn("sample", F.lit("actual"))
    edges = fixed_table(M.quantile_edges(expected, MODEL, "prob"))
    # Expected shares once per model; actual shares per model and month.
    exp_shares = M.bin_shares(expected, edges, MODEL, "prob", sample_names=("expected",))
    months = later.select("model_version", "month").distinct()
    act_shares = M.bin_shares(later, edges.join(months, MODEL, "inner"),
                              ["model_version", "month"], "prob", sample_names=("actual",))
    joined = act_shares.select("model_version", "month", "bin", F.col("share").alias("a")).join(
        exp_shares.select("model_version", "bin", F.col("share").alias("e")), [*MODEL, "bin"])
    value = joined.groupBy("model_version", "month").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))
    sizes = later.groupBy("model_version", "month").agg(F.count(F.lit(1)).alias("rows"))
    return value.join(sizes, ["model_version", "month"], "inner").select(
        "model_version", "month", "rows", "psi")


# DuckDB statements stating what the jobs above return, over the input
# tables registered as views under their names. Times are compared in UTC.
PROB_SQL = """CASE WHEN logits IS NULL OR len(list_filter(logits, lambda x: isnan(x))) > 0 THEN NULL
     WHEN len(logits) = 2 THEN 1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE)))
     WHEN len(logits) = 1 THEN CAST(logits[1] AS DOUBLE) END"""

LOGITS_TO_PROBS_SQL = f"""
SELECT score_id, prob, CAST(prob > 0.5 AS INTEGER) AS pred
FROM (SELECT score_id, {PROB_SQL} AS prob FROM score_log)
"""

_PAIRS_SQL = f"""
pairs AS (
  SELECT s.score_id, s.apply_no, s.model_version, {PROB_SQL.replace('logits', 's.logits')} AS prob,
         l.dpd5_ever AS label, l.apply_time
  FROM score_log s JOIN loan_outcome l ON l.order_id = s.apply_no
  WHERE l.dpd5_ever IN (0, 1) AND l.apply_time IS NOT NULL
)"""

_CURVE_SQL = """
per AS (SELECT {g}, prob, sum(label) AS pos, sum(1 - label) AS neg FROM p GROUP BY ALL),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY {g}) AS tp, sum(neg) OVER (PARTITION BY {g}) AS tn
  FROM per WINDOW w AS (PARTITION BY {g} ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT {g}, CAST(max(tp) + max(tn) AS BIGINT) AS pairs, CAST(max(tp) AS BIGINT) AS positives,
         CASE WHEN max(tp) > 0 AND max(tn) > 0
              THEN sum(pos * (cum_neg - neg + neg / 2.0)) / (max(tp) * max(tn)) ELSE 0.0 END AS auc,
         max(abs(cum_pos / (tp + 1e-8) - cum_neg / (tn + 1e-8))) AS ks
  FROM cum GROUP BY ALL
)"""

_OOT = ("p AS (SELECT * FROM pairs WHERE prob IS NOT NULL "
        "AND apply_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00')")

EVALUATE_LOGGED_SCORES_SQL = (f"WITH {_PAIRS_SQL}, {_OOT}, {_CURVE_SQL.format(g='model_version')} "
                              "SELECT model_version, pairs, positives, auc, ks FROM m")
ROC_AUC_SQL = (f"WITH {_PAIRS_SQL}, {_OOT}, {_CURVE_SQL.format(g='model_version')} "
               "SELECT model_version, auc FROM m")
KS_STATISTIC_SQL = (f"WITH {_PAIRS_SQL}, {_OOT}, {_CURVE_SQL.format(g='model_version')} "
                    "SELECT model_version, ks FROM m")
SELECT_BEST_MODEL_SQL = (f"WITH {_PAIRS_SQL}, {_OOT}, {_CURVE_SQL.format(g='model_version')} "
                         "SELECT model_version, auc FROM m ORDER BY auc DESC, model_version LIMIT 1")
METRICS_BY_MODEL_MONTH_SQL = (
    f"WITH {_PAIRS_SQL}, p AS (SELECT * EXCLUDE (apply_time), "
    "CAST(date_trunc('month', apply_time AT TIME ZONE 'UTC') AS DATE) AS month "
    "FROM pairs WHERE prob IS NOT NULL), "
    f"{_CURVE_SQL.format(g='model_version, month')} "
    "SELECT model_version, month, pairs, positives, auc, ks FROM m")

CLASSIFICATION_METRICS_SQL = f"""
WITH {_PAIRS_SQL}, {_OOT},
c AS (SELECT model_version, count(*) AS n,
        count(*) FILTER (WHERE prob > 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE prob > 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE prob <= 0.5 AND label = 1) AS fn,
        count(*) FILTER (WHERE prob <= 0.5 AND label = 0) AS tn FROM p GROUP BY ALL),
r AS (SELECT model_version, (tp + tn) / n AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT model_version, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM r
"""

LOG_LOSS_BY_MODEL_SQL = """
WITH p AS (
  SELECT s.model_version,
         CASE WHEN l.apply_time < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'train' ELSE 'oot' END AS period,
         CAST(s.logits[1] AS DOUBLE) AS z0, CAST(s.logits[2] AS DOUBLE) AS z1, l.dpd5_ever AS label
  FROM score_log s JOIN loan_outcome l ON l.order_id = s.apply_no
  WHERE l.dpd5_ever IN (0, 1) AND l.apply_time IS NOT NULL AND s.logits IS NOT NULL
    AND len(s.logits) = 2 AND len(list_filter(s.logits, lambda x: isnan(x))) = 0
)
SELECT model_version, period, count(*) AS pairs,
       avg(greatest(z0, z1) + ln(exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1)))
           - CASE WHEN label = 1 THEN z1 ELSE z0 END) AS log_loss
FROM p GROUP BY ALL
"""

_SAMPLES_SQL = f"""
s AS (SELECT model_version,
             CASE WHEN scored_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'expected' ELSE 'actual' END AS sample,
             {PROB_SQL} AS prob FROM score_log),
v AS (SELECT * FROM s WHERE prob IS NOT NULL),
e AS (SELECT model_version, quantile_cont(prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
      FROM v WHERE sample = 'expected' GROUP BY ALL)"""

QUANTILE_EDGES_SQL = f"""
WITH {_SAMPLES_SQL},
full_edges AS (SELECT model_version, list_concat([-'infinity'::DOUBLE], inner_edges, ['infinity'::DOUBLE]) AS f FROM e)
SELECT model_version, CAST(b AS INTEGER) AS bin, f[b + 1] AS low, f[b + 2] AS high
FROM full_edges, range(10) t(b)
"""

_SHARES_SQL = f"""
{_SAMPLES_SQL},
binned AS (SELECT v.model_version, v.sample,
                  CAST(len(list_filter(e.inner_edges, lambda x: x <= v.prob)) AS INTEGER) AS bin
           FROM v JOIN e USING (model_version)),
sizes AS (SELECT model_version, sample, count(*) AS n FROM binned GROUP BY ALL),
counts AS (SELECT model_version, sample, bin, count(*) AS rows FROM binned GROUP BY ALL),
grid AS (SELECT model_version, sample, CAST(b AS INTEGER) AS bin
         FROM e, (VALUES ('expected'), ('actual')) t(sample), range(10) r(b)),
shares AS (SELECT g.model_version, g.sample, g.bin, coalesce(c.rows, 0) AS rows,
                  CASE WHEN z.n IS NULL OR z.n = 0 THEN NULL
                       ELSE greatest(coalesce(c.rows, 0) / z.n, 1e-6) END AS share
           FROM grid g LEFT JOIN counts c USING (model_version, sample, bin)
           LEFT JOIN sizes z USING (model_version, sample))"""

BIN_SHARES_SQL = f"WITH {_SHARES_SQL} SELECT model_version, sample, bin, rows, share FROM shares"

PSI_SQL = f"""
WITH {_SHARES_SQL},
j AS (SELECT x.model_version, x.share AS e, y.share AS a FROM shares x JOIN shares y
      ON x.model_version = y.model_version AND x.bin = y.bin AND x.sample = 'expected' AND y.sample = 'actual')
SELECT model_version, sum((a - e) * ln(a / e)) AS psi FROM j GROUP BY ALL
HAVING count(*) FILTER (WHERE a IS NULL OR e IS NULL) = 0
"""

SCORE_DECILES_SQL = f"""
WITH {_PAIRS_SQL}, {_OOT},
e AS (SELECT model_version, quantile_cont(prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
      FROM p GROUP BY ALL),
b AS (SELECT p.model_version, p.prob, p.label,
             CAST(len(list_filter(e.inner_edges, lambda x: x <= p.prob)) AS INTEGER) AS bin
      FROM p JOIN e USING (model_version))
SELECT model_version, bin, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate,
       min(prob) AS min_prob, max(prob) AS max_prob
FROM b GROUP BY ALL
"""

SCORE_PSI_BY_MONTH_SQL = f"""
WITH s AS (SELECT model_version, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  {PROB_SQL} AS prob FROM score_log),
v AS (SELECT * FROM s WHERE prob IS NOT NULL),
f AS (SELECT model_version, min(month) AS first FROM v GROUP BY ALL),
e AS (SELECT v.model_version, quantile_cont(prob, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
      FROM v JOIN f ON v.model_version = f.model_version AND v.month = f.first GROUP BY ALL),
b AS (SELECT v.model_version, v.month, (v.month = f.first) AS is_first,
             CAST(len(list_filter(e.inner_edges, lambda x: x <= v.prob)) AS INTEGER) AS bin
      FROM v JOIN f USING (model_version) JOIN e USING (model_version)),
sizes AS (SELECT model_version, month, count(*) AS n FROM b GROUP BY ALL),
counts AS (SELECT model_version, month, bin, count(*) AS rows FROM b GROUP BY ALL),
grid AS (SELECT z.model_version, z.month, CAST(r.b AS INTEGER) AS bin FROM sizes z, range(10) r(b)),
shares AS (SELECT g.model_version, g.month, g.bin,
                  greatest(coalesce(c.rows, 0) / z.n, 1e-6) AS share
           FROM grid g LEFT JOIN counts c USING (model_version, month, bin) JOIN sizes z USING (model_version, month))
SELECT a.model_version, a.month, max(z.n) AS rows, sum((a.share - x.share) * ln(a.share / x.share)) AS psi
FROM shares a JOIN f ON a.model_version = f.model_version AND a.month > f.first
JOIN shares x ON x.model_version = a.model_version AND x.month = f.first AND x.bin = a.bin
JOIN sizes z ON z.model_version = a.model_version AND z.month = a.month
GROUP BY a.model_version, a.month
"""
