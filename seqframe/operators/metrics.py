"""Evaluation metrics as grouped aggregations: AUC, KS, confusion rates,
quantile edges, bin shares, PSI and score bands.

Every metric takes ``group_cols`` so one pass can report per model, month
or split. Scores are first reduced to one row per (group, distinct score)
with partial aggregation, so heavy ties and hot groups shrink before any
shuffle; cumulative counts then use the bucketed running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators.ranking import exact_quantiles, fixed_table, running_totals


def score_curve(pairs: DataFrame, group_cols: list[str], score_col: str = "prob",
                label_col: str = "label") -> DataFrame:
    """Per group and distinct score: positives, negatives and their running counts
    (scores at or below), plus the group totals P and N."""
    if not group_cols:
        # A data-derived constant key (scores are non-null here), so joins
        # stay hash joins instead of key-less joins.
        keyed = pairs.where(F.col(score_col).isNotNull()).withColumn(
            "__sf_g", F.col(score_col).isNotNull())
        return score_curve(keyed, ["__sf_g"], score_col, label_col).drop("__sf_g")
    per_score = (pairs.groupBy(*group_cols, score_col)
                 .agg(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                      F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg")))
    return (running_totals(per_score, group_cols, score_col, ["pos", "neg"])
            .withColumnsRenamed({"total_pos": "P", "total_neg": "N"}))


def auc_ks(pairs: DataFrame, group_cols: list[str], score_col: str = "prob",
           label_col: str = "label") -> DataFrame:
    """Exact ROC AUC (ties count one half; 0.0 with one class) and KS per group.

    KS is evaluated once per distinct score:
    ``max |cum_pos / (P + 1e-8) - cum_neg / (N + 1e-8)|``.
    """
    curve = score_curve(pairs, group_cols, score_col, label_col)
    eps = config.KS_EPS
    agg = curve.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("__sf_num"),
        F.max(F.abs(F.col("cum_pos") / (F.col("P") + eps)
                    - F.col("cum_neg") / (F.col("N") + eps))).alias("ks"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("__sf_num") / (F.col("P").cast("double") * F.col("N"))).otherwise(F.lit(0.0))
    return agg.select(*group_cols, (F.col("P") + F.col("N")).cast("long").alias("pairs"),
                      F.col("P").cast("long").alias("positives"), auc.alias("auc"),
                      F.col("ks").cast("double").alias("ks"))


def confusion_metrics(pairs: DataFrame, group_cols: list[str], score_col: str = "prob",
                      label_col: str = "label",
                      threshold: float = config.DECISION_THRESHOLD) -> DataFrame:
    """Accuracy, precision, recall and F1 of ``score > threshold`` for class 1.

    A zero denominator gives 0.
    """
    pred = F.col(score_col) > threshold
    y = F.col(label_col) == 1
    agg = pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    acc = ratio(F.col("tp") + F.col("tn"), F.col("n"))
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = agg.select(*group_cols, acc.alias("accuracy"), prec.alias("precision"), rec.alias("recall"))
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def quantile_edges(sample: DataFrame, group_cols: list[str], value_col: str,
                   bins: int = config.PSI_BINS) -> DataFrame:
    """Equal-frequency bin edges of each group's sample, one row per bin.

    Inner edges are exact quantiles with linear interpolation (position
    ``q * (n - 1)`` of the sorted sample); the outer edges are infinite.
    """
    fractions = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(sample, group_cols, value_col, fractions) \
        .withColumnRenamed("quantiles", "__sf_inner")
    full = F.concat(F.array(F.lit(float("-inf"))), F.col("__sf_inner"),
                    F.array(F.lit(float("inf"))))
    return (edges.select(*group_cols, F.col("__sf_inner").alias("inner_edges"),
                         F.posexplode(F.slice(full, 1, bins)).alias("bin", "low"),
                         full.alias("__sf_full"))
            .select(*group_cols, F.col("bin").cast("int").alias("bin"),
                    F.col("low").cast("double").alias("low"),
                    F.element_at("__sf_full", F.col("bin") + 2).cast("double").alias("high"),
                    "inner_edges"))


def inner_edges(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """One fixed row per group with its inner edges, from ``quantile_edges`` output."""
    return fixed_table(edges.where("bin = 0").select(*group_cols, "inner_edges"))


def bin_index(value: str, edges_col: str = "inner_edges"):
    """Bin of a value: the number of inner edges at or below it (edge values go up)."""
    return F.size(F.filter(edges_col, lambda e: e <= F.col(value))).cast("int")


def bin_shares(samples: DataFrame, edges: DataFrame, group_cols: list[str], value_col: str,
               sample_col: str = "sample", sample_names: tuple[str, ...] = ("expected", "actual"),
               bins: int = config.PSI_BINS, floor: float = config.PSI_FLOOR) -> DataFrame:
    """Rows and floored share of every sample in every bin, empty bins included.

    ``samples`` holds (group..., sample, value). Groups missing from
    ``edges`` are dropped; a sample with no rows gives null shares.
    """
    inner = inner_edges(edges, group_cols)
    binned = (samples.join(inner, group_cols, "inner")
              .select(*group_cols, sample_col, bin_index(value_col).alias("bin")))
    counts = binned.groupBy(*group_cols, sample_col, "bin").agg(F.count(F.lit(1)).alias("rows"))
    # From here on there is one row per bin: sizes and shares come from the counts.
    grid = (inner.withColumn(sample_col, F.explode(F.array(*[F.lit(s) for s in sample_names])))
            .select(*group_cols, sample_col, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
                    F.lit(0).cast("long").alias("rows")))
    out = (grid.unionByName(counts.where(F.col(sample_col).isin(*sample_names)))
           .groupBy(*group_cols, sample_col, "bin").agg(F.sum("rows").alias("rows"))
           .withColumn("__sf_size", F.sum("rows").over(Window.partitionBy(*group_cols, sample_col))))
    share = F.when(F.col("__sf_size") == 0, F.lit(None).cast("double")) \
        .otherwise(F.greatest(F.col("rows") / F.col("__sf_size"), F.lit(floor)))
    return out.select(*group_cols, sample_col, "bin", "rows", share.alias("share"))


def psi_from_shares(shares: DataFrame, group_cols: list[str], sample_col: str = "sample",
                    expected: str = "expected", actual: str = "actual") -> DataFrame:
    """``sum((a - e) * ln(a / e))`` per group, for groups with both samples non-empty."""
    def share(sample: str) -> Column:
        return F.max(F.when(F.col(sample_col) == sample, F.col("share")))

    paired = shares.groupBy(*group_cols, "bin").agg(share(expected).alias("e"), share(actual).alias("a"))
    agg = paired.groupBy(*group_cols).agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
        F.count_if(F.col("a").isNull() | F.col("e").isNull()).alias("__sf_missing"))
    return agg.where(F.col("__sf_missing") == 0).select(*group_cols, "psi")


def score_bands(pairs: DataFrame, group_cols: list[str], score_col: str = "prob",
                label_col: str = "label", bins: int = config.PSI_BINS) -> DataFrame:
    """Equal-frequency score bands with counts, bad rate and score range (non-empty bands)."""
    edges = inner_edges(quantile_edges(pairs, group_cols, score_col, bins), group_cols)
    binned = pairs.join(edges, group_cols, "inner").withColumn("bin", bin_index(score_col))
    return (binned.groupBy(*group_cols, "bin")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col(label_col) == 1).alias("positives"),
                 F.min(score_col).cast("double").alias("min_prob"),
                 F.max(score_col).cast("double").alias("max_prob"))
            .select(*group_cols, "bin", "pairs", "positives",
                    (F.col("positives") / F.col("pairs")).alias("positive_rate"),
                    "min_prob", "max_prob"))


def weighted_log_loss(df: DataFrame, group_cols: list[str], loss_col: str = "loss",
                      weight_col: str | None = None) -> DataFrame:
    """Mean loss per group: plain, or ``sum(w * loss) / max(sum(w), 1e-8)`` with weights."""
    if weight_col is None:
        value = F.avg(loss_col)
    else:
        value = F.sum(F.col(weight_col) * F.col(loss_col)) / F.greatest(F.sum(weight_col), F.lit(1e-8))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), value.alias("log_loss"))
