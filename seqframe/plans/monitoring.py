"""Reports that tell when uploads or a vocabulary start to hurt the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import parse_app_lists as parse_lists
from seqframe.operators import metrics as M
from seqframe.operators.ranking import fixed_table
from seqframe.plans.applists import latest_snapshots
from seqframe.plans.evaluation import stored_oot_pairs
from seqframe.plans.preprocess import stored_tokens
from seqframe.session import output_path
from seqframe.sources.sinks import run_once, write_table


def score_by_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS of each model by parse status of the application's latest list.

    Scored applications without any list have status ``no_list``.
    """
    latest = parse_lists(latest_snapshots(spark, data_dir), status_col="list_status").select(
        "apply_no", "list_status")
    pairs = stored_oot_pairs(spark, data_dir).join(latest, "apply_no", "left").withColumn(
        "list_status", F.coalesce("list_status", F.lit("no_list")))
    return M.auc_ks(pairs, ["model_version", "list_status"])


def vocab_rank_stability(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                         max_vocab_size: int = config.MAX_VOCAB_SIZE,
                         output_dir: str | None = None) -> DataFrame:
    """How far each month's vocabulary has moved from that of the month before.

    Each month's lists alone give its vocabulary. A table with every token's
    occurrences and its rank in both months is written; the report sums it up
    per month, with the share of occurrences that either vocabulary misses.
    """
    lists = (stored_tokens(spark, data_dir).where(F.col("collected_at").isNotNull())
             .select(F.trunc("collected_at", "month").alias("month"), "tokens"))
    in_order = Window.orderBy("month")
    months = fixed_table(lists.select("month").distinct().select(
        "month", F.lag("month").over(in_order).alias("previous_month"),
        F.lead("month").over(in_order).alias("next_month")))

    counted = (lists.select("month", F.explode_outer("tokens").alias("token"))
               .where(F.col("token").isNotNull())
               .groupBy("month", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    by_count = Window.partitionBy("month").orderBy(F.col("occurrences").desc(), "token")

    def build(folder: str) -> None:
        # Both ranks come from the written counts, so the lists are read once.
        write_table(counted, folder + "/counts")
        counts = spark.read.parquet(folder + "/counts")
        ranked = (counts.where((F.col("occurrences") >= min_count) & ~F.col("token").isin(*config.SPECIAL_TOKENS))
                  .withColumn("rank", F.row_number().over(by_count))
                  .where(F.col("rank") <= max_vocab_size - len(config.SPECIAL_TOKENS)))
        before = ranked.join(months, "month").where("next_month is not null").select(
            F.col("next_month").alias("month"), "token", F.col("rank").alias("previous_rank"))
        both = (counts.unionByName(ranked.select("month", "token", "rank"), allowMissingColumns=True)
                .unionByName(before, allowMissingColumns=True)
                .groupBy("month", "token")
                .agg(*[F.max(c).alias(c) for c in ("occurrences", "rank", "previous_rank")]))
        write_table(both, folder + "/ranks")

    folder = run_once(spark, output_dir or output_path(spark, "vocab_rank_stability"), build)

    new, old = F.col("rank").isNotNull(), F.col("previous_rank").isNotNull()
    moved = spark.read.parquet(folder + "/ranks").groupBy("month").agg(
        F.count_if(new & old).alias("kept"), F.count_if(new & ~old).alias("added"),
        F.count_if(~new & old).alias("dropped"),
        F.avg(F.abs(F.col("rank") - F.col("previous_rank"))).alias("mean_rank_shift"),
        F.sum("occurrences").alias("tokens"),
        F.sum(F.when(~old, F.col("occurrences"))).alias("stale"),
        F.sum(F.when(~new, F.col("occurrences"))).alias("own"))
    report = months.where("previous_month is not null").join(moved, "month", "left").fillna(
        0, ["kept", "added", "dropped", "tokens", "stale", "own"])
    return report.select("month", "previous_month", "kept", "added", "dropped", "mean_rank_shift", "tokens",
                         F.try_divide("stale", "tokens").alias("stale_unk_share"),
                         F.try_divide("own", "tokens").alias("own_unk_share"))
