"""Loan-outcome jobs: binary labels, label joins, out-of-time splits,
sample weights and label quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators import sequences as seq
from seqframe.operators.ranking import fixed_table
from seqframe.sources.tables import APP_SOURCES, read_table


def binary_labels(df: DataFrame, label_col: str = config.LABEL_COL) -> DataFrame:
    """Rows whose label is 0 or 1; not-yet-matured (-1), other values and nulls go."""
    return df.where(F.col(label_col).isin(0, 1))


def filter_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows with a 0/1 past-due label, all columns unchanged, repeats kept."""
    return binary_labels(read_table(spark, data_dir, "loan_outcome"))


# No task joins much more than this share of all lists, whatever their keys.
JOIN_PARTS = 10_000


def label_join(labels: DataFrame, lists: DataFrame, left_key: str = "order_id",
               right_key: str = "apply_no") -> DataFrame:
    """Inner equi-join of outcomes to lists; repeated keys multiply, nulls never
    match, and the right key is dropped.

    The lists of a frequent application are dealt over several parts, each of
    which meets a copy of its outcomes.
    """
    lists = lists.where(F.col(right_key).isNotNull())
    per_key = lists.groupBy(F.col(right_key).alias("__sf_key")).agg(F.count(F.lit(1)).alias("n"))
    parts = F.least(F.col("n"), F.ceil(F.col("n") * JOIN_PARTS / F.lit(max(lists.count(), 1)))).cast("int")
    # At most JOIN_PARTS keys hold more than one part's share.
    frequent = fixed_table(per_key.select("__sf_key", parts.alias("__sf_parts")).where("__sf_parts > 1"))

    spread = F.when(F.col("__sf_parts").isNotNull(), F.pmod(F.xxhash64(*lists.columns), F.col("__sf_parts"))
                    .cast("int")).otherwise(0)
    dealt = lists.join(frequent, F.col(right_key) == F.col("__sf_key"), "left").select(
        *lists.columns, spread.alias("__sf_part"))
    copies = labels.join(frequent, F.col(left_key) == F.col("__sf_key"), "left").select(
        *labels.columns, F.explode(F.sequence(F.lit(0), F.coalesce("__sf_parts", F.lit(1)) - 1)).alias("__sf_of"))
    return copies.join(dealt, (F.col(left_key) == F.col(right_key)) & (F.col("__sf_of") == F.col("__sf_part"))).drop(
        right_key, "__sf_of", "__sf_part")


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes attached to the raw main-table lists of the same application."""
    labels = read_table(spark, data_dir, "loan_outcome")
    lists = read_table(spark, data_dir, "applist_main")
    return label_join(labels, lists).select(
        "order_id", "dpd5_ever", "apply_time", "product", "rn", "collected_at", "app_name")


def oot_label(time_col: str, cutoff: str = config.OOT_CUTOFF,
              before: str = "train", after: str = "oot"):
    """'train' before the cutoff (UTC), 'oot' at or after it."""
    return F.when(F.col(time_col) < F.to_timestamp(F.lit(cutoff)), before).otherwise(after)


def with_oot_split(df: DataFrame, time_col: str = "apply_time",
                   cutoff: str = config.OOT_CUTOFF, split_col: str = "split") -> DataFrame:
    """Rows with a time get their split; rows without one are dropped."""
    return df.where(F.col(time_col).isNotNull()).withColumn(split_col, oot_label(time_col, cutoff))


def oot_split(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Every outcome row with an application time, labelled train or oot."""
    return with_oot_split(read_table(spark, data_dir, "loan_outcome"), cutoff=cutoff)


def year_weight(time_col: str, cutoff: str = config.OOT_CUTOFF, decay: float = 0.5):
    """Weight halving with every year before the cutoff year: ``decay ** (Y_cut - Y)``.

    Positive and finite, and never higher for an earlier year.
    """
    cut_year = F.year(F.to_timestamp(F.lit(cutoff)))
    return F.pow(F.lit(decay), F.greatest(cut_year - F.year(time_col), F.lit(0))).cast("double")


def count_weight(n_valid, max_len: int = config.MAX_LEN):
    """Weight growing with the number of known apps, ``(1 + min(n, cap)) / (1 + cap)``
    with ``cap = max_len - 2``; positive, finite and non-decreasing."""
    cap = max_len - 2
    return ((F.least(n_valid, F.lit(cap)) + 1) / F.lit(cap + 1)).cast("double")


def time_weight(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """Training outcomes (0/1 labels before the cutoff) weighted by application year."""
    df = binary_labels(read_table(spark, data_dir, "loan_outcome"))
    df = df.where(F.col("apply_time") < F.to_timestamp(F.lit(cutoff)))
    return df.select("order_id", "apply_time", F.year("apply_time").cast("int").alias("year"),
                     year_weight("apply_time", cutoff).alias("weight"))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose outcome rows carry two or more different labels."""
    df = read_table(spark, data_dir, "loan_outcome").where(F.col("order_id").isNotNull())
    agg = df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("dpd5_ever")).alias("labels"))
    return agg.where(F.size("labels") >= 2).select("order_id", "n_rows", "labels")


def label_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled applications have a list, and how many listed ones a label.

    Outcome rows are grouped by ``order_id`` first; the null group keeps the
    count of rows without a key and, having a null key, never matches a list.
    """
    outcomes = read_table(spark, data_dir, "loan_outcome")
    labelled = outcomes.groupBy(F.col("order_id").alias("key")).agg(
        F.count(F.lit(1)).alias("__sf_rows")).withColumn("labelled", F.lit(True))
    listed = None
    for _, name in APP_SOURCES:
        keys = read_table(spark, data_dir, name).select(F.col("apply_no").alias("key"))
        listed = keys if listed is None else listed.unionByName(keys)
    listed = listed.where(F.col("key").isNotNull()).distinct().withColumn("listed", F.lit(True))
    both = labelled.join(listed, "key", "full_outer")
    has_key = F.col("key").isNotNull()
    return both.agg(
        F.count_if(has_key & F.col("labelled")).cast("long").alias("labelled"),
        F.count_if(has_key & F.col("labelled") & F.col("listed")).cast("long").alias("labelled_listed"),
        F.count_if(has_key & F.col("labelled") & F.col("listed").isNull()).cast("long")
        .alias("labelled_unlisted"),
        F.count_if(F.col("listed")).cast("long").alias("listed"),
        F.count_if(F.col("listed") & F.col("labelled").isNull()).cast("long").alias("listed_unlabelled"),
        F.coalesce(F.sum(F.when(~has_key & F.col("labelled"), F.col("__sf_rows"))), F.lit(0))
        .cast("long").alias("null_order_rows"))


def positive_rate_by_month_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate of matured loans per application month and product."""
    df = binary_labels(read_table(spark, data_dir, "loan_outcome")).where(
        F.col("apply_time").isNotNull())
    return (df.groupBy(F.trunc("apply_time", "month").alias("month"), "product")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("dpd5_ever") == 1).alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("rows")))


def valid_count_weight(spark: SparkSession, data_dir: str,
                       max_len: int = config.MAX_LEN) -> DataFrame:
    """Each encoded list weighted by its number of known apps in the model window."""
    from seqframe.plans.applists import encode_app_sequences
    enc = encode_app_sequences(spark, data_dir)
    n = seq.valid_count(config.OUTPUT_COL, max_len)
    return enc.select("apply_no", "collected_at", n.alias("n_valid"),
                      count_weight(n, max_len).alias("weight"))


# DuckDB statements stating what the jobs above return, over the input
# tables registered as views under their names. Times are compared in UTC.
FILTER_BINARY_LABELS_SQL = """
SELECT order_id, dpd5_ever, apply_time, product FROM loan_outcome WHERE dpd5_ever IN (0, 1)
"""

JOIN_LABELS_SQL = """
SELECT l.order_id, l.dpd5_ever, l.apply_time, l.product, a.rn, a.collected_at, a.app_name
FROM loan_outcome l JOIN applist_main a ON l.order_id = a.apply_no
"""

OOT_SPLIT_SQL = """
SELECT order_id, dpd5_ever, apply_time, product,
       CASE WHEN apply_time < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'train' ELSE 'oot' END AS split
FROM loan_outcome WHERE apply_time IS NOT NULL
"""

TIME_WEIGHT_SQL = """
SELECT order_id, apply_time, CAST(year(apply_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       power(0.5, greatest(2026 - year(apply_time AT TIME ZONE 'UTC'), 0)) AS weight
FROM loan_outcome
WHERE dpd5_ever IN (0, 1) AND apply_time < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

CONFLICTING_LABELS_SQL = """
SELECT order_id, count(*) AS n_rows, list_sort(list_distinct(list(dpd5_ever))) AS labels
FROM loan_outcome WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT dpd5_ever) >= 2
"""

LABEL_JOIN_COVERAGE_SQL = """
WITH lab AS (SELECT DISTINCT order_id AS k FROM loan_outcome WHERE order_id IS NOT NULL),
lst AS (SELECT apply_no AS k FROM applist_main UNION SELECT apply_no FROM applist_backfill
        UNION SELECT apply_no FROM applist_partner)
SELECT (SELECT count(*) FROM lab) AS labelled,
       (SELECT count(*) FROM lab WHERE k IN (SELECT k FROM lst)) AS labelled_listed,
       (SELECT count(*) FROM lab WHERE k NOT IN (SELECT k FROM lst WHERE k IS NOT NULL)) AS labelled_unlisted,
       (SELECT count(*) FROM lst WHERE k IS NOT NULL) AS listed,
       (SELECT count(*) FROM lst WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM lab)) AS listed_unlabelled,
       (SELECT count(*) FROM loan_outcome WHERE order_id IS NULL) AS null_order_rows
"""

POSITIVE_RATE_BY_MONTH_PRODUCT_SQL = """
SELECT CAST(date_trunc('month', apply_time AT TIME ZONE 'UTC') AS DATE) AS month, product,
       count(*) AS rows, count(*) FILTER (WHERE dpd5_ever = 1) AS positives,
       count(*) FILTER (WHERE dpd5_ever = 1) / count(*) AS positive_rate
FROM loan_outcome WHERE dpd5_ever IN (0, 1) AND apply_time IS NOT NULL
GROUP BY ALL
"""
