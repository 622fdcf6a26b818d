"""One snapshot per application, and repeat reports over the upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.sources.tables import SOURCE_RANK


def source_rank(col: str = "source"):
    """0 for main, 1 for backfill, 2 for partner, 3 for anything else."""
    expr = F.lit(len(SOURCE_RANK))
    for name, rank in sorted(SOURCE_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(col) == name, F.lit(rank)).otherwise(expr)
    return expr


def latest_per_key(df: DataFrame, key: str = "apply_no", time_col: str = "collected_at",
                   value_col: str = "app_name", source_col: str = "source") -> DataFrame:
    """Keep each key's winning row.

    The winner has the greatest ``time_col`` (null counts as oldest), then the
    earlier source (main, backfill, partner), then the smallest value in code
    point order with null last; exact repeats collapse to one row. The choice
    is a ``min`` over a struct whose leading fields encode that order, which
    Spark aggregates partially on each task, so a key holding a large share of
    the rows is reduced before the shuffle.
    """
    order = F.struct(
        F.col(time_col).isNull().alias("k1"),
        F.coalesce(-F.unix_micros(time_col), F.lit(0)).alias("k2"),
        source_rank(source_col).alias("k3"),
        F.col(value_col).isNull().alias("k4"),
        F.col(value_col).alias(value_col), F.col(time_col).alias(time_col),
        F.col(source_col).alias(source_col))
    best = df.groupBy(key).agg(F.min(order).alias("__sf_best"))
    return best.select(key, *[F.col("__sf_best")[c].alias(c)
                              for c in (time_col, value_col, source_col)])


def repeat_report(df: DataFrame, row_cols: list[str], key: str = "apply_no",
                  value_col: str = "app_name", source_col: str = "source") -> DataFrame:
    """Per source: rows, distinct rows, repeats, keys, multi-list keys, hottest key.

    Raw texts are compared through a SHA-256 fingerprint so the shuffles move
    32 bytes per row instead of whole lists; nulls compare equal.
    """
    fp = F.sha2(F.col(value_col), 256)
    others = [c for c in row_cols if c != value_col]
    rows = (df.select(source_col, *others, fp.alias("__sf_fp"))
            .groupBy(source_col, *others, "__sf_fp").agg(F.count(F.lit(1)).alias("n")))
    per_value = (rows.groupBy(source_col, key, "__sf_fp")
                 .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows")))
    per_key = (per_value.groupBy(source_col, key)
               .agg(F.sum("n").alias("n"), F.sum("distinct_rows").alias("distinct_rows"),
                    F.count(F.lit(1)).alias("lists")))
    return (per_key.groupBy(source_col)
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.sum("distinct_rows").cast("long").alias("distinct_rows"),
                 F.count(F.lit(1)).cast("long").alias("apply_nos"),
                 F.sum(F.when(F.col("lists") >= 2, 1).otherwise(0)).cast("long")
                 .alias("multi_list_apply_nos"),
                 F.max("n").cast("long").alias("max_rows_per_apply_no"))
            .select(source_col, "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "apply_nos", "multi_list_apply_nos", "max_rows_per_apply_no"))
