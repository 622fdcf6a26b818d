"""Bounded-memory approximations for very large inputs.

* ``heavy_hitters``: Misra-Gries summaries of k counters built per
  partition over Arrow batches and merged by summing; every count is an
  underestimate by at most N / (k + 1), the bound of mergeable summaries.
* ``approx_auc``: scores cut into narrow intervals, narrower still towards
  0 and 1; pairs inside one interval count one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _misra_gries(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        for batch in batches:
            col = batch.column(0)
            if len(col) == 0:
                continue
            vc = pc.value_counts(col.drop_null())
            for value, count in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counters[value] = counters.get(value, 0) + count
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all counters and
                # keep the positive ones: at most k remain.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {t: c - cut for t, c in counters.items() if c > cut}
        if counters:
            yield pa.RecordBatch.from_pydict(
                {"token": list(counters.keys()), "count": list(counters.values())},
                schema=pa.schema([("token", pa.string()), ("count", pa.int64())]))
    return summarize


def heavy_hitters(tokens: DataFrame, column: str = "token", top: int = 100,
                  counters: int = 4000) -> DataFrame:
    """The ``top`` most frequent values with counts within N / (counters + 1)."""
    summaries = tokens.select(F.col(column).alias("token")).mapInArrow(
        _misra_gries(counters), "token string, count long")
    merged = summaries.groupBy("token").agg(F.sum("count").cast("long").alias("count"))
    return merged.orderBy(F.col("count").desc(), F.col("token").asc()).limit(top)


def approx_auc(pairs: DataFrame, group_cols: list[str], score_col: str = "prob",
               label_col: str = "label", buckets: int = 100_000) -> DataFrame:
    """AUC per group from intervals of a score between 0 and 1 (one class gives 0.0).

    An interval is at most ``1 / buckets`` wide, and at most a thousandth of
    the distance to the nearer end, where very sure models put their scores.
    """
    score = F.col(score_col).cast("double")
    # The bounds lie beyond all doubles between 0 and 1, so both ends have intervals of their own.
    log_odds = F.log(F.greatest(score, F.lit(1e-320))) - F.log(F.greatest(1 - score, F.lit(1e-17)))
    binned = pairs.withColumn("__sf_bucket", F.floor(score * buckets + log_odds * 1000))
    per = binned.groupBy(*group_cols, "__sf_bucket").agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"))
    w = Window.partitionBy(*group_cols).orderBy("__sf_bucket")
    cum = per.withColumn("__sf_below", F.coalesce(
        F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("__sf_below") + F.col("neg") / 2.0)).alias("__sf_num"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("__sf_num") / (F.col("P").cast("double") * F.col("N"))).otherwise(F.lit(0.0))
    return agg.select(*group_cols, auc.alias("auc"))
