"""Bootstrap of AUC and KS: all resamples of a corpus of scores in two passes.

How often a resample draws a key follows from a hash of the key and the
resample's number, so every task draws alike and reruns agree. Scores are cut
into slices in their order. The first pass adds up the draws of each slice;
running totals over the slices then tell the second pass what lies below each
slice, which is all that AUC and KS need from elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe import config
from seqframe.operators.ranking import running_totals

RESAMPLES = 1000
# Rows of a slice: their draws in all resamples fit into a task's memory.
SLICE_ROWS = 2000

# Cumulated chances of being drawn 0, 1, 2, ... times on average once.
_CHANCES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_DRAWS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def draws(hashes: np.ndarray, resamples: int = RESAMPLES) -> np.ndarray:
    """How often each resample (column) draws each key (row, given by its 64-bit hash)."""
    blocks = np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = hashes.view(np.uint64)[:, None] + blocks
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return _DRAWS[bits.view(np.uint16)[:, :resamples]]


def _drawn(table: pa.Table, resamples: int) -> tuple[np.ndarray, np.ndarray]:
    """Draws times repeats: those of positive rows, and those of negative ones."""
    drawn = draws(table["hash"].to_numpy(), resamples) * table["n"].to_numpy()[:, None]
    positive = table["positive"].to_numpy()[:, None]
    return drawn * positive, drawn * ~positive


def _sliced(pairs: DataFrame, group: str, key: str, score: str, label: str) -> DataFrame:
    """Distinct rows with the slice of their score; slices follow the scores and never cut one.

    A score with more rows than a slice holds is a slice of its own (``tied``),
    which is dealt over several parts.
    """
    rows = pairs.groupBy(F.col(group).alias("g"), F.col(score).alias("s"), F.xxhash64(key).alias("hash"),
                         (F.col(label) == 1).alias("positive")).agg(F.count(F.lit(1)).alias("n"))
    order = running_totals(rows.groupBy("g", "s").agg(F.count(F.lit(1)).alias("size")), ["g"], "s", ["size"])
    tied = F.col("size") > SLICE_ROWS
    slices = order.select(
        F.col("g").alias("of"), F.col("s").alias("at"), tied.alias("tied"),
        (2 * F.floor(F.col("cum_size") / SLICE_ROWS) + F.when(tied, 0).otherwise(1)).alias("slice"),
        F.ceil(F.col("size") / SLICE_ROWS).cast("int").alias("parts"))
    part = F.when(F.col("tied"), F.pmod("hash", F.col("parts"))).otherwise(0)
    return rows.join(slices, F.col("g").eqNullSafe(F.col("of")) & (F.col("s") == F.col("at"))).select(
        "g", "s", "hash", "positive", "n", "tied", "slice", part.cast("int").alias("part"))


def resampled_metrics(pairs: DataFrame, group: str, key: str, score: str = "prob", label: str = "label",
                      resamples: int = RESAMPLES) -> DataFrame:
    """``auc`` and ``ks`` of each ``group`` in each ``resample``.

    A resample draws keys, on average as many as there are, and takes all rows
    of a key each time it is drawn. Scores must not be null.
    """
    kind = pairs.schema[group].dataType.simpleString()
    number = pa.array(np.arange(resamples, dtype=np.int32))
    rows = _sliced(pairs, group, key, score, label)

    def add(keys, table):
        positives, negatives = _drawn(table, resamples)
        return pa.table({"g": pa.repeat(keys[0], resamples), "slice": pa.repeat(keys[1], resamples), "resample": number,
                         "p": positives.sum(0), "n": negatives.sum(0)})

    parts = rows.groupBy("g", "slice", "part").applyInArrow(add, f"g {kind}, slice long, resample int, p long, n long")
    sums = parts.groupBy("g", "slice", "resample").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    one = Window.partitionBy("g", "resample")
    below = one.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    places = sums.select("*", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias("below_" + c) for c in "pn"],
                         *[F.sum(c).over(one).alias("all_" + c) for c in "pn"])

    def measure(keys, table, place):
        """Pairs in the right order, ties half, and the widest gap within one slice."""
        place = place.sort_by("resample")
        p, n, below_p, below_n, all_p, all_n = (place[c].to_numpy().astype(float) for c in (
            "p", "n", "below_p", "below_n", "all_p", "all_n"))
        if table.num_rows:
            table = table.sort_by("s")
            scores = table["s"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], scores[1:] != scores[:-1]]))
            p, n = (np.add.reduceat(x, starts, axis=0).astype(float) for x in _drawn(table, resamples))
        else:
            p, n = p[None, :], n[None, :]
        up_p, up_n = below_p + np.cumsum(p, 0), below_n + np.cumsum(n, 0)
        gap = np.abs(up_p / (all_p + config.KS_EPS) - up_n / (all_n + config.KS_EPS)).max(0)
        return pa.table({"g": pa.repeat(keys[0], resamples), "resample": number, "ordered": (p * (up_n - n / 2)).sum(0),
                         "gap": gap, "pairs": all_p * all_n})

    # Frequent scores need no more than their sums, so their rows stay away.
    within = rows.where(~F.col("tied")).groupBy("g", "slice").cogroup(places.groupBy("g", "slice")).applyInArrow(
        measure, f"g {kind}, resample int, ordered double, gap double, pairs double")
    auc = F.when(F.max("pairs") > 0, F.sum("ordered") / F.max("pairs")).otherwise(0.0)
    return within.groupBy(F.col("g").alias(group), "resample").agg(auc.alias("auc"), F.max("gap").alias("ks"))
