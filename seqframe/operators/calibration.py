"""Monotone calibration of scores to observed rates.

Scores are grouped by arithmetic on their log odds, which leaves about two
thousand buckets per model at any input size; neighbouring buckets whose rates
fall are then pooled. Looking up a bucket calibrates a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per unit of log odds: scores in one differ by 2 % at most.
RESOLUTION = 50
LEAST = 1e-9


def odds_bucket(prob: Column) -> Column:
    """Bucket of a probability; never falls as the probability rises."""
    p = F.least(F.greatest(prob, F.lit(LEAST)), F.lit(1 - LEAST))
    return F.floor(F.log(p / (1 - p)) * RESOLUTION).cast("int")


def pooled_rates(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-falling rates closest to the observed ones (pool adjacent violators)."""
    pools: list[list[float]] = []
    for n, pos in zip(rows, positives):
        pools.append([n, pos, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([pos / n for n, pos, _ in pools], [size for *_, size in pools])


def fit_calibration(pairs: DataFrame, group_col: str, score_col: str = "prob",
                    label_col: str = "label") -> DataFrame:
    """``group_col``, ``bucket`` and ``calibrated``, for every bucket of each group with pairs.

    Buckets without pairs lie on the line between their neighbours.
    """
    counts = pairs.groupBy(group_col, odds_bucket(F.col(score_col)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col).cast("double")).alias("positives"))
    edge = int(np.ceil(np.log((1 - LEAST) / LEAST) * RESOLUTION)) + 1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bucket")
        rates = pooled_rates(group["n"].to_numpy(), group["positives"].to_numpy())
        buckets = np.arange(-edge, edge + 1)
        return pd.DataFrame({group_col: group[group_col].iloc[0], "bucket": buckets,
                             "calibrated": np.interp(buckets, group["bucket"], rates)})

    kind = pairs.schema[group_col].dataType.simpleString()
    return counts.groupBy(group_col).applyInPandas(fit, f"{group_col} {kind}, bucket int, calibrated double")
