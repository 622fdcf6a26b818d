"""Score columns: logits to probabilities, predictions and log loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqframe import config


def _has_nan(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.isnan(x))


def logits_to_prob(logits: str | Column) -> Column:
    """Positive-class probability of a logged score, in double precision.

    Two logits ``[z0, z1]`` give the softmax share of class 1,
    ``1 / (1 + exp(z0 - z1))``; a single value is already a probability and
    passes through. Null arrays, other lengths and any NaN give null.
    """
    c = F.col(logits) if isinstance(logits, str) else logits
    z0 = c.getItem(0).cast("double")
    z1 = c.getItem(1).cast("double")
    return (F.when(c.isNull() | _has_nan(c), F.lit(None).cast("double"))
            .when(F.size(c) == 2, F.lit(1.0) / (F.lit(1.0) + F.exp(z0 - z1)))
            .when(F.size(c) == 1, z0)
            .otherwise(F.lit(None).cast("double")))


def predict(prob: str | Column, threshold: float = config.DECISION_THRESHOLD) -> Column:
    """1 when the probability is strictly above the threshold, else 0; null stays null."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return F.when(p.isNull(), F.lit(None).cast("int")).otherwise((p > threshold).cast("int"))


def two_logit_loss(logits: str | Column, label: str | Column) -> Column:
    """Cross-entropy ``ln(exp(z0) + exp(z1)) - z_label`` with a stable log-sum-exp."""
    c = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    z0 = c.getItem(0).cast("double")
    z1 = c.getItem(1).cast("double")
    m = F.greatest(z0, z1)
    lse = m + F.log(F.exp(z0 - m) + F.exp(z1 - m))
    return lse - F.when(y == 1, z1).otherwise(z0)


def is_two_logits(logits: str | Column) -> Column:
    c = F.col(logits) if isinstance(logits, str) else logits
    return c.isNotNull() & (F.size(c) == 2) & ~_has_nan(c)
