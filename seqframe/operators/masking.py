"""Masked-token corruption of framed sequences, reproducible at any scale.

Each position draws its randomness from a 64-bit hash of (seed, epoch, row
key, position, purpose) instead of a random stream, so a row gets the same
mask on every run, retry and partitioning, and rows with different contents,
positions and epochs get independent draws. Equal rows share a mask unless the
key has a column that tells them apart, such as ``ranking.numbered_copies`` adds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe import config

_MASK53 = np.uint64((1 << 53) - 1)
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _hash_on(hashes: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Hashes that take in one more whole number below 2**31, as one more argument of ``F.xxhash64`` does."""
    one, two, three, five = _PRIMES
    mixed = (hashes + (five + np.uint64(4))) ^ (np.asarray(value, np.uint64) * one)
    mixed = (mixed << np.uint64(23) | mixed >> np.uint64(41)) * two + three
    mixed = (mixed ^ mixed >> np.uint64(33)) * two
    mixed = (mixed ^ mixed >> np.uint64(29)) * three
    return mixed ^ mixed >> np.uint64(32)


def _uniform(hashes: np.ndarray, purpose: int) -> np.ndarray:
    """A uniform draw in [0, 1) for each hash."""
    return (_hash_on(hashes, purpose) & _MASK53) / float(1 << 53)


def _corrupt(ids: pa.Array, framed: pa.Array, row_hash: pa.Array, random_start: int, span: int,
             mlm_prob: float, mask_share: float, random_share: float) -> pa.Array:
    """Corrupted ids and labels of some rows. Padding is most of many rows and is copied as it is."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    inner = np.clip(np.minimum(pc.fill_null(framed, 0).to_numpy(zero_copy_only=False), sizes) - 2, 0, None)
    pos = np.arange(1, inner.sum() + 1) - np.repeat(np.cumsum(inner) - inner, inner)
    hashes = _hash_on(np.repeat(row_hash.to_numpy(zero_copy_only=False).view(np.uint64), inner), pos)
    chosen = np.flatnonzero(_uniform(hashes, 1) < mlm_prob)
    at, hashes = (np.repeat(ends[:-1], inner) + pos)[chosen], hashes[chosen]

    flat = ids.flatten().to_numpy(zero_copy_only=False).copy()
    labels = np.full(len(flat), config.IGNORE_LABEL, np.int32)
    labels[at] = flat[at]
    kind = _uniform(hashes, 2)
    if span > 0:
        other = (kind >= mask_share) & (kind < mask_share + random_share)
        flat[at[other]] = random_start + np.floor(_uniform(hashes[other], 3) * span).astype(np.int32)
    flat[at[kind < mask_share]] = config.MASK_ID
    absent = ids.is_null() if ids.null_count else None
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), pa.array(x), mask=absent) for x in (flat, labels)], ["ids", "labels"])


def mask_tokens(df: DataFrame, vocab_size: int, seed: int = config.SEED,
                mlm_prob: float = config.MLM_PROB, epoch_col: str | None = None,
                ids_col: str = "input_ids", mask_col: str = "attention_mask",
                key_cols: tuple[str, ...] = ("apply_no", "collected_at"),
                random_token_start: int = config.FIRST_APP_ID,
                mask_share: float = config.MASK_SHARE,
                random_share: float = config.RANDOM_SHARE) -> DataFrame:
    """Replace ``ids_col`` by its corrupted copy and add ``labels``.

    Positions holding framed ids (not CLS, SEP or padding) are selected with
    probability ``mlm_prob``; a selected position keeps its id as label and
    becomes [MASK] with probability ``mask_share``, a uniform id in
    ``[random_token_start, vocab_size - 1]`` with ``random_share`` (left as
    it is when that range is empty), and stays otherwise. Other labels are
    -100. The row key is a hash of ``key_cols`` and the framed ids, so equal
    rows get equal masks and nothing depends on row order.
    """
    epoch = f"`{epoch_col}`" if epoch_col else "0"
    key_sql = ", ".join([f"`{c}`" for c in key_cols] + [f"`{ids_col}`"])
    span = vocab_size - random_token_start

    def corrupt(ids: pa.Array, framed: pa.Array, row_hash: pa.Array) -> pa.Array:
        return _corrupt(ids, framed, row_hash, random_token_start, span, mlm_prob, mask_share, random_share)

    udf = F.arrow_udf(corrupt, "ids array<int>, labels array<int>")
    row_hash = F.expr(f"xxhash64({int(seed)}, {epoch}, xxhash64({key_sql}))")
    out = df.withColumn("__sf_m", udf(F.col(ids_col), framed_length(mask_col), row_hash))
    return (out.withColumn("labels", F.col("__sf_m.labels")).withColumn(ids_col, F.col("__sf_m.ids"))
            .select(*df.columns, "labels"))


def framed_length(mask_col: str = "attention_mask"):
    """Framed positions of a right-padded mask: the index of its first 0, or its size."""
    first_pad = F.array_position(F.col(mask_col), 0)
    return F.when(first_pad > 0, first_pad - 1).otherwise(F.size(mask_col))


def mask_rates(df: DataFrame, group_cols: list[str], ids_col: str = "input_ids",
               mask_col: str = "attention_mask", labels_col: str = "labels") -> DataFrame:
    """Examples, selectable, selected, masked, replaced and kept positions per group.

    Selected positions are counted from an exploded (position, input, label)
    view with a plain filter and aggregation, which Spark compiles to code;
    per-row counts come from the mask's first padding index.
    """
    rows = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(F.greatest(framed_length(mask_col) - 2, F.lit(0))).cast("long").alias("selectable"))
    pos = (df.select(*group_cols, F.explode(F.arrays_zip(
                F.col(ids_col).alias("inp"), F.col(labels_col).alias("lab"))).alias("z"))
           .where(F.col("z.lab") != config.IGNORE_LABEL))
    inp, lab = F.col("z.inp"), F.col("z.lab")
    sel = pos.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(inp == config.MASK_ID).alias("masked"),
        F.count_if((inp != config.MASK_ID) & (inp != lab)).alias("replaced"),
        F.count_if((inp != config.MASK_ID) & (inp == lab)).alias("kept"))
    if not group_cols:
        raise ValueError("mask_rates needs at least one grouping column")
    out = rows.join(sel, group_cols, "left")
    return out.select(*group_cols, "examples", "selectable",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("selected", "masked", "replaced", "kept")])
