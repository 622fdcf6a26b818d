"""Random split of a table that keeps all rows of a key on one side."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.operators.ranking import HASH_BUCKET_BITS, fixed_table, running_totals


def _stretches(sizes: DataFrame, room: int) -> list[tuple[int, int, int]]:
    """Stretches of hashes whose keys are taken, each with the largest size that fits there.

    Keys are taken in the order of their hashes while they fit; the first
    that does not ends a stretch, and smaller ones follow after it. Stretches
    are few: each leaves less room than the key that ended it.
    """
    found, after = [], -(1 << 63) - 1
    while room > 0:
        fits = sizes.where((F.col("rows") <= room) & (F.col("hash") > after)) if found else sizes.where(F.col("rows") <= room)
        totals = running_totals(fits, [], "hash", ["rows"], bucket=F.shiftright("hash", 64 - HASH_BUCKET_BITS))
        over = F.col("cum_rows") > room
        last, end, taken = totals.agg(F.max(F.when(~over, F.col("hash"))), F.min(F.when(over, F.col("hash"))),
                                      F.max(F.when(~over, F.col("cum_rows")))).first()
        if last is not None:
            found.append((after, last, room))
            room -= taken
        if end is None:
            break
        after = end
    return found


def split_by_key(df: DataFrame, key: str, seed: int, ratio: float, label_col: str = "split",
                 first: str = "train", second: str = "valid") -> DataFrame:
    """Label at most ``floor(n * ratio)`` rows ``first`` so that no other key would fit in.

    The choice depends on the seed and the keys only. Rows with a null key
    count as one key. Rows are labelled by their key's hash; only keys whose size
    decides otherwise are looked up, and these are few: in a stretch with
    room for r of the n rows, at most n / r keys are larger than r, and at most
    r keys fit.
    """
    hashed = F.xxhash64(F.lit(seed), key)
    # Keys with equal hashes, should there be any, go together.
    sizes = df.groupBy(hashed.alias("hash")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    stretches = _stretches(sizes, int(math.floor(total * float(ratio))))

    def any_of(conditions: list[Column]) -> Column:
        return F.array_contains(F.array(F.lit(False), *conditions), True)

    def inside(hash_: Column, after: int, last: int) -> Column:
        return (hash_ <= last) if after < -(1 << 63) else (hash_ > after) & (hash_ <= last)

    taken = any_of([inside(F.col("hash"), a, b) & (F.col("rows") <= room) for a, b, room in stretches])
    roomy = [(a, b) for a, b, room in stretches if room * room >= total]
    expected = any_of([inside(F.col("__sf_hash"), a, b) for a, b in roomy])
    others = fixed_table(sizes.withColumn("__sf_hash", F.col("hash")).where(taken != expected)
                         .select(F.col("hash").alias("__sf_other")))
    rows = df.withColumn("__sf_hash", hashed).join(others, F.col("__sf_hash") == F.col("__sf_other"), "left")
    return rows.select(*df.columns, F.when(expected != F.col("__sf_other").isNotNull(), first)
                       .otherwise(second).alias(label_col))
