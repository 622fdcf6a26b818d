"""As-of lookup: the latest of a key's time stamps before a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Time stamps of a key that one task orders at once span this much time.
SPAN_SECONDS = 3600


def _span(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (SPAN_SECONDS * 1_000_000))


def latest_before(asked: DataFrame, stamps: DataFrame, key: str = "key", until: str = "until",
                  stamp: str = "stamp") -> DataFrame:
    """Each distinct (``key``, ``until``) with the key's greatest ``stamp`` before ``until``.

    Rows without an earlier stamp, and those with a null, are left out. A
    key's times are ordered span by span, and the greatest stamp of all
    earlier spans comes from a table with one row per span, so a key that holds
    a large share of the rows is dealt over many tasks.
    """
    points = (asked.select(key, F.col(until).alias("__sf_at"), F.lit(None).cast("timestamp").alias(stamp))
              .union(stamps.select(key, stamp, stamp))
              .where(F.col(key).isNotNull() & F.col("__sf_at").isNotNull()).distinct()
              .withColumn("__sf_span", _span(F.col("__sf_at"))))
    # At equal times the question comes first, so it never finds that stamp.
    within = (Window.partitionBy(key, "__sf_span").orderBy("__sf_at", F.col(stamp).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("__sf_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (points.groupBy(key, "__sf_span").agg(F.max(stamp).alias("__sf_last"))
             .select(key, "__sf_span", F.max("__sf_last").over(earlier).alias("__sf_before")))
    found = points.withColumn("__sf_same", F.max(stamp).over(within)).where(F.col(stamp).isNull())
    return (found.join(spans, [key, "__sf_span"])
            .select(key, F.col("__sf_at").alias(until), F.coalesce("__sf_same", "__sf_before").alias(stamp))
            .where(F.col(stamp).isNotNull()))
