"""What changes between successive lists of one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.operators.asof import latest_before


def list_changes(lists: DataFrame, touched: DataFrame, key: str = "apply_no", time: str = "collected_at",
                 items: str = "apps", order: str = "rank") -> DataFrame:
    """``key``, ``time`` and ``changes`` for each list that ``touched`` lists bear on.

    ``lists`` holds everything known so far. Of lists with equal key and time
    only that with the smallest ``order`` counts. ``touched`` names, by key and
    time, the lists that are new or replaced: they and their successors are
    compared with their predecessors again. ``changes`` pairs each item that
    only one of the two lists holds with "installed" or "removed". The first
    list of a key gives no row.

    Neighbours are found on keys and times alone, so items move only for the
    lists that are compared. A key with a large share of the lists is dealt
    over many tasks.
    """
    touched = touched.select(key, time).distinct()
    times = lists.select(key, time).join(touched.select(key).distinct(), key, "left_semi").distinct()
    pairs = latest_before(times, times.withColumnRenamed(time, "stamp"), key, time)
    marked = touched.withColumn("__sf_new", F.lit(True))
    pairs = (pairs.join(marked, [key, time], "left")
             .join(marked.select(key, F.col(time).alias("stamp"), F.col("__sf_new").alias("__sf_new_before")),
                   [key, "stamp"], "left")
             .where("__sf_new or __sf_new_before").select(key, time, "stamp"))

    sides = pairs.select(key, time, F.explode(F.array(
        F.struct(F.lit(True).alias("later"), F.col(time).alias("at")),
        F.struct(F.lit(False).alias("later"), F.col("stamp").alias("at")))).alias("side")).select(key, time, "side.*")
    held = lists.select(key, F.col(time).alias("at"), F.struct(order, items).alias("held"))
    both = sides.join(held, [key, "at"]).groupBy(key, time).agg(
        F.min(F.when(F.col("later"), F.col("held")))[items].alias("new"),
        F.min(F.when(~F.col("later"), F.col("held")))[items].alias("old"))

    def marked_as(change: str, found):
        return F.transform(found, lambda x: F.struct(x.alias("token"), F.lit(change).alias("change")))

    return both.select(key, time, F.concat(
        marked_as("installed", F.array_except("new", "old")),
        marked_as("removed", F.array_except("old", "new"))).alias("changes"))
