"""Sets of apps that together go with late payment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.plans.risk import labelled_apps
from seqframe.session import output_path, spread
from seqframe.sources.sinks import run_once, write_table

# A set counts if this many of 100 outcomes, and at least so many of them, have it in full.
PERCENT, LEAST = 5, 20
# Sets that are counted in one pass over the applications, and compared at once within a task.
PASS_SETS, BLOCK_SETS = 100_000, 2_000
RATES = "apps array<string>, rows long, positives long, positive_rate double, other_rate double"


def set_counts(rows: DataFrame, sets: list[list[int]], items: int) -> DataFrame:
    """``set`` (its place in ``sets``), ``rows`` and ``positives`` of the outcomes that have each set in full.

    ``rows`` has ``items`` (array<int>, below ``items``), ``outcomes`` and ``late``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(sets)

    def count(batches):
        found = np.zeros((2, len(shared.value)))
        for batch in batches:
            lists = batch.column("items")
            has = np.zeros((len(lists), items), np.float32)
            sizes = np.diff(lists.offsets.to_numpy())
            has[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()] = 1
            weights = np.stack([batch.column(c).to_numpy() for c in ("outcomes", "late")]).astype(float)
            for start in range(0, len(shared.value), BLOCK_SETS):
                some = shared.value[start:start + BLOCK_SETS]
                wanted = np.zeros((items, len(some)), np.float32)
                length = np.array([len(s) for s in some])
                wanted[np.concatenate(some), np.repeat(np.arange(len(some)), length)] = 1
                found[:, start:start + len(some)] += weights @ (has @ wanted == length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(shared.value))), *[pa.array(x.astype(np.int64)) for x in found]], ["set", "rows", "positives"])

    return rows.select("items", "outcomes", "late").mapInArrow(count, "set long, rows long, positives long").groupBy(
        "set").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))


def default_rate_by_app_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Default rate of applicants who have all apps of a set, next to that of the others.

    Sets have two or more apps. Apps that more than half of the outcomes have
    are mostly preinstalled and left out. Frequent sets are found by FP-growth
    and then counted again with their late outcomes.
    """
    def build(folder: str) -> None:
        write_table(labelled_apps(spark, data_dir), folder + "/labelled")
        labelled = spark.read.parquet(folder + "/labelled")
        everyone, late = labelled.agg(F.coalesce(F.sum("outcomes"), F.lit(0)), F.coalesce(F.sum("late"), F.lit(0))).first()
        least = max(LEAST, -(-everyone * PERCENT // 100))
        # At most 20 apps for each app of an average list are that frequent.
        apps = [r.token for r in labelled.select(F.explode("apps").alias("token"), "outcomes").groupBy("token").agg(
            F.sum("outcomes").alias("n")).where((F.col("n") >= least) & (F.col("n") * 2 <= everyone)).orderBy("token").collect()]
        numbers = spark.createDataFrame(list(enumerate(apps)), "item int, token string")
        ids = (labelled.select("apply_no", F.explode("apps").alias("token")).join(F.broadcast(numbers), "token")
               .groupBy("apply_no").agg(F.sort_array(F.collect_list("item")).alias("items")))
        write_table(ids.join(labelled.select("apply_no", "outcomes", "late"), "apply_no"), folder + "/items")
        # Small as files, but long to search.
        rows = spread(spark.read.parquet(folder + "/items"))
        # An application counts once for each of its outcomes.
        baskets = rows.select("items", F.explode(F.array_repeat(F.lit(1), F.col("outcomes").cast("int")))).select("items")
        total = max(1, baskets.count())
        sets = FPGrowth(minSupport=min(1.0, (least - 0.5) / total)).fit(baskets).freqItemsets
        write_table(sets.where(F.size("items") > 1).select(F.sort_array("items").alias("items")), folder + "/sets")
        sets = spark.read.parquet(folder + "/sets")
        passes = -(-sets.count() // PASS_SETS)
        for i in range(passes):
            some = [r[0] for r in sets.where(F.pmod(F.xxhash64("items"), F.lit(passes)) == i).collect()]
            names = spark.createDataFrame([(n, [apps[j] for j in s]) for n, s in enumerate(some)], "set long, apps array<string>")
            found = set_counts(rows, some, len(apps)).join(names, "set").where(F.col("rows") >= least)
            write_table(found.select(
                "apps", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"),
                F.try_divide(F.lit(late) - F.col("positives"), F.lit(everyone) - F.col("rows")).alias("other_rate")),
                f"{folder}/rates/pass={i}")
        if not passes:
            write_table(spark.createDataFrame([], RATES), folder + "/rates/pass=0")

    folder = run_once(spark, output_dir or output_path(spark, "default_rate_by_app_set"), build)
    return spark.read.schema(RATES).parquet(folder + "/rates").drop("pass")
