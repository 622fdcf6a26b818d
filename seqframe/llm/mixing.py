"""Mix sources to target weights by weighted random sampling without replacement.

Every document draws an exponential key divided by its quality weight, so that
taking documents in key order is a weighted sample (Efraimidis and Spirakis).
A source whose target exceeds its size first gives complete epochs; only what
is left is filled in key order, up to a prefix sum of sizes. Prefix sums run
over key ranges first and inside a single range per source afterwards, so no
source is ever sorted by one task. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
# Source weights in order of the source names, repeating.
WEIGHTS = (3, 1, 2)
# Words to take in all, as a share of the corpus, and from one source at most.
TOTAL_SHARE, MOST_EPOCHS = 1.5, 2
# Documents per key range, on average; the sort inside a range is bounded by it.
RANGE_ROWS = 20_000
TYPICAL_WORD_LENGTH = 6.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Nearness of the mean word length to a typical one, from 0.05 to 1.

    Menus, codes and broken extractions have much longer or shorter words
    than prose, and are drawn later.
    """
    ratio = F.length(text) / F.greatest(size, F.lit(1)) / TYPICAL_WORD_LENGTH
    return F.coalesce(F.greatest(F.least(ratio, 1 / F.greatest(ratio, F.lit(1e-3))), F.lit(0.05)),
                      F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Each source gets its weight's share of the total but at most
    ``most_epochs`` times its size; what is cut off is shared again by weight.
    Sources are weighted in code-point order, null last. One row per source,
    so its windows stay small.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(most_epochs))
    places = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.element_at(
        places, (F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", cap).withColumn("fill", cap / F.col("weight")))
    # Sources reach their cap in order of ``fill``. Words per weight unit if
    # exactly the sources before this one were full:
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    settled = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(whole)
    return (settled.withColumn("final", final)
            .select(*sizes.columns,
                    F.least(F.col("cap"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap")))
                    .alias("target")))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
          seed: int = 7, **target_options) -> DataFrame:
    """How often to take each document: ``key``, source figures, ``size`` and ``copies``.

    ``size`` counts white-space-separated words. Only whole documents are
    taken; a source ends at the document boundary nearest to its ``target``.
    Null or blank texts have size 0, and a null source is a source of its
    own. Repeated rows are sampled one by one; which of them is taken makes
    no difference. Reruns give the same mix. Other columns are left out.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("id", "size", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(source).alias("source"))
             .withColumn("size", word_count(F.col("text"))))
    drawn = stored(sized.select("id", "source", "size",
                                (-F.log(draw) / quality_weight(F.col("text"), F.col("size"))).alias("draw")),
                   "mixing")
    counted = drawn.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    targets = source_targets(counted, **target_options)
    plan = stored(targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int").alias("epochs"),
        F.ceil(F.col("documents") / RANGE_ROWS).alias("ranges"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing")

    # Key ranges rise with the draw and are about equally full for weights near one.
    at = F.least(F.floor((1 - F.exp(-F.col("draw"))) * F.col("ranges")), F.col("ranges") - 1)
    ranged = drawn.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("range", at)
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (ranged.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("ahead", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
            .where("ahead < rest").groupBy(F.col("source").alias("of"))
            .agg(F.max(F.struct("range", "ahead")).alias("last")))
    ranged = ranged.join(last, F.col("source").eqNullSafe(F.col("of")), "left")

    decided = ranged.where("last is null or range != last.range").withColumn(
        "extra", F.coalesce((F.col("range") < F.col("last.range")).cast("int"), F.lit(0)))
    in_range = (Window.partitionBy("source").orderBy("draw", "id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("last.ahead") + F.sum("size").over(in_range) - F.col("size") / 2
    boundary = ranged.where("range = last.range").withColumn(
        "extra", (middle <= F.col("rest")).cast("int"))
    return decided.unionByName(boundary).select(
        F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("epochs") + F.col("extra")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mixed(read_corpus(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
