"""Exact deduplication with disk-backed streaming state.

Texts stream through a keyed aggregation whose state lives in RocksDB and
never expires: per digest of the normalised text it keeps how many documents
have it and the locator (here the largest id) of the one that stays. The
finished state is read back as a table, and every hit - a document whose
digest was seen more than once - is compared byte by byte with the text that
its locator points to. Only DataFrame operations are used.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus
from seqframe.session import output_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# State on local disk, without reserving megabytes ahead for each small store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Groups of at least this share of all documents are found first and joined
# through a broadcast table, which thus has at most as many rows.
HOT_GROUPS = 1000
# Copies compared with one copy of their group's kept text.
COPIES_PER_TEXT = 1000


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is much faster, and the same where every character is ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def digest_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run streamed ``(digest, id)`` rows through the keyed state; returns a row per digest.

    The stream can be stopped and started again with the same ``folder``: it
    goes on after the last finished batch, and files that arrive later update
    the same state.
    """
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        groups = arrivals.groupBy("digest").agg(F.max("id").alias("keep"),
                                                F.count(F.lit(1)).alias("copies"))
        query = (groups.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", folder).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(folder)
    keep, copies = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keep].alias("keep"),
                        F.col("value")[copies].alias("copies"))


def _looked_up(arrivals: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """Each arrival with its group; large groups are joined without moving their rows."""
    hot = groups.where(F.col("copies") * HOT_GROUPS > rows).select(
        "digest", F.col("keep").alias("hot_keep"), F.col("copies").alias("hot_copies"))
    found = arrivals.join(F.broadcast(hot), "digest", "left")
    # Rows already answered get a spread key that matches no digest.
    found = found.withColumn("at", F.when(F.col("hot_copies").isNull(), F.col("digest"))
                             .otherwise(F.unhex(F.hex(F.xxhash64("id")))))
    joined = found.join(groups.select(F.col("digest").alias("at"), "keep", "copies"), "at", "left")
    return joined.select("id", "digest",
                         F.when(F.col("hot_copies").isNull(), F.col("keep"))
                         .otherwise(F.col("hot_keep")).alias("keep"),
                         F.coalesce("hot_copies", "copies").alias("copies"))


def _hits(docs: DataFrame, looked_up: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Documents whose digest was met more than once, with their normalised text.

    Rows that share an id meet their own group once, not each other.
    """
    members = looked_up.where("copies > 1").select("id", "digest", "keep", "copies").distinct()
    texts = docs.select("id", normalised(F.col("text")).alias("text"))
    return texts.withColumn("digest", digest(F.col("text"))).join(members, ["id", "digest"])


def _differing(hits: DataFrame) -> DataFrame:
    """Digests of hits whose bytes differ from the text that their locator points to."""
    parts = F.ceil(F.col("copies") / COPIES_PER_TEXT).cast("int")
    kept = (hits.where("id = keep").dropDuplicates(["id"])
            .select("keep", F.col("text").alias("kept_text"),
                    F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    others = hits.where("id != keep").withColumn("part", F.pmod(F.hash("id"), parts))
    return (others.join(kept, ["keep", "part"]).where("text != kept_text")
            .select("digest").distinct())


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group equal texts: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as empty. The row with the largest key stays. Repeated rows count
    as copies, and all rows that share the kept key are marked as kept; rows
    with a null key never stay. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    folder = output_path(spark, "exact_dedup", uuid.uuid4().hex)
    docs.select("id", digest(normalised(F.col("text"))).alias("digest")).write.parquet(folder + "/arrivals")
    arrivals = spark.read.parquet(folder + "/arrivals")
    stream = spark.readStream.schema(arrivals.schema).parquet(folder + "/arrivals")
    groups = digest_state(stream, folder + "/state")
    groups.write.parquet(folder + "/groups")
    looked_up = _looked_up(arrivals, spark.read.parquet(folder + "/groups"), arrivals.count())
    looked_up.write.parquet(folder + "/found")
    found = spark.read.parquet(folder + "/found")

    _hits(docs, found, digest).write.parquet(folder + "/hits")
    hits = spark.read.parquet(folder + "/hits")
    differing = _differing(hits)
    if not differing.isEmpty():
        # Different texts with one digest: group those by the texts themselves.
        same = Window.partitionBy("digest", "text")
        exact = (hits.join(differing, "digest", "left_semi")
                 .select("id", "digest", F.max("id").over(same).alias("true_keep"),
                         F.count(F.lit(1)).over(same).alias("true_copies")).distinct())
        found = (found.join(exact, ["id", "digest"], "left")
                 .select("id", "digest", F.coalesce("true_keep", "keep").alias("keep"),
                         F.coalesce("true_copies", "copies").alias("copies")))
    return found.select(F.col("id").alias(key), F.col("keep").alias("keep_id"),
                        F.col("copies").alias("group_size"),
                        F.coalesce(F.col("id") == F.col("keep"), F.lit(False)).alias("kept"), "digest")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document, dropped ones included."""
    groups = exact_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
