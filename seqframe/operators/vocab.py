"""Frequency vocabulary: count tokens, rank them, assign ids, encode lists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe import config


def token_counts(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Occurrences of every non-null token over all lists (repeats count).

    The explode feeds a partial (map-side) aggregation, so a token present in
    every list costs one row per task before the shuffle. ``explode_outer``
    keeps the optimizer from inferring a non-empty-list filter and pushing a
    copy of the whole parsing expression below the projection.
    """
    return (df.select(F.explode_outer(tokens_col).alias("token"))
            .where(F.col("token").isNotNull())
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))


def top_tokens(counts: DataFrame, min_count: int = config.MIN_APP_COUNT,
               max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Tokens with ``count >= min_count``, ranked by count desc then token asc.

    Spellings of the special tokens are left out (they keep their reserved
    ids). At most ``max_vocab_size - 5`` tokens are kept. The top-k runs as a
    bounded ``TakeOrderedAndProject``; ranks are then numbered on those few
    rows only.
    """
    if max_vocab_size < len(config.SPECIAL_TOKENS):
        raise ValueError("max_vocab_size must leave room for the special tokens")
    k = max_vocab_size - len(config.SPECIAL_TOKENS)
    kept = (counts.where((F.col("count") >= min_count)
                         & ~F.col("token").isin(*config.SPECIAL_TOKENS))
            .orderBy(F.col("count").desc(), F.col("token").asc())
            .limit(k))
    order = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    return kept.select("token", F.row_number().over(order).cast("int").alias("rank"),
                       "count")


def build_vocab(top: DataFrame) -> DataFrame:
    """The five special tokens (ids 0-4, null count), then ranked tokens at rank + 4."""
    spark = top.sparkSession
    specials = spark.createDataFrame(
        [(tok, i, None) for i, tok in enumerate(config.SPECIAL_TOKENS)],
        "token string, id int, count bigint")
    ranked = top.select("token", (F.col("rank") + config.FIRST_APP_ID - 1).cast("int").alias("id"),
                        F.col("count").cast("long"))
    return specials.unionByName(ranked)


def extend_vocab(saved: DataFrame, counts: DataFrame, min_count: int = config.MIN_APP_COUNT,
                 max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """The ``saved`` vocabulary with its ids, then newly frequent tokens by rank.

    New ids follow the greatest saved one, up to ``max_vocab_size`` entries in
    all. Only new tokens have a count.
    """
    size, last = saved.agg(F.count(F.lit(1)), F.max("id")).first()
    room = max(0, max_vocab_size - size)
    new = top_tokens(counts.join(saved, "token", "left_anti"), min_count, room + len(config.SPECIAL_TOKENS))
    first = config.FIRST_APP_ID if last is None else last + 1
    return saved.select("token", "id", F.lit(None).cast("long").alias("count")).unionByName(
        new.select("token", (F.col("rank") + first - 1).cast("int").alias("id"), "count"))


def _arrow_encoder(tokens_bc, ids_bc):
    """Vectorised lookup of a list<string> column against a broadcast vocabulary."""
    cache = {}

    def encode(arr: pa.Array) -> pa.Array:
        if "set" not in cache:
            cache["set"] = pa.array(tokens_bc.value, pa.string())
            cache["ids"] = pa.array(ids_bc.value, pa.int32())
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        offsets = arr.offsets
        start = offsets[0].as_py()
        values = arr.values.slice(start, offsets[-1].as_py() - start)
        pos = pc.index_in(values, value_set=cache["set"])
        ids = pc.fill_null(pc.take(cache["ids"], pos), config.UNK_ID)
        rel = pc.subtract(offsets, pa.scalar(start, offsets.type))
        return pa.ListArray.from_arrays(rel, ids.cast(pa.int32()), mask=arr.is_null())

    return encode


def encode_tokens(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens",
                  output_col: str = config.OUTPUT_COL,
                  max_entries: int = config.MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Replace every token by its vocabulary id, keeping order and length.

    Unknown and null tokens give the unknown id; ``[]`` stays ``[]`` and a
    null list stays null. The vocabulary is sent to every task and looked up
    with a vectorised Arrow hash lookup, which needs no shuffle. One with
    more than ``max_entries`` entries would not fit there and is refused.
    """
    context = df.sparkSession.sparkContext
    rows = vocab.select("token", "id").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"the vocabulary has more than {max_entries} entries and does not fit into tasks; "
                         "build it with a smaller max_vocab_size")
    tokens = context.broadcast([r["token"] for r in rows])
    ids = context.broadcast([r["id"] for r in rows])
    udf = F.arrow_udf(_arrow_encoder(tokens, ids), T.ArrayType(T.IntegerType()))
    return df.withColumn(output_col, udf(F.col(tokens_col)))
