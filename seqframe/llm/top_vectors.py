"""Exact top-k search by inner product over sorted lists, without random access.

Per dimension, a block's vectors form one list sorted by value, which a query
reads from its best end. What was read gives every vector a lower and an
upper score bound: components not read yet lie between the list's current
value and its far end. Reading goes deeper until few vectors can still reach
the k best lower bounds; only their scores are computed in full. Bounds of
all queries and vectors of a block come from matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored

SCALE = 256
TOP = 5
QUERY_STEP = 50
# Vectors, and queries, that meet in one task at once.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 512
# Shares of each list that are read before the bounds are compared.
DEPTHS = (0.5, 0.8, 0.95)
# Open candidates per query at which reading stops and scores are resolved.
FEW = 400


def _bounds(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray,
            depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper scores after reading ``depth`` entries from the best end of each list."""
    wanted, unwanted = np.maximum(queries, 0), np.minimum(queries, 0)
    least, most = lists[0], lists[-1]
    from_top, from_bottom = lists[-depth], lists[depth - 1]
    upper = wanted @ np.maximum(vectors, from_top).T + unwanted @ np.minimum(vectors, from_bottom).T
    lower = (wanted @ np.where(vectors >= from_top, vectors, least).T
             + unwanted @ np.where(vectors <= from_bottom, vectors, most).T)
    return lower, upper


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``top`` best vectors of a block: query rows, vector rows, scores.

    Components are whole numbers; products stay exact as long as scores are
    below 2**53 (2**24 in single precision, which is used where it suffices).
    """
    bound = np.abs(queries).sum(1).max(initial=0) * np.abs(vectors).max(initial=0)
    kind = np.float32 if bound < 1 << 24 else np.float64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    lists = np.sort(vectors, 0)
    itself = query_ids[:, None] == ids[None, :]
    found = []
    active = np.arange(len(queries))
    for share in (*DEPTHS, 1.0):
        depth = max(1, int(len(ids) * share))
        if share < 1 and len(ids) > FEW:
            lower, upper = _bounds(queries[active], vectors, lists, depth)
        else:
            lower = upper = queries[active] @ vectors.T
        lower = np.where(itself[active], -np.inf, lower)
        reach = (np.partition(lower, -top, 1)[:, -top] if len(ids) > top
                 else np.full(len(active), -np.inf))
        open_to = (upper >= reach[:, None]) & ~itself[active]
        done = open_to.sum(1) <= FEW if share < 1 else np.ones(len(active), bool)
        row, column = np.nonzero(open_to[done])
        row = active[done][row]
        score = np.einsum("ij,ij->i", queries[row], vectors[column])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((row[place < top], column[place < top], score[place < top]))
        active = active[~done]
        if not len(active):
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best vectors.

    Both tables have an integer ``id`` and ``vector``, an array of whole
    numbers. A query never finds rows with its own id. Ties go to the smaller
    id, equal rows are found once each, and a query with fewer candidates
    than ``top`` gets them all. Vectors of another length than a query's are
    not compared with it.
    """
    def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
        """Blocks of rows with equal vector length, one row per block."""
        sized = rows.select("id", "vector", F.size("vector").alias("width"))
        blocks = stored(sized.groupBy("width").agg(
            F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks")), "top_vectors")
        return (sized.join(blocks, "width")
                .withColumn(name, F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                .groupBy("width", name).agg(F.collect_list(F.struct("id", "vector")).alias(name + "_rows")))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for side in ("query_rows", "part_rows"):
                    rows = batch.column(side)[i].values
                    ids = rows.field("id").to_numpy()
                    sides += [ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)]
                row, column, score = best_of_block(*sides, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sides[0][row]), pa.array(sides[2][column]), pa.array(score.astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    parts = stored(packed(vectors, BLOCK_VECTORS, "part"), "top_vectors")
    asked = packed(queries, BLOCK_QUERIES, "query")
    # Every block of queries goes to every block of vectors.
    visits = parts.select("width", "part").join(asked, "width")
    met = visits.repartition("part", "query").join(parts, ["width", "part"])
    best = met.select("query_rows", "part_rows").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with components scaled to whole numbers.

    Rows whose vector is null, or holds a null or a non-finite component, are left out.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).alias("id"), scaled.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(read_corpus(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
