"""Near-duplicate groups by an inverted join over MinHash signature coordinates.

Documents are posted under pairs of a signature's coordinate and its value.
Two signatures that agree in ``MATCHES`` coordinates share one of their
``PREFIX`` rarest pairs, whatever they are, so only those lists are merged.
Where documents meet in one, the collisions of their other coordinates are
looked up, skipping pairs that can't reach ``MATCHES`` any more or that are
connected already. Pairs above the threshold join a family, and inside a
family, links are confirmed on the full shingle sets.

Documents with equal shingle sets are one class throughout, and tasks return
only as many links as hold a group together, never all of its pairs. Groups
too large for a task are first compared part by part, each together with some
of the group's members as anchors. Only what this leaves apart from the bulk
of the group is then compared with all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.batches import drop_model, read_corpus, small_batches, stored, text_slices, whole_runs
from seqframe.llm.components import components, small_components
from seqframe.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent of the union
COORDINATES = 40
# A pair at the similarity bound agrees in 34 coordinates on average; fewer
# than these do so in less than one of 100,000 such pairs.
MATCHES = 22
PREFIX = COORDINATES - MATCHES + 1
# Counters that tell rare values from frequent ones. Values may share one: any
# order serves, as long as all documents use the same.
COUNTERS = 1 << 18
# Members of a group that one task compares with each other.
POSTED_PART, FAMILY_PART = 4096, 512
# Members, on average, that stand in for a large group in each of its parts.
ANCHORS = 16

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[None, start:start + (1 << 14)] * _FACTORS[:, None]
        np.minimum(lowest, part.min(1), out=lowest)
    return lowest


def _fingerprints(batches):
    drop_model()
    for part in text_slices(batches, "text"):
        sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
        low = np.array([signature(s) for s in sets], np.uint64).reshape(-1, COORDINATES)
        identity = [np.array([s.sum(), mix(s + np.uint64(1)).sum()], np.uint64).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([
            part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(identity, pa.binary()),
            pa.array([row.tobytes() for row in mix(low ^ _PLACES)], pa.binary())],
            ["id", "size", "identity", "signature"])


def _values(column: pa.Array) -> np.ndarray:
    """One row of coordinate-value pairs, as hashes, per signature."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, COORDINATES)


def _count_values(batches):
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        total += np.bincount((_values(batch.column("signature")) % np.uint64(COUNTERS)).ravel().astype(np.int64),
                             minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "times"])


def _posted(classes: DataFrame) -> DataFrame:
    """Each signature under its ``PREFIX`` rarest coordinate-value pairs, as ``key``."""
    counts = (classes.select("signature").mapInArrow(_count_values, "counter long, times long")
              .groupBy("counter").agg(F.sum("times").alias("times")).toArrow())
    times = np.zeros(COUNTERS, np.int64)
    times[counts.column("counter").to_numpy()] = counts.column("times").to_numpy()
    shared = classes.sparkSession.sparkContext.broadcast(times)

    def post(batches):
        for batch in batches:
            values = _values(batch.column("signature"))
            order = np.lexsort((values, shared.value[values % np.uint64(COUNTERS)]), axis=-1)[:, :PREFIX]
            rarest = np.take_along_axis(values, order, 1).view(np.int64)
            short = values.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([row.tobytes() for row in short], pa.binary()),
                pa.array(list(rarest), pa.list_(pa.int64()))], ["id", "signature", "keys"])

    return (classes.select("id", "signature").mapInArrow(post, "id long, signature binary, keys array<long>")
            .select("id", "signature", F.explode("keys").alias("key")))


def _connected(rows: DataFrame, part: int, compare) -> DataFrame:
    """Components of the links that ``compare`` finds between rows with the same ``key``.

    ``compare`` gets runs of rows with equal ``key``, ``one`` and ``two``. Groups
    of more than ``part`` rows are dealt out in two steps. First each part is
    compared within itself and with the anchors. Then all parts are compared
    with those rows that are not in the group's largest component yet. Rows
    inside that component need no further links.
    """
    def links(dealt: DataFrame) -> DataFrame:
        dealt = dealt.select(*rows.columns, "one", "two")
        return stored(dealt.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "id")
                      .mapInArrow(compare, "a long, b long"), "near_dedup")

    large = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > part),
                   "near_dedup")
    parts = F.ceil(F.coalesce("members", F.lit(1)) / part).cast("int")
    anchor = F.pmod(F.xxhash64("id", F.lit("anchor")), "members") < ANCHORS
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    first = links(rows.join(large, "key", "left").withColumn("one", F.explode(
        F.when(anchor, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(mine)))).withColumn("two", F.col("one")))
    found = components(first)
    if large.isEmpty():
        return found

    members = stored(rows.select("key", "id").join(large, "key").join(found, "id", "left")
                     .select("key", "id", F.coalesce("root", "id").alias("root")).distinct(), "near_dedup")
    bulk = (members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "root")).alias("bulk"), F.sum("n").alias("n"))
            .where("bulk.n < n")
            .select("key", F.col("bulk.root").alias("bulk"), F.ceil(F.col("bulk.n") / part).cast("int").alias("joined"),
                    F.ceil((F.col("n") - F.col("bulk.n")) / part).cast("int").alias("apart")))
    bulk = stored(bulk, "near_dedup")
    if bulk.isEmpty():
        return found
    inside = F.col("root") == F.col("bulk")
    mine = F.when(inside, F.pmod(F.xxhash64("id"), "joined")).otherwise(
        F.col("joined") + F.pmod(F.xxhash64("id"), "apart")).cast("int")
    others = F.sequence(F.when(inside, F.col("joined")).otherwise(0), F.col("joined") + F.col("apart") - 1)
    second = links(rows.join(members.join(bulk, "key"), ["key", "id"])
                   .withColumn("mine", mine).withColumn("other", F.explode(others))
                   .withColumn("one", F.least("mine", "other")).withColumn("two", F.greatest("mine", "other")))
    return components(first.union(second))


def _links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """One link from each node to the least one that it is connected with."""
    root = small_components(len(ids), left, right)
    tied = np.flatnonzero(root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[root[tied]]), pa.array(ids[tied])], ["a", "b"])


def colliding_pairs(signs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each run that agree in ``MATCHES`` coordinates, as far as needed to connect them."""
    run_end = np.repeat(starts[1:], np.diff(starts))
    root = np.arange(len(signs))
    left, right = [root[:0]], [root[:0]]
    rows, step = root, 1
    while len(rows := rows[rows + step < run_end[rows]]):
        fresh = rows[root[rows] != root[rows + step]]
        for some in np.array_split(fresh, len(fresh) // 50_000 + 1):
            count = np.zeros(len(some), np.int64)
            for done in range(0, COORDINATES, 10):
                block = slice(done, done + 10)
                count += (signs[some, block] == signs[some + step, block]).sum(1)
                hopeful = count + COORDINATES - done - 10 >= MATCHES
                some, count = some[hopeful], count[hopeful]
            left.append(some)
            right.append(some + step)
        if step & (step - 1) == 0:
            root = small_components(len(signs), np.concatenate(left), np.concatenate(right))
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _count_collisions(batches):
    for table, starts in whole_runs(batches, ["key", "one", "two"]):
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        yield _links(table.column("id").to_numpy(), *colliding_pairs(signs, starts))


def _confirm(batches):
    for table, starts in whole_runs(batches, ["key", "one", "two"]):
        ids = table.column("id").to_numpy()
        raw = table.column("shingles")
        for a, b in zip(starts[:-1], starts[1:]):
            sets = [np.frombuffer(raw[i].as_py(), np.uint64) for i in range(a, b)]
            left, right = similar_pairs(sets)
            yield _links(ids[a:b], left, right)


def similar_pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose intersection is at least ``SIMILARITY`` per cent of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        common += member @ member.T
    both = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common >= SIMILARITY * both, 1))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    A document's set holds its distinct five-word sequences, A-Z lower-cased.
    Documents are linked if their sets share at least 85 % of their union;
    ``component_id`` is the smallest key that links lead to, and the document
    with that key is kept. A null or blank text has an empty set, is linked
    with nothing and stays. Keys are integers and not null; rows that repeat
    a key are one document with its linked texts in common. Other columns are
    left out.
    """
    docs = small_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prints = stored(docs.mapInArrow(
        _fingerprints, "id long, size long, identity binary, signature binary"), "near_dedup")
    classes = stored(prints.where("size > 0").groupBy("size", "identity")
                     .agg(F.min(F.struct("id", "signature")).alias("first"))
                     .select("size", "identity", "first.*"), "near_dedup")
    families = _connected(_posted(classes), POSTED_PART, _count_collisions).withColumnRenamed("root", "key")

    # Merged by key at any size: the texts of a large corpus move once, as planned for.
    members = docs.join(families.hint("merge"), "id").select("key", "id", "text")
    full = stored(members.mapInArrow(_full_sets, "key long, id long, shingles binary"), "near_dedup")
    linked = _connected(full, FAMILY_PART, _confirm)

    found = classes.join(linked, "id", "left").select(
        "size", "identity", F.coalesce("root", "id").alias("root"))
    return (prints.select("id", "size", "identity").join(found, ["size", "identity"], "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("root", "id").alias("component_id"),
                    (F.col("id") == F.coalesce("root", "id")).alias("kept")))


def _full_sets(batches):
    for part in text_slices(batches, "text"):
        sets = [s.tobytes() for s in shingle_sets(part.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([part.column("key"), part.column("id"), pa.array(sets, pa.binary())],
                                         ["key", "id", "shingles"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(read_corpus(spark, data_dir))
