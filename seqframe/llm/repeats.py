"""Remove text that repeats earlier documents, by blockwise suffix sorting.

Every string of 50 bytes is the start of a suffix; strings that occur twice
stand next to each other in sorted order. Suffixes are dealt into buckets and
sorted one bucket at a time, which bounds memory. A bucket holds the suffixes
around one anchor: the substring with the least hash in their first 50 bytes,
which equal strings have in common. Anchors that only one document has need
no sorting at all.

Long ties are resolved by ranks computed beforehand for a sample of suffixes.
Anchors of passages that very many documents share would fill a bucket alone.
Their documents are dealt over as many parts as that takes. In each part, all
owners of a string but the first are done; what the first ones hold is then
compared string by string across the parts.

Since equal strings have their anchor at the same offset, laying out texts
with anchors at multiples of ``STEP`` makes the multiples of ``STEP`` a
difference cover for all comparisons that matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored, text_bytes, text_slices, whole_runs
from seqframe.llm.words import mix, prefix_hashes

LENGTH = 50  # bytes of a repeated string
GRAM = 20    # bytes of an anchor
STEP = 8
# Text per bucket, on average.
BUCKET_BYTES = 5 << 20
# Anchors that occur more often than this, and more than once in so many
# documents, are dealt out by document. So many contexts take up to half a bucket;
# parts with fewer would leave most strings to be compared across the parts.
# The share bounds how many such anchors there can be.
FREQUENT, FREQUENT_SHARE = 20_000, 10_000

_HEAD = np.dtype([("anchor", "<i8"), ("id", "<i8"), ("start", "<i8"), ("size", "<i4"), ("lead", "<i4")])


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The anchor of every string of ``LENGTH`` bytes, merged where neighbours share it.

    Gives the text, the anchor's place and hash, and the first and last string
    start that it serves, as positions in ``data``.
    """
    empty = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return dict(text=empty, at=empty, hash=empty, first=empty, last=empty)
    grams = prefix_hashes(data, GRAM)
    bits = np.uint64(int(len(data)).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[text + 1])
    at = (least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if not len(inside):
        return dict(text=empty, at=empty, hash=empty, first=empty, last=empty)
    start = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(inside) != 1)]))
    end = np.concatenate([start[1:], [len(at)]]) - 1
    return dict(text=text[inside[start]], at=at[start], hash=grams[at[start]].view(np.int64),
                first=inside[start], last=inside[end])


def _bucket(hashes: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    return (mix(np.ascontiguousarray(hashes).view(np.uint64)) % np.asarray(buckets, np.uint64)).astype(np.int64)


def _split(order: np.ndarray, keys: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Rows of each key, given an order that sorts the keys."""
    if not len(order):
        return []
    sorted_keys = keys[order]
    cuts = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return [(int(keys[part[0]]), part) for part in np.split(order, cuts)]


def _counted(batches):
    """Anchors that are frequent within a task; one that is frequent overall is so in some task.

    Those that no task has twice are left out: they have no more rows than there are tasks.
    """
    hashes, documents = [np.empty(0, np.int64)], 0
    for part in text_slices(batches, "text"):
        hashes.append(anchors(*text_bytes(part.column("text")))["hash"])
        documents += part.num_rows
    values, times = np.unique(np.concatenate(hashes), return_counts=True)
    often = times > max(1, documents // FREQUENT_SHARE)
    yield pa.RecordBatch.from_arrays([pa.array(values[often]), pa.array(times[often])], ["anchor", "times"])


def _posted(buckets: int, frequent):
    """Anchors with the document that has them, packed per bucket; frequent ones need no search."""
    def post(batches):
        for part in text_slices(batches, "text"):
            found = anchors(*text_bytes(part.column("text")))
            rare = ~np.isin(found["hash"], frequent.value[0])
            found = {name: values[rare] for name, values in found.items()}
            ids = part.column("id").to_numpy()[found["text"]]
            bucket = _bucket(found["hash"], buckets)
            rows = [(b, found["hash"][r].tobytes(), ids[r].tobytes())
                    for b, r in _split(np.argsort(bucket, kind="stable"), bucket)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("bucket", "anchors", "ids"), r)) for r in rows],
                pa.schema([("bucket", pa.int64()), ("anchors", pa.binary()), ("ids", pa.binary())]))
    return post


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared(batches):
    """Documents and their anchors that another document has, too."""
    for table, starts in whole_runs(batches, ["bucket"]):
        for a, b in zip(starts[:-1], starts[1:]):
            part = table.slice(a, b - a)
            hashes, ids = _joined(part.column("anchors"), np.int64), _joined(part.column("ids"), np.int64)
            order = np.argsort(hashes, kind="stable")
            hashes, ids = hashes[order], ids[order]
            run = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            both = np.minimum.reduceat(ids, run) != np.maximum.reduceat(ids, run)
            mine = np.repeat(both, np.diff(np.append(run, len(ids))))
            yield pa.RecordBatch.from_arrays([pa.array(ids[mine]), pa.array(hashes[mine])], ["id", "anchor"])


def _contexts(buckets: int, frequent):
    """The bytes around each shared anchor that hold all strings it serves.

    Buckets from ``buckets`` on hold frequent anchors, dealt out by document.
    """
    def cut(batches):
        for part in text_slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            found = anchors(data, offsets)
            shared = part.column("anchors").flatten().to_numpy()
            often = np.isin(found["hash"], frequent.value[0])
            rows = np.flatnonzero(often | np.isin(found["hash"], shared))
            heads = np.zeros(len(rows), _HEAD)
            first = found["first"][rows]
            heads["anchor"] = found["hash"][rows]
            heads["id"] = part.column("id").to_numpy()[found["text"][rows]]
            heads["start"] = first - offsets[found["text"][rows]]
            heads["size"] = found["last"][rows] - first + LENGTH
            heads["lead"] = found["at"][rows] - first
            bucket = _bucket(heads["anchor"], buckets)
            dealt = np.flatnonzero(often[rows])
            if len(dealt):
                anchor = heads["anchor"][dealt]
                parts = frequent.value[1][np.searchsorted(frequent.value[0], anchor)]
                bucket[dealt] = buckets + _bucket(anchor + _bucket(heads["id"][dealt], parts), buckets)
            out = [{"bucket": b, "heads": heads[r].tobytes(), "text": _gather(data, first[r], heads["size"][r]).tobytes()}
                   for b, r in _split(np.argsort(bucket, kind="stable"), bucket)]
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("bucket", pa.int64()), ("heads", pa.binary()), ("text", pa.binary())]))
    return cut


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    sizes = sizes.astype(np.int64)
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return data[_places(starts, sizes)]


def _words_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as a number that sorts like the bytes."""
    view = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    return np.ascontiguousarray(view[places]).view(">u8").ravel().astype(np.uint64)


def _ranks(keys: list[np.ndarray]) -> np.ndarray:
    """Dense rank of each row by all keys, the first key counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def first_owners(data: np.ndarray, aligned: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each suffix, the least owner of any suffix with the same first ``LENGTH`` bytes.

    ``data`` ends with spare bytes. Suffixes that may be equal have equal
    starts modulo ``STEP``; ``aligned`` are the multiples of it inside texts.
    """
    reach = LENGTH - STEP + 1
    sample = np.zeros(len(data) // STEP + 1, np.int64)
    sample[aligned // STEP] = _ranks([_words_at(data, aligned + i) for i in (*range(0, reach - 8, 8), reach - 8)])
    ranks = _ranks([_words_at(data, starts), sample[-(-starts // STEP)], _words_at(data, starts + LENGTH - 8)])
    least = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, ranks, owners)
    return least[ranks]


def _covered(buckets: int):
    """Ranges of each document whose strings also start in an earlier one.

    Strings of frequent anchors without an earlier owner in their bucket come
    with their bytes, as another bucket may have one.
    """
    def cover(batches):
        for table, runs in whole_runs(batches, ["bucket"]):
            for a, b in zip(runs[:-1], runs[1:]):
                part = table.slice(a, b - a)
                yield from _ranges(_joined(part.column("heads"), _HEAD), _joined(part.column("text"), np.uint8),
                                   part.column("bucket")[0].as_py() >= buckets)
    return cover


def _ranges(heads: np.ndarray, text: np.ndarray, dealt: bool):
    # Lay the contexts out anew, with every anchor at a multiple of STEP.
    sizes, lead = heads["size"].astype(np.int64), heads["lead"].astype(np.int64)
    pad = -lead % STEP
    room = -(-(pad + sizes) // STEP) * STEP
    begin = np.cumsum(room) - room + pad
    data = np.zeros(int(room.sum()) + LENGTH + STEP, np.uint8)
    data[_places(begin, sizes)] = text
    count = sizes - LENGTH + 1
    starts = _places(begin, count)
    low = -(-begin // STEP) * STEP
    aligned = _places(low // STEP, (begin + count - 1 + STEP - 1) // STEP - low // STEP + 1) * STEP
    owners = np.repeat(heads["id"], count)
    earlier = first_owners(data, aligned, starts, owners) < owners
    context = np.repeat(np.arange(len(heads)), count)
    shift = heads["start"] - begin
    names = ["id", "start", "end", "string"]
    hit = np.flatnonzero(earlier)
    if len(hit):
        fresh = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(context[hit]) != 0)])
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(hit)) - 1
        moved = shift[context[hit[first]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[hit[first]]), pa.array(starts[hit[first]] + moved),
             pa.array(starts[hit[last]] + moved + LENGTH), pa.nulls(len(first), pa.binary())], names)
    if dealt:
        left = np.flatnonzero(~earlier)
        for some in np.array_split(left, len(left) // 50_000 + 1):
            strings = data[starts[some][:, None] + np.arange(LENGTH)]
            place = starts[some] + shift[context[some]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners[some]), pa.array(place), pa.array(place + LENGTH),
                 pa.array([row.tobytes() for row in strings], pa.binary())], names)


def _remove(batches):
    for part in text_slices(batches, "text"):
        texts, kept, removed, spans = part.column("text").to_pylist(), [], [], []
        for i, text in enumerate(texts):
            ranges = [part.column(c)[i].values for c in ("starts", "ends")]
            ranges = None if ranges[0] is None else [r.to_numpy() for r in ranges]
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            if ranges is not None:
                np.add.at(edges, ranges[0], 1)
                np.add.at(edges, ranges[1], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``kept`` bytes, and how many bytes and spans were removed, for every row.

    A byte is removed if it lies in a string of 50 bytes that also starts in a
    document with a smaller key. Texts are UTF-8; null counts as empty, and
    texts under 50 bytes stay whole. Keys are integers and not null; rows that
    repeat a key are one document to others and never repeat each other.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    documents, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(1, -(-size // BUCKET_BYTES))
    # Whole copies go first: they need no search, however many there are.
    digests = stored(docs.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size"))
                     .where(F.col("size") >= LENGTH), "repeats")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    copies = stored(digests.join(firsts, "digest").where("id > first").select("id", "size").distinct(), "repeats")
    others = docs.join(copies.select("id"), "id", "left_anti")

    often = (others.select("text").mapInArrow(_counted, "anchor long, times long").groupBy("anchor")
             .agg(F.sum("times").alias("times")).where(F.col("times") > max(FREQUENT, documents // FREQUENT_SHARE)))
    often = often.toArrow().sort_by("anchor")
    frequent = docs.sparkSession.sparkContext.broadcast(
        (often.column("anchor").to_numpy(), -(-often.column("times").to_numpy() // FREQUENT)))
    shared = stored(others.mapInArrow(_posted(buckets, frequent), "bucket long, anchors binary, ids binary")
                    .repartition(buckets, "bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_shared, "id long, anchor long"), "repeats")
    wanted = shared.groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    # Any document may hold a frequent anchor.
    found = stored(others.join(wanted.hint("merge"), "id", "left" if len(often) else "inner")
                   .select("id", "text", "anchors")
                   .mapInArrow(_contexts(buckets, frequent), "bucket long, heads binary, text binary")
                   .repartition(buckets, "bucket").sortWithinPartitions("bucket")
                   .mapInArrow(_covered(buckets), "id long, start long, end long, string binary"), "repeats")
    ranges = found.where("string is null").select("id", "start", "end")
    if len(often):
        # At most one owner of each string is left per bucket.
        first = F.min("id").over(Window.partitionBy("string"))
        ranges = ranges.union(found.where("string is not null").withColumn("first", first)
                              .where("id > first").select("id", "start", "end"))
    whole = copies.select("id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    removed = (stored(ranges.union(whole), "repeats").groupBy("id")
               .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (docs.join(removed.hint("merge"), "id", "left").select("id", "text", "starts", "ends")
            .mapInArrow(_remove, "id long, kept binary, n_removed long, n_spans long")
            .withColumnRenamed("id", key))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats earlier documents, and a digest of the rest, for every document."""
    return without_repeats(read_corpus(spark, data_dir)).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
