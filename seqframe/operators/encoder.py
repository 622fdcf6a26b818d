"""Sequence encoder: app-id embeddings learned from co-occurrence in the
ordered lists, pooled over the framed sequence, with a masked-token head.

Training looks at the same pairs of close neighbours as skip-gram does. The
vectors are fitted to how much more often than by chance two ids are
neighbours, which takes a few passes over the sequences: each task sums up
the neighbours' vectors for every id, and only these sums leave it. The
embedding table is bounded by the vocabulary cap, so inference ships it once to every task and evaluates whole Arrow batches
with NumPy (no shuffle):

* ``embed``: the sequence vector is the mean of the embeddings of the
  framed app positions (known apps and the unknown-app id) (the output read at the CLS position of a
  pooled encoder);
* ``masked_predictions``: each masked position has a context of its own, the
  mean embedding of the apps around it. How well an id fits that context
  raises or lowers its overall frequency, and an id that the list already has
  is unlikely. Softmax cross-entropy against the true id gives the loss and
  the arg-max the predicted id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe import config
from seqframe.session import spread

# Positions on either side that make up the context of a masked one.
WINDOW = 10
# Log odds of an id that the list already has elsewhere.
REPEATED = -3.0
# How far a fitting context moves the log frequency of an id.
CONTEXT_WEIGHT = 2.0
# Product of two vectors whose ids are neighbours twice as often as by chance; of the
# values tried, this one gave the lowest validation loss with few and with many ids.
NEIGHBOUR_WEIGHT = 0.72
# Masked positions scored at once, so that their scores stay in the processor's cache.
SCORED_POSITIONS = 64
# Scores up to this size need no shift before they are exponentiated in single precision.
PLAIN_SCORE = 60
# Sequences pooled at once: bounds the embeddings held by a task.
POOLED_ROWS = 256


class Encoder(NamedTuple):
    """Embeddings (one row per id) and log frequencies of the ids."""

    vectors: np.ndarray
    log_share: np.ndarray


def _neighbour_sums(ids: pa.ListArray, vectors: np.ndarray, window: int) -> np.ndarray:
    """Per column of ``vectors`` (one row each) and id: the sum over all neighbours of that id.

    The weight falls evenly with the distance, to nothing beyond the window.
    """
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    word = _is_word(flat) & (flat < vectors.shape[1])
    row = np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(ids), 0).to_numpy())[word]
    # One sequence after the other, with padding between them that is no one's neighbour.
    line = np.full((len(ids) + 1) * window + len(row), config.PAD_ID)
    line[np.arange(len(row)) + (row + 1) * window] = flat[word]
    weights = 1 - np.abs(np.arange(-window, window + 1)) / (window + 1)
    weights[window] = 0
    sums = np.stack([np.bincount(line, np.convolve(column[line], weights, "same"), vectors.shape[1])
                     for column in vectors])
    sums[:, config.PAD_ID] = 0
    return sums


def _sum_neighbours(sequences: DataFrame, ids_col: str, vectors: np.ndarray, window: int) -> np.ndarray:
    """One pass over all sequences: the summed vectors of each id's neighbours, one row per id."""
    width, size = vectors.shape[1], len(vectors)
    shared = sequences.sparkSession.sparkContext.broadcast(np.ascontiguousarray(vectors.T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, size))
        for batch in batches:
            sums += _neighbour_sums(batch.column(0), shared.value, window)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, sums[:, seen])],
                                         ["id", *(f"s{i}" for i in range(width))])

    columns = [f"s{i}" for i in range(width)]
    found = (sequences.select(ids_col).mapInArrow(run, "id int, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("id").agg(*[F.sum(c).alias(c) for c in columns])).toArrow()
    sums = np.zeros((size, width))
    sums[found.column("id").to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
    return sums


def embeddings_by_pass(sequences: DataFrame, ids_col: str, vocab_size: int, vector_size: int = 32,
                       window: int = 5, passes: int = 3, seed: int = config.SEED) -> Iterator[DataFrame]:
    """Id embeddings after each pass over the sequences: (id int, vector array<float>).

    App ids and the unknown-app id are words; padding and framing ids are
    not. Without any neighbours the table is empty (every vector stays zero).
    The product of two vectors grows with how much more often than by chance
    their ids are neighbours. Each pass is a step of subspace
    iteration, so later ones only refine the vectors.
    """
    spark = sequences.sparkSession
    schema = "id int, vector array<float>"
    words = np.random.default_rng(seed).standard_normal((vocab_size, vector_size))
    words[[config.PAD_ID, config.CLS_ID, config.SEP_ID, config.MASK_ID]] = 0
    ones = np.ones((vocab_size, 1))
    ones[config.PAD_ID] = 0
    for _ in range(passes):
        sums = _sum_neighbours(sequences, ids_col, np.hstack([words, ones]), window)
        near = sums[:, -1]
        ids = np.flatnonzero(near > 0)
        if len(ids) == 0:
            yield spark.createDataFrame([], schema)
            continue
        root = np.sqrt(near[ids] / near.sum())[:, None]
        start = root * words[ids]
        moved = sums[ids, :-1] / near.sum() / root - root * (root.T @ start)
        # The same step for an orthonormal basis of where it started.
        basis, size, turn = np.linalg.svd(start, full_matrices=False)
        kept = size > size[0] * 1e-9
        basis, moved = basis[:, kept], moved @ (turn[kept].T / size[kept])
        strength, mix = np.linalg.eigh((basis.T @ moved + moved.T @ basis) / 2)
        axes = moved @ mix
        axes *= np.sqrt(np.maximum(strength, 0) * NEIGHBOUR_WEIGHT) / np.maximum(np.linalg.norm(axes, axis=0), 1e-12)
        vectors = np.zeros((len(ids), vector_size), np.float32)
        vectors[:, :axes.shape[1]] = axes / root
        yield spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), schema)
        words = np.zeros_like(words)
        words[ids, :moved.shape[1]] = np.linalg.qr(moved)[0] / root


def id_counts(sequences: DataFrame, ids_col: str) -> DataFrame:
    """How often each id occurs: (id int, count long)."""
    return (sequences.select(F.explode(ids_col).alias("id")).groupBy("id")
            .agg(F.count(F.lit(1)).alias("count")))


def load_encoder(vectors: DataFrame, counts: DataFrame, vocab_size: int, dim: int) -> Encoder:
    """Dense tables over all ids, to be broadcast; ids without a vector stay zero.

    Both inputs have at most ``vocab_size`` rows (the vocabulary cap). Every
    possible target counts once more than it was seen.
    """
    mat = np.zeros((vocab_size, dim), np.float32)
    seen = np.ones(vocab_size)
    for r in vectors.where(F.col("id").between(0, vocab_size - 1)).collect():
        mat[r["id"]] = r["vector"]
    for r in counts.where(F.col("id").between(0, vocab_size - 1)).collect():
        seen[r["id"]] += r["count"]
    # Padding, framing and mask ids are never targets; [UNK] is.
    seen[[config.PAD_ID, config.CLS_ID, config.SEP_ID, config.MASK_ID]] = 0
    with np.errstate(divide="ignore"):
        return Encoder(mat, np.log(seen / seen.sum()).astype(np.float32))


def _list_matrix(arr: pa.Array, width: int) -> np.ndarray:
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(arr), width)


def _is_word(ids: np.ndarray) -> np.ndarray:
    return (ids == config.UNK_ID) | (ids >= config.FIRST_APP_ID)


def _context(ids: np.ndarray, keep: np.ndarray, emb: np.ndarray) -> np.ndarray:
    vecs = emb[ids] * keep[..., None]
    n = np.maximum(keep.sum(axis=1, keepdims=True), 1)
    return vecs.sum(axis=1) / n


def pool(ids: np.ndarray, mask: np.ndarray, emb: np.ndarray) -> np.ndarray:
    """The mean embedding of each row's framed apps, some rows at a time."""
    pooled = np.empty((len(ids), emb.shape[1]), np.float32)
    for start in range(0, len(ids), POOLED_ROWS):
        some = slice(start, start + POOLED_ROWS)
        keep = (mask[some] == 1) & _is_word(ids[some]) & (ids[some] < emb.shape[0])
        pooled[some] = _context(np.clip(ids[some], 0, emb.shape[0] - 1), keep, emb)
    return pooled


def embed(df: DataFrame, emb_bc, key_cols: list[str], max_len: int = config.MAX_LEN,
          ids_col: str = "input_ids", mask_col: str = "attention_mask") -> DataFrame:
    """One pooled vector per row (``embedding array<float>``), keys kept."""
    schema_fields = [df.schema[c] for c in key_cols]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emb = emb_bc.value.vectors
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pooled = pool(_list_matrix(batch.column(ids_col), max_len), _list_matrix(batch.column(mask_col), max_len), emb)
            cols = {c: batch.column(c) for c in key_cols}
            ends = np.arange(0, pooled.size + 1, emb.shape[1], dtype=np.int32)
            cols["embedding"] = pa.ListArray.from_arrays(ends, pooled.ravel())
            yield pa.RecordBatch.from_pydict(cols)

    from pyspark.sql import types as T
    schema = T.StructType(schema_fields + [T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return df.select(*key_cols, ids_col, mask_col).mapInArrow(run, schema)


def masked_predictions(df: DataFrame, emb_bc, key_cols: list[str],
                       max_len: int = config.MAX_LEN) -> DataFrame:
    """One row per masked position: keys, pos, label, pred_id and loss."""
    from pyspark.sql import types as T
    fields = [df.schema[c] for c in key_cols]
    schema = T.StructType(fields + [T.StructField("pos", T.IntegerType()),
                                    T.StructField("label", T.IntegerType()),
                                    T.StructField("pred_id", T.IntegerType()),
                                    T.StructField("loss", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = emb_bc.value
        v = len(model.vectors)
        around = np.concatenate([np.arange(-WINDOW, 0), np.arange(1, WINDOW + 1)])
        # Only what sets an id apart from the average one says how well it fits.
        centred = model.vectors - model.vectors.mean(axis=0)
        ones = np.ones(v, np.float32)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = _list_matrix(batch.column("input_ids"), max_len).astype(np.int64)
            mask = _list_matrix(batch.column("attention_mask"), max_len)
            labels = _list_matrix(batch.column("labels"), max_len).astype(np.int64)
            keep = (mask == 1) & (labels == config.IGNORE_LABEL) & _is_word(ids) & (ids < v)
            ids = np.where(keep, ids, config.PAD_ID)
            every_row, every_pos = np.nonzero(labels != config.IGNORE_LABEL)
            targets = labels[every_row, every_pos]
            best, losses = np.empty(len(targets), np.int32), np.empty(len(targets))
            for start in range(0, len(every_row), SCORED_POSITIONS):
                some = slice(start, start + SCORED_POSITIONS)
                rows, pos, target = every_row[some], every_pos[some], targets[some]
                near = pos[:, None] + around
                inside = (near >= 0) & (near < max_len)
                near = np.clip(near, 0, max_len - 1)
                context = _context(ids[rows[:, None], near], keep[rows[:, None], near] & inside, centred)
                logits = (CONTEXT_WEIGHT * context).astype(np.float32) @ centred.T
                logits += model.log_share
                present = ids[rows]
                known = np.take_along_axis(logits, present, axis=1)
                known[present != config.UNK_ID] += REPEATED
                np.put_along_axis(logits, present, known, axis=1)
                each = np.arange(len(rows))
                best[some] = logits.argmax(axis=1)
                top = logits[each, best[some]]
                fit = np.where((target >= 0) & (target < v), logits[each, np.clip(target, 0, v - 1)], -np.inf)
                shift = np.where(np.abs(top) > PLAIN_SCORE, top, np.float32(0))
                if shift.any():
                    logits -= shift[:, None]
                losses[some] = np.log(np.exp(logits, out=logits) @ ones) + shift - fit
            out = {c: batch.column(c).take(pa.array(every_row)) for c in key_cols}
            out["pos"] = pa.array(every_pos.astype(np.int32))
            out["label"] = pa.array(targets.astype(np.int32))
            out["pred_id"] = pa.array(best)
            out["loss"] = pa.array(losses)
            yield pa.RecordBatch.from_pydict(out)

    # Scoring costs far more than moving the examples, which are small as files.
    return spread(df.select(*key_cols, "input_ids", "attention_mask", "labels")).mapInArrow(run, schema)
