"""Shared helpers: reading the text tables and walking Arrow batches in bounded memory."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from seqframe.session import output_path

# Text handled at once inside a task. Temporary arrays take up to about forty
# bytes per byte of text, so this bounds a Python worker's memory.
SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000

_kept: dict[str, Any] = {}


def kept_model(build: Callable[[Any], Any], source: Any) -> Any:
    """``build(source)``, kept in a worker process for its next tasks.

    Only one model is kept: the memory is free again before the next is built.
    """
    if _kept.get("source") != source or _kept.get("build") is not build:
        drop_model()
        _kept.update(build=build, source=source, model=build(source))
        free_memory()
    return _kept["model"]


def drop_model() -> None:
    """Forget the model of earlier tasks. Steps without one call this, as workers outlive a step."""
    if _kept:
        _kept.clear()
        free_memory()


def free_memory() -> None:
    """Give unused memory back to the system.

    A worker process would otherwise keep it while it waits for its next task.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Only the GNU C library has it.
    if trim:
        trim(0)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A text table as it is stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_batches(docs: DataFrame) -> DataFrame:
    """Have Spark send texts to Python tasks in batches of at most ``BATCH_ROWS`` rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, BATCH_ROWS)
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared output folder and read it back.

    Later steps then start from the files, also after executors are lost, and
    Spark knows the table's size. Each call writes a folder of its own.
    """
    path = output_path(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``max_bytes`` of text per slice.

    A single longer text still comes whole, alone in its slice. After the last
    one, the memory that the slices needed is given back.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    free_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by integer ``keys`` so that no run of equal keys is split.

    Yields a table and the row where each of its runs starts, with the table's
    length at the end.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        columns = [np.concatenate([b.column(k).to_numpy() for b in rest]) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(change):
            table = pa.Table.from_batches(rest)
            yield table.slice(0, change[-1]).combine_chunks(), np.concatenate([[0], change])
            rest = table.slice(change[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, np.array([0, table.num_rows])
