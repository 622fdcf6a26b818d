"""Shared parts of the operators that find spans in texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import small_batches, text_slices

# A found span: its kind, code-point start and end, and whether a fixed pattern gave it.
Span = tuple[str, int, int, bool]
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("base", pa.bool_())]))


def find_spans(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]],
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` for every row; ``finder`` is built once per task.

    Null and empty texts have no spans, and repeated rows stay repeated.
    """
    def scan(batches):
        find = finder()
        for part in text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "base"), s)) for s in find(t or "")]
                     for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, SPANS)], ["key", "spans"])

    rows = small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, spans array<struct<kind:string,start:long,end:long,base:boolean>>"
                           ).withColumnRenamed("key", key)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def base_count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.base & (s.kind == kind))).cast("long").alias("n_" + kind)


def base_digest() -> Column:
    return F.sha2(joined(F.filter("spans", lambda s: s.base)), 256).alias("base_sha256")


def sample_texts(docs: DataFrame, pattern: str, count: int, size: int, key: str = "doc_id",
                 text: str = "text") -> list[str]:
    """Beginnings of at most ``count`` texts that match a pattern, picked by hash of their keys."""
    place = F.xxhash64(key)
    some = docs.where(F.col(text).rlike(pattern))
    picked = [r[1] for r in some.groupBy(F.pmod(place, F.lit(count))).agg(F.min_by(key, place)).collect()]
    rows = docs.where(F.col(key).isin(picked)).select(key, F.substring(text, 1, size)).collect() if picked else []
    return [t for _, t in sorted(rows, key=lambda r: r[0]) if t]


def climb(gradient: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], steps: int,
          rate: float = 0.1, decay: float = 1e-3) -> np.ndarray:
    """Maximise a penalised log-likelihood by Adam steps from zero."""
    weights, mean, spread = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for step in range(1, steps + 1):
        slope = gradient(weights) - decay * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights = weights + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights
