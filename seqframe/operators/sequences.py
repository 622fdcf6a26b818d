"""Fixed-length model inputs: framing, padding, masks and per-row counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqframe import config


def _ids(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.array().cast("array<int>"))


def framed_ids(ids: str | Column, max_len: int = config.MAX_LEN) -> Column:
    """``[CLS] + first max_len-2 ids + [SEP]``; a null list frames as ``[CLS, SEP]``."""
    if max_len < 2:
        raise ValueError("max_len must hold at least [CLS] and [SEP]")
    return F.concat(F.array(F.lit(config.CLS_ID)),
                    F.slice(_ids(ids), 1, max_len - 2),
                    F.array(F.lit(config.SEP_ID)))


def pad_right(arr: Column, max_len: int, value: int) -> Column:
    """Right-pad an array with ``value`` up to ``max_len`` entries."""
    return F.concat(arr, F.array_repeat(F.lit(value), F.lit(max_len) - F.size(arr)))


def input_ids(ids: str | Column, max_len: int = config.MAX_LEN) -> Column:
    """Framed and padded ids of length ``max_len``."""
    return pad_right(framed_ids(ids, max_len), max_len, config.PAD_ID)


def framed_attention_mask(ids: str | Column, max_len: int = config.MAX_LEN) -> Column:
    """1 on the framed positions and 0 on the padding, length ``max_len``."""
    n = F.least(F.size(_ids(ids)), F.lit(max_len - 2)) + 2
    return F.concat(F.array_repeat(F.lit(1), n),
                    F.array_repeat(F.lit(0), F.lit(max_len) - n))


def attention_mask_from_ids(input_ids_col: str | Column) -> Column:
    """Default mask of a padded id array: 1 wherever the id is not padding."""
    c = F.col(input_ids_col) if isinstance(input_ids_col, str) else input_ids_col
    return F.transform(c, lambda x: F.when(x != config.PAD_ID, 1).otherwise(0))


def valid_count(ids: str | Column, max_len: int = config.MAX_LEN) -> Column:
    """Known apps (ids >= 5) among the first ``max_len - 2`` ids; 0 for null or []."""
    head = F.slice(_ids(ids), 1, max_len - 2)
    return F.size(F.filter(head, lambda x: x >= config.FIRST_APP_ID)).cast("int")


def list_length(col: str | Column) -> Column:
    """Length of a list column as an int, null for a null list."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(c).cast("int"))
