"""Hashes of words and of word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seqframe.llm.batches import text_bytes

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[65:91] = _FOLD[97:123]
_IS_SPACE = np.isin(np.arange(256), SPACES)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, INVERSE)):
            _powers[i] = np.concatenate([np.ones(1, np.uint64),
                                         np.cumprod(np.full(size - 1, base, np.uint64))])
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` bytes."""
    power, inverse = _power_tables(len(data) + 1)
    values = data.astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:len(data)])])
    return mix((sums[length:] - sums[:-length]) * inverse[:len(data) - length + 1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A-Z lower-cased, and where each text's words start."""
    data, starts = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    space = _IS_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[1:] = space
    before[starts] = True
    first = np.flatnonzero(~space & before[:-1])
    before[:-1] = space
    before[-1] = True
    after = before[1:].copy()
    after[starts[1:][starts[1:] > 0] - 1] = True
    end = np.flatnonzero(~space & after) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_FOLD[data] * power[:len(data)])])
    return mix((sums[end] - sums[first]) * inverse[first]), np.searchsorted(first, starts)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words (across texts, too)."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i:i + count]
    return mix(total)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's sorted distinct word sequences; a shorter text is one sequence."""
    words, starts = word_hashes(texts)
    hashes = sequence_hashes(words, length)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(hashes[a:b - length + 1]))
        else:
            out.append(sequence_hashes(words[a:b], b - a) if b > a else words[:0])
    return out
