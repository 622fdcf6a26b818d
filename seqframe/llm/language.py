"""Language identification by cross-parsing entropy.

One suffix automaton per language holds every substring of its labelled text.
A document is cut, from left to right, into the longest phrases that occur in
a language's text; few phrases mean that the language explains the document
well. The count times the bits needed to point at a phrase, per byte of text,
estimates the cross-entropy, and the lowest estimate wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.batches import kept_model, read_corpus, small_batches, text_bytes, text_slices

UNKNOWN = "und"
# Labelled text learned per language: so many documents, and bytes in all.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 64, 40_000
# Texts are parsed in blocks side by side; a block's end also ends a phrase.
BLOCK = 512


def _symbols() -> np.ndarray:
    """Symbol of each byte: a letter's lower case, 1 for any other ASCII character."""
    table = np.ones(256, np.uint8)
    for upper, lower in zip(range(65, 91), range(97, 123)):
        table[upper] = table[lower] = lower
    table[128:] = np.arange(128, 256)
    return table


SYMBOLS = _symbols()


def symbols_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with runs of non-letters shortened to one, and the new text starts."""
    codes = SYMBOLS[data]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
    keep[starts[:-1][starts[:-1] < len(codes)]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Counts phrases of many texts against every language at once."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [name for name, _ in samples]
        coded = [symbols_of(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0].tobytes()
                 for _, text in samples]
        used = sorted(set(b"".join(coded)))
        # Column 0 stands for symbols never seen in a sample, the last one for padding.
        self._column = np.zeros(256, np.uint8)
        self._column[used] = np.arange(1, len(used) + 1)
        self._width, self._pad = len(used) + 2, len(used) + 1
        tables, self._roots = [], []
        first = 0
        for text in coded:
            moves = suffix_automaton(text)
            start = np.full(self._width, first << 1 | 1, np.int32)
            for c, to in moves[0].items():
                start[self._column[c]] = (first + to) << 1 | 1
            # A missing transition ends the phrase: start anew with the same symbol.
            table = np.tile(start, (len(moves), 1))
            for state, out in enumerate(moves):
                if state:
                    for c, to in out.items():
                        table[state, self._column[c]] = (first + to) << 1
            table[:, self._pad] = first << 1
            tables.append(table)
            self._roots.append(first)
            first += len(moves)
        self._table = np.concatenate(tables).ravel()
        self._bits = np.array([np.log2(max(2, len(text))) for text in coded])

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Estimated bits per symbol of each text (rows) under each language (columns)."""
        codes, starts = symbols_of(*text_bytes(texts))
        codes = self._column[codes]
        sizes = np.diff(starts)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = starts[owner] + within * BLOCK
        left = np.minimum(starts[owner + 1] - begin, BLOCK)
        order = np.argsort(-left, kind="stable")
        owner, begin, left = owner[order], begin[order], left[order]
        codes = np.concatenate([codes, np.zeros(BLOCK, np.uint8)])
        state = np.repeat(np.array(self._roots, np.int32)[:, None], len(owner), 1)
        phrases = np.zeros(state.shape, np.int32)
        for i in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -i, side="left"))
            moved = self._table[state[:, :live] * self._width + codes[begin[:live] + i]]
            phrases[:, :live] += moved & 1
            state[:, :live] = moved >> 1
        counts = np.stack([np.bincount(owner, p, len(sizes)) for p in phrases], 1)
        return counts * self._bits / np.maximum(sizes, 1)[:, None]


def language_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     documents: int = SAMPLE_DOCUMENTS,
                     size: int = SAMPLE_BYTES) -> tuple[tuple[str, bytes], ...]:
    """Labelled text per language from a random sample of bounded size.

    Documents are picked by hash from the keys alone; only then are their
    texts read. Null labels and null texts are left out.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    place = F.xxhash64(key)
    picked = (labelled.groupBy(lang, F.pmod(place, F.lit(documents)).alias("place"))
              .agg(F.min_by(key, place).alias("picked")).collect())
    rows = (labelled.where(F.col(key).isin([r.picked for r in picked]))
            .select(lang, F.substring(text, 1, size // 8)).orderBy(key).collect() if picked else [])
    texts: dict[str, bytes] = {}
    for name, part in sorted(rows, key=lambda r: r[0]):
        texts[name] = (texts.get(name, b"") + part.encode() + b"\n")[:size]
    return tuple(texts.items())


def has_letters(text: Column) -> Column:
    """Whether a text can have a language at all; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], text: str = "text",
             carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns as a struct ``row``, ``lang_pred`` and ``score`` for every row.

    The score is how far the best language lies ahead of the second, from 0
    (equal) to 1. A text that is null or has no letters is ``und`` with score
    0, as is every text when there are no samples; equally good languages are
    decided by name. Repeated rows stay repeated.
    """
    def parse(batches):
        parser = kept_model(CrossParser, samples)
        names = np.array([*parser.languages, UNKNOWN], object)
        for part in text_slices(batches, "text"):
            found = parser.entropies(part.column("text"))
            best = found.argmin(1)
            ranked = np.sort(found, 1)
            second = ranked[:, 1] if found.shape[1] > 1 else np.full(len(found), np.inf)
            score = np.clip(1 - ranked[:, 0] / np.maximum(second, 1e-9), 0, 1)
            known = part.column("letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["row", "lang_pred", "score"])

    rows = small_batches(docs).select(F.struct(*carry).alias("row"), F.col(text).alias("text"),
                                      has_letters(F.col(text)).alias("letters"))
    if not samples:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(parse, f"row {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """A third of the documents, never learned from."""
    return F.crc32(key.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_corpus(spark, data_dir)
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, samples).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
