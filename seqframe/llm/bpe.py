"""Byte-pair encoding and decoding of whole corpora, split at forced boundaries.

Two neighbouring symbols that never stand next to each other inside any
vocabulary token can never be merged, so a text may be cut between them and
the fragments encoded on their own: the joined ids equal those of the whole
text. White space is such a boundary wherever the tokenizer drops it, which
turns a corpus into few distinct fragments; each is encoded once per task
and its ids are then looked up for every place where it stands.
"""

from __future__ import annotations

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE

from seqframe.llm.batches import kept_model, read_corpus, small_batches, text_slices

# Distinct fragments, and distinct words, a worker remembers before it starts afresh.
CACHE_ENTRIES, CACHE_WORDS = 400_000, 100_000
# Text encoded at once: the longer, the more often a fragment is met again.
ENCODED_BYTES = 2 << 20
# Fragments that are normalised and split into words in one call.
JOINED_FRAGMENTS = 2_000
_END = ("", (float("inf"), 0))


class FragmentEncoder:
    """Encodes white-space-free fragments with a BPE tokenizer definition (its JSON text)."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        if tokenizer.pre_tokenizer is None or tokenizer.pre_tokenizer.pre_tokenize_str(" \n"):
            raise ValueError("the tokenizer must drop white space between words")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
               for t in spec["added_tokens"]):
            raise ValueError("added tokens must match the raw text exactly")
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decode = None if tokenizer.decoder is None else tokenizer.decode
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = (re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split
                       if self._special else lambda text: [text])
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._last = tokenizer.model.tokenize
        self._inner = BPE(vocab=model["vocab"], merges=merges).tokenize if suffix else self._last
        plain = [t.removesuffix(suffix) for t in model["vocab"]]
        self._joined = {t[i:i + 2] for t in plain for i in range(len(t) - 1)}
        names = [""] * (max([*model["vocab"].values(), *self._special.values()]) + 1)
        for token, i in [*model["vocab"].items(), *self._special.items()]:
            names[i] = token
        self._names = pa.array(names, pa.string())
        self._known_words: dict[str, tuple[int, ...]] = {}
        self._forget()

    def cuts(self, word: str) -> list[int]:
        """Positions in ``word`` where no token can reach across."""
        joined = self._joined
        return [i for i in range(1, len(word)) if word[i - 1:i + 1] not in joined]

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-tokenized word, cut at its forced boundaries."""
        found = self._known_words.get(word)
        if found is None:
            ids, start = [], 0
            for cut in self.cuts(word):
                ids += [t.id for t in self._inner(word[start:cut])]
                start = cut
            found = tuple(ids + [t.id for t in self._last(word[start:])])
            if len(self._known_words) >= CACHE_WORDS:
                self._known_words.clear()
            self._known_words[word] = found
        return found

    def _with_special(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for part in self._split(text):
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for word, _ in self._words(self._normalize(part)):
                    ids += self._word(word)
        return tuple(ids)

    def fragments(self, texts: list[str]) -> list[tuple[int, ...]]:
        """Ids of fragments of raw text that hold no ASCII white space."""
        normal = self._normalize(" ".join(texts))
        parts = normal.split(" ")
        if len(parts) != len(texts) or any(s in normal for s in self._special):
            # Rare: other white space inside a fragment, or an added token's text.
            return [self._with_special(t) for t in texts]
        out: list[tuple[int, ...]] = []
        words = iter(self._words(normal))
        word, (start, _) = next(words, _END)
        end = -1
        for part in parts:
            end += len(part) + 1
            ids: tuple[int, ...] = ()
            while start < end:
                ids += self._word(word)
                word, (start, _) = next(words, _END)
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of every text, as a list array."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        rows = self._rows(coded.dictionary).take(coded.indices)
        sizes = self._sizes[rows.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.ListArray.from_arrays(ends[offsets].astype(np.int32),
                                        self._ids.take(rows).flatten())

    def _rows(self, distinct: pa.Array) -> pa.Array:
        """Where the ids of each fragment are kept, after encoding those not seen before."""
        if len(self._texts) >= CACHE_ENTRIES:
            self._forget()
        rows = pc.index_in(distinct, value_set=self._texts)
        unseen = distinct.filter(rows.is_null())
        if len(unseen):
            new = unseen.to_pylist()
            ids = [x for i in range(0, len(new), JOINED_FRAGMENTS)
                   for x in self.fragments(new[i:i + JOINED_FRAGMENTS])]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(sizes.sum()))
            lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), flat)
            self._texts = pa.concat_arrays([self._texts, unseen])
            self._ids = pa.concat_arrays([self._ids, lists])
            self._sizes = np.concatenate([self._sizes, sizes])
            rows = pc.index_in(distinct, value_set=self._texts)
        return rows

    def _forget(self) -> None:
        self._texts = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._sizes = np.empty(0, np.int64)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids, special tokens included."""
        if self._decode:
            return pa.array([self._decode(x, skip_special_tokens=False) for x in ids.to_pylist()],
                            pa.string())
        names = self._names.take(ids.flatten())
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), names), " ")


def read_tokenizer(path: str) -> str:
    """A tokenizer definition; a few megabytes, which tasks get with their closure's broadcast."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode each text, then decode its ids again.

    Returns one row per input row: ``key``, ``ids`` (array<int>) and
    ``decoded``. A null or blank text has no ids and decodes to an empty
    string; repeated rows stay repeated; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        encoder = kept_model(FragmentEncoder, shared.value)
        for part in text_slices(batches, "text", ENCODED_BYTES):
            ids = encoder.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), ids, encoder.decode(ids)],
                                             ["key", "ids", "decoded"])
            pa.default_memory_pool().release_unused()

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return (small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, schema).withColumnRenamed("key", key))


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text, for every document."""
    coded = encode_texts(read_corpus(spark, data_dir), default_tokenizer())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
