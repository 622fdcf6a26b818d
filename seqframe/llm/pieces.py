"""SentencePiece encoding and decoding with a table of each prefix's last token.

A merge-type model joins the neighbours whose piece scores highest, leftmost
first. In such a result every two neighbouring tokens are also what their
joined text alone is merged into, and each prefix of a text has exactly one
last token that meets this test with the token before it. One pass over the
text therefore finds the ids: an automaton lists the pieces that end at each
position, the pair test leaves one of them, and the ids are read backwards.

No piece reaches across the start of a word, so texts are cut there and each
distinct fragment is encoded once for many places.
"""

from __future__ import annotations

import codecs
import os
import re
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as proto

from seqframe.llm.batches import kept_model, read_corpus, small_batches, text_slices

SPACE = "▁"
# Fragments, and pairs of tokens, that a worker remembers before it starts afresh.
CACHE_FRAGMENTS, CACHE_PAIRS = 800_000, 1_000_000
# Longer fragments hardly ever come again.
CACHED_LENGTH = 40


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class PieceEncoder:
    """Encodes and decodes with a merge-type SentencePiece model (the bytes of its file)."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto.FromString(model)
        kinds = proto.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE:
            raise ValueError("the model must be of the merge type")
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or not rules.add_dummy_prefix or spec.trainer_spec.treat_whitespace_as_suffix
                or spec.denormalizer_spec.precompiled_charsmap):
            raise ValueError("the model must take texts as they are, with a space before the first word")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("the model must have neither user-defined nor unused pieces")
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self._scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("no piece may reach across the start of a word")
        # A character without a piece of its own becomes its bytes, or the unknown id.
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self._unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self._neighbours = {p[i:i + 2] for p in self._ids for i in range(len(p) - 1)}
        self._names = [p.piece for p in spec.pieces]
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.CONTROL:
                self._names[i] = ""
            elif p.type == kinds.UNKNOWN:
                self._names[i] = spec.trainer_spec.unk_surface
        for byte, i in self._bytes.items():
            # Bytes beyond ASCII wait as lone surrogates until their neighbours are known.
            self._names[i] = chr(byte if byte < 128 else 0xDC00 + byte)
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        # New lines are in no piece of the usual models; cutting there as well makes fragments repeat more.
        line = "" if any("\n" in p for p in self._ids) else "\n"
        self._cut = re.compile(f"{line}|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" if line
                               else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._known: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` merged step by step: the highest score first, then the leftmost place."""
        parts = list(text)
        scores = self._scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, before: str, token: str) -> bool:
        """Whether two tokens stay apart, and whole, when their joined text is merged."""
        pair = (before, token)
        found = self._pairs.get(pair)
        if found is None:
            if len(self._pairs) >= CACHE_PAIRS:
                self._pairs.clear()
            found = self.merged(before + token) == ([before, token] if before else [token])
            self._pairs[pair] = found
        return found

    def tokens(self, text: str) -> list[str]:
        """The tokens of a fragment, by the last token of each of its prefixes."""
        follows = self._follows
        last = [""] * (len(text) + 1)
        place = 0
        for end, token in self._matches.iter(text):
            end += 1
            while place < end - 1:
                # All matches that end here are seen; none fitted, so the character stands alone.
                place += 1
                if not last[place]:
                    last[place] = text[place - 1]
            if not last[end] and follows(last[end - len(token)], token):
                last[end] = token
        for end in range(place + 1, len(text) + 1):
            if not last[end]:
                last[end] = text[end - 1]
        out = []
        end = len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _fragment(self, text: str) -> tuple[int, ...]:
        """Ids of a fragment that is not known yet."""
        word = len(text.rstrip(string.punctuation))
        if 0 < word < len(text) and text[word - 1:word + 1] not in self._neighbours:
            # No piece joins the word to the marks after it, and the word alone may be known.
            return ((self._known.get(text[:word]) or self._fragment(text[:word]))
                    + (self._known.get(text[word:]) or self._fragment(text[word:])))
        ids: list[int] = []
        for token in self.tokens(text):
            found = self._ids.get(token)
            if found is not None:
                ids.append(found)
            elif self._bytes:
                ids += [self._bytes[b] for b in token.encode()]
            else:
                ids.append(self._unknown)
        if len(text) <= CACHED_LENGTH:
            if len(self._known) >= CACHE_FRAGMENTS:
                self._known.clear()
            self._known[text] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, without begin or end ids; none for a null or empty text."""
        if not text:
            return []
        known, ids = self._known, []
        for fragment in self._cut(SPACE + text.replace(" ", SPACE)):
            ids += known.get(fragment) or self._fragment(fragment)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no valid UTF-8 become U+FFFD each."""
        names = self._names
        text = "".join([names[i] for i in ids])
        text = text.removeprefix(SPACE).replace(SPACE, " ")
        if text.isascii():
            return text
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace_each_byte")


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, then decode its ids again.

    Returns one row per input row: ``key``, ``ids`` (array<int>) and
    ``decoded``. A null or empty text has no ids and decodes to an empty
    string; repeated rows stay repeated; other columns are left out.
    """
    # The model file: its size depends on the vocabulary alone.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = kept_model(PieceEncoder, shared.value)
        for part in text_slices(batches, "text"):
            ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([encoder.decode(x) for x in ids], pa.string())], ["key", "ids", "decoded"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return (small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, schema).withColumnRenamed("key", key))


def default_model() -> bytes:
    """The merge-type piece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text, for every document."""
    coded = encode_pieces(read_corpus(spark, data_dir), default_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
