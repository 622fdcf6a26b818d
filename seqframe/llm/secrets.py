"""Secret scanning: fixed patterns, and a linear-chain conditional random field.

The field tags every token as begin, inside or outside of a secret from its
shape and its neighbours, and Viterbi decoding picks the best tag sequence of
the whole text. It learns from the corpus itself: what the fixed patterns find
in a bounded sample is taken as labelled, also with its values written in other
lengths and alphabets, and with plain words in place of name and value.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seqframe.llm.batches import read_corpus
from seqframe.llm.spans import Span, base_count, base_digest, climb, find_spans, joined, sample_texts

KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Sampled documents, and characters of each, that the tagger learns from.
SAMPLE_DOCUMENTS, SAMPLE_SIZE = 1500, 20_000
STEPS = 150
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
# Sampled texts are learned from in pieces of so many tokens: all with a secret, and others up to this number.
PIECE_TOKENS, SAMPLE_PIECES = 32, 2000
# A value with the symbols inside it, or a single mark. Padding at its end belongs to a value.
_TOKEN = re.compile(r"""[^\s"'`=:,;()<>\[\]{}|.]+(?:\.+[^\s"'`=:,;()<>\[\]{}|.]+)*(?:={1,2}(?![^\s"'`,;)>\]}]))?|\S""")
_QUOTES, _MARKS = frozenset("\"'`"), frozenset("\"'`=:")
_SECRET_NAME = re.compile("key|token|secret|pass|pwd|auth|credential", re.IGNORECASE)
_CLASSES = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+")
QUOTED, CLOSED, ASSIGNED, NAMED, NUMBERS = 1, 2, 4, 8, 16
CUES, SHAPES = 5, 19
_LETTERS = str.maketrans("0123456789", "QWRTZPLKXV")
FEATURES = SHAPES + CUES
# Distinct tokens whose scores a task remembers before it starts afresh.
CACHE_TOKENS = 100_000


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES) or not text.isascii():
        found += [("assign", m.start(), m.end(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), True) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def cues(tokens: list[str]) -> list[int]:
    """What the neighbours say about every token, as bits."""
    found = [0] * (len(tokens) + 2)
    for first in range(0, len(tokens), 100):
        if sum(map(str.isdigit, tokens[first:first + 100])) > 20:
            found[first:first + 100] = [NUMBERS] * len(found[first:first + 100])
    for i, token in enumerate(tokens):
        if token in _MARKS:
            if token in _QUOTES:
                found[i + 1] |= QUOTED
                if i:
                    found[i - 1] |= CLOSED
            else:
                name = " ".join(tokens[max(0, i - 2):i]) if i and tokens[i - 1] in _QUOTES else tokens[i - 1] if i else ""
                bits = ASSIGNED | NAMED if _SECRET_NAME.search(name) else ASSIGNED
                found[i + 1] |= bits
                if i + 1 < len(tokens) and tokens[i + 1] in _MARKS:
                    found[i + 2] |= bits
    return found[:len(tokens)]


def shape(token: str) -> tuple[bool, ...]:
    """What a token looks like by itself."""
    size, variety = len(token), len(set(token)) / len(token)
    letters = token.isalpha()
    digit = not letters and any(map(str.isdigit, token))
    lower, upper = token != token.upper(), token != token.lower()
    return (True, digit, lower, upper, not token.isalnum(), digit and token.isdigit(), digit and (lower or upper),
            size > 7 and not token.strip("0123456789abcdefABCDEF"), size == 1, 1 < size < 8, 8 <= size < 16,
            16 <= size < 20, 20 <= size < 32, size >= 32, variety > 0.5, variety < 0.2,
            (upper or not letters) and len(_CLASSES.findall(token)) > 3, "/" in token, "@" in token)


def features(tokens: list[str]) -> np.ndarray:
    """One row of binary features per token."""
    bits = np.array(cues(tokens), np.int64)[:, None] >> np.arange(CUES) & 1
    return np.concatenate([np.array([shape(t) for t in tokens], float), bits], 1)


class Chain:
    """Tag and transition weights of the field."""

    def __init__(self, weights: np.ndarray):
        self._shapes = weights[:SHAPES]
        self._cues = ((np.arange(1 << CUES)[:, None] >> np.arange(CUES) & 1) @ weights[SHAPES:FEATURES]).tolist()
        self._moves = weights[FEATURES:].tolist()
        self._known: dict[str, list[float]] = {}
        self._by_shape: dict[tuple[bool, ...], list[float]] = {}

    def _scores(self, token: str) -> list[float]:
        if len(self._known) >= CACHE_TOKENS:
            self._known.clear()
        looks = shape(token)
        scores = self._by_shape.get(looks)
        if scores is None:
            scores = self._by_shape[looks] = (np.array(looks, float) @ self._shapes).tolist()
        if len(token) < 100:
            self._known[token] = scores
        return scores

    def decode(self, tokens: list[str]) -> list[int]:
        """The best tag sequence (Viterbi)."""
        (bb, bi, bo), (ib, ii, io), (ob, _, oo) = self._moves
        known, by_cue, back = self._known, self._cues, []
        # Before the first token lies the outside, at no cost.
        begin = inside = -np.inf
        outside, ob_now, oo_now = 0.0, 0.0, 0.0
        for token, cue in zip(tokens, cues(tokens)):
            b, i, o = known.get(token) or self._scores(token)
            cb, ci, co = by_cue[cue]
            to_b, from_b = outside + ob_now, OUTSIDE
            if begin + bb > to_b:
                to_b, from_b = begin + bb, BEGIN
            if inside + ib > to_b:
                to_b, from_b = inside + ib, INSIDE
            to_o, from_o = outside + oo_now, OUTSIDE
            if begin + bo > to_o:
                to_o, from_o = begin + bo, BEGIN
            if inside + io > to_o:
                to_o, from_o = inside + io, INSIDE
            to_i, from_i = (begin + bi, BEGIN) if begin + bi >= inside + ii else (inside + ii, INSIDE)
            begin, inside, outside = to_b + b + cb, to_i + i + ci, to_o + o + co
            back.append((from_b, from_i, from_o))
            ob_now, oo_now = ob, oo
        last = max((outside, OUTSIDE), (begin, BEGIN), (inside, INSIDE))[1]
        tags = []
        for step in reversed(back):
            tags.append(last)
            last = step[last]
        return tags[::-1]


_START = np.array([0, -np.inf, 0])
_ALLOWED = np.zeros((3, 3))
_ALLOWED[OUTSIDE, INSIDE] = -np.inf


def _sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def train(chains: list[tuple[np.ndarray, list[int]]], steps: int = STEPS) -> np.ndarray:
    """Maximum-likelihood weights, by forward and backward sums over all chains at once."""
    if not chains:
        weights = np.zeros((FEATURES + 3, 3))
        weights[0, OUTSIDE] = 1.0
        return weights
    chains = sorted(chains, key=lambda c: -len(c[1]))
    sizes = np.array([len(tags) for _, tags in chains])
    longest = sizes[0]
    rows = np.zeros((len(chains), longest, FEATURES))
    truth = np.zeros((len(chains), longest, 3))
    moved = np.zeros((3, 3))
    for i, (x, tags) in enumerate(chains):
        rows[i, :len(tags)] = x
        truth[i, np.arange(len(tags)), tags] = 1
        np.add.at(moved, (tags[:-1], tags[1:]), 1)

    flat = rows.reshape(-1, FEATURES)

    def gradient(weights: np.ndarray) -> np.ndarray:
        scores = (flat @ weights[:FEATURES]).reshape(truth.shape)
        ways = weights[FEATURES:] + _ALLOWED
        ahead = np.empty_like(scores)
        ahead[:, 0] = scores[:, 0] + _START
        for t in range(1, longest):
            ahead[:, t] = _sum_exp(ahead[:, t - 1, :, None] + ways, 1) + scores[:, t]
        behind = np.zeros_like(scores)
        pairs = np.zeros((3, 3))
        total = _sum_exp(ahead[np.arange(len(sizes)), sizes - 1], 1)
        for t in range(longest - 2, -1, -1):
            on = sizes > t + 1
            out = scores[on, t + 1] + behind[on, t + 1]
            behind[on, t] = _sum_exp(ways + out[:, None, :], 2)
            pairs += np.exp(ahead[on, t, :, None] + ways + out[:, None, :] - total[on, None, None]).sum(0)
        expected = np.exp(ahead + behind - total[:, None, None])
        expected[np.arange(longest)[None, :] >= sizes[:, None]] = 0
        return np.concatenate([flat.T @ (truth - expected).reshape(-1, 3), moved - pairs]) / len(sizes)

    return climb(gradient, (FEATURES + 3, 3), steps)


def _other_forms(tokens: list[str], tags: list[int]) -> list[tuple[list[str], list[int]]]:
    """A piece with its secrets in other lengths and alphabets, and one with plain words instead."""
    def short(value: str) -> str:
        return value[:5] + value[5:9].translate(_LETTERS).upper()

    def letters(value: str) -> str:
        return value.translate(_LETTERS)[:14]

    def symbols(value: str) -> str:
        return f"{value[:3]}!{letters(value)[3:7]}${value[7:11]}"

    out = [([form(t) if tag == BEGIN else t for t, tag in zip(tokens, tags)], tags) for form in (short, letters, symbols)]
    words = [t for t, tag in zip(tokens, tags) if tag == OUTSIDE and t.isalpha() and not _SECRET_NAME.search(t)]
    if words:
        word = max(words, key=len)
        out.append(([word if tag != OUTSIDE or _SECRET_NAME.search(t) else t for t, tag in zip(tokens, tags)],
                    [OUTSIDE] * len(tags)))
    return out


def labelled_chains(texts: list[str]) -> list[tuple[np.ndarray, list[int]]]:
    """Pieces of sampled texts, with the tokens inside the values of base spans as secrets."""
    secret, plain = [], []
    for text in texts:
        values = sorted({_ASSIGN.match(text, s).span(2) if kind == "assign" else (s, e)
                         for kind, s, e, _ in base_spans(text)})
        tokens, tags, at, last = [], [], 0, None
        for m in _TOKEN.finditer(text):
            while at < len(values) and values[at][1] <= m.start():
                at += 1
            of = at if at < len(values) and values[at][0] < m.end() else None
            tokens.append(m[0])
            tags.append(OUTSIDE if of is None else INSIDE if of == last else BEGIN)
            last = of
        for first in range(0, len(tokens), PIECE_TOKENS):
            part = tags[first:first + PIECE_TOKENS]
            if part[0] == INSIDE:
                part[0] = BEGIN
            (plain if set(part) == {OUTSIDE} else secret).append((tokens[first:first + PIECE_TOKENS], part))
    if not secret:
        return []
    secret = secret[::len(secret) // SAMPLE_PIECES + 1]
    some = secret + [form for piece in secret for form in _other_forms(*piece)] + plain[::len(plain) // SAMPLE_PIECES + 1]
    return [(features(tokens), tags) for tokens, tags in some]


def find_secrets(text: str, chain: Chain) -> list[Span]:
    """Base spans, and tagged ones that overlap none of them."""
    found = base_spans(text)
    tags = chain.decode(_TOKEN.findall(text))
    if BEGIN not in tags:
        return found
    taken = bytearray(len(text))
    for _, start, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    spans: list[list[int]] = []
    for m, tag in zip(_TOKEN.finditer(text), tags):
        if tag == BEGIN:
            spans.append([*m.span()])
        elif tag == INSIDE:
            spans[-1][1] = m.end()
    found += [(TAGGED, start, end, False) for start, end in spans if taken.find(1, start, end) < 0]
    return sorted(found, key=lambda s: (s[1], (*KINDS, TAGGED).index(s[0])))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end, base) of the secrets in every text.

    Spans of the fixed patterns always stay; the tagger adds spans of kind
    ``tagged`` beside them. Offsets count code points. Null and empty texts
    have none, and a corpus without any secret to learn from adds none.
    """
    weights = train(labelled_chains(sample_texts(docs, "[0-9]{2}", SAMPLE_DOCUMENTS, SAMPLE_SIZE, key, text)))

    def finder():
        chain = Chain(weights)
        return lambda value: find_secrets(value, chain)

    return find_spans(docs, finder, key, text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the base spans, and all spans."""
    return secret_spans(read_corpus(spark, data_dir)).select(
        "doc_id", *[base_count(kind) for kind in KINDS], base_digest(), joined("spans").alias("spans"))
