"""Personal data: fixed patterns, and a semi-Markov conditional random field.

The field scores whole candidate segments instead of single tokens: how many
digits a segment has, how it is punctuated, what stands on either side. A
dynamic program over segments of bounded length then chooses boundaries and
types together. Only number-like runs and texts around an ``@`` can hold such
data, so these are decoded one by one. The field learns from what the fixed
patterns find in a bounded sample, and from its phone numbers written without
their country code.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seqframe.llm.batches import read_corpus
from seqframe.llm.spans import Span, base_count, base_digest, climb, find_spans, joined, sample_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9][0-9().\x20+-]*")
_TOKEN = re.compile(r"[A-Za-z0-9]+|.", re.DOTALL)

# Sampled documents and characters of each, regions learned from, training steps.
SAMPLE_DOCUMENTS, SAMPLE_SIZE, SAMPLE_REGIONS = 1000, 20_000, 600
STEPS = 60
# Tokens at the start of a sampled region that are learned from.
SAMPLE_TOKENS = 64
# Longest segment in tokens, and tokens whose segments are scored at once.
SEGMENT_TOKENS, SCORED_TOKENS = 16, 512
FEATURES = 28


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append(("email", start, m.end(), True))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start."""
    found = _emails(text)
    found += [("ip", m.start(), m.end(), True) for m in _IP.finditer(text)
              if all(len(n := p.lstrip("0") or "0") <= 3 and int(n) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end(), True) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end(), True) for m in _PHONE.finditer(text)
              if 8 <= len(_digits(m[0])) <= 15]
    return found


def regions(text: str) -> list[tuple[int, int]]:
    """Places that can hold personal data: long number-like runs, and words around an ``@``."""
    found = []
    for m in _NUMBERS.finditer(text):
        end = m.start() + len(m[0].rstrip(" .(+-"))
        if len(_digits(m[0])) >= 7:
            found.append((m.start(), end))
    at = text.find("@")
    while at >= 0:
        start = end = at
        while start > 0 and at - start < 200 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and end - at < 200 and not text[end].isspace():
            end += 1
        found.append((start, end))
        at = text.find("@", end)
    return found


def features(text: str, start: int, end: int, region: tuple[int, int]) -> list[float]:
    """What a segment looks like as a whole, and what stands beside it."""
    part = text[start:end]
    digits = _digits(part)
    count = len(digits)
    numbers = re.findall("[0-9]+", part)
    user, _, domain = part.partition("@")
    before, after = text[start - 1:start], text[end:end + 1]
    letters = any(c.isalpha() for c in part)
    row = [1, letters, "@" in part, bool(user) and "." in domain.strip("."), part.count(".") == 3 and len(numbers) == 4,
           len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers), part[0] == "+", part[0] == "(",
           " " in part, "-" in part, "." in part, part.count("(") != part.count(")"), part[-1].isalnum(),
           part[0].isalnum(), count < 7, 7 <= count < 10, count == 10, 10 < count < 13, 13 <= count < 16,
           16 <= count < 20, count >= 20, 16 <= count < 20 and luhn(digits), before.isalnum() or before in "+(" and before != "",
           after.isalnum(), start == region[0] and end == region[1], len(numbers) == 1, len(numbers) in (3, 4),
           max(map(len, numbers), default=0) > 4]
    return [float(x) for x in row]


def tokens_of(text: str, region: tuple[int, int]) -> list[tuple[int, int]]:
    """Start and end of every token in a region."""
    return [m.span() for m in _TOKEN.finditer(text, *region)]


def segments(text: str, tokens: list[tuple[int, int]], first: int, stop: int) -> list[tuple[int, int, int, int]]:
    """Candidates that begin at tokens ``first`` to ``stop``: first token, token after the last, start, end."""
    out = []
    for i in range(first, min(stop, len(tokens))):
        start = tokens[i][0]
        if text[start] not in " .)-":
            for j in range(i, min(len(tokens), i + SEGMENT_TOKENS)):
                end = tokens[j][1]
                if text[end - 1].isalnum() and end - start >= 7:
                    out.append((i, j + 1, start, end))
    return out


def decode(text: str, region: tuple[int, int], weights: np.ndarray) -> list[Span]:
    """The best choice of segments and types in a region, however long it is."""
    tokens = tokens_of(text, region)
    size = len(tokens)
    # Best score of the tokens before each place, and the segment that ends there.
    best = [0.0] + [-np.inf] * size
    chosen: list[tuple[int, Span] | None] = [None] * (size + 1)
    settled = 0

    def settle(place: int) -> None:
        nonlocal settled
        while settled < place:
            settled += 1
            if best[settled - 1] >= best[settled]:
                best[settled], chosen[settled] = best[settled - 1], None

    for block in range(0, size, SCORED_TOKENS):
        parts = segments(text, tokens, block, block + SCORED_TOKENS)
        if not parts:
            continue
        scores = np.array([features(text, s, e, region) for _, _, s, e in parts]) @ weights
        for (i, j, start, end), kind, score in zip(parts, scores.argmax(1).tolist(), scores.max(1).tolist()):
            settle(i)
            if best[i] + score > best[j]:
                best[j], chosen[j] = best[i] + score, (i, (KINDS[kind], start, end, False))
    settle(size)
    found, j = [], size
    while j:
        if chosen[j] is None:
            j -= 1
        else:
            j, span = chosen[j]
            found.append(span)
    return found


def _examples(texts: list[str]) -> list[tuple[str, tuple[int, int], set[tuple[str, int, int]]]]:
    out = []
    for text in texts:
        known = base_spans(text)
        for start, end in regions(text):
            inside = {(k, s, e) for k, s, e, _ in known if start <= s and e <= end}
            around = text[max(0, start - 5):end + 5]
            shift = start - max(0, start - 5)
            moved = {(k, s - start + shift, e - start + shift) for k, s, e in inside}
            out.append((around, (shift, shift + end - start), moved))
            for _, s, e in [x for x in inside if x[0] == "phone"]:
                if local := re.match(r"\+[0-9]{1,3}\x20(?=.*[().-])(.*)", text[s:e]):
                    out.append((f"a {local[1]} a", (2, 2 + len(local[1])), {("phone", 2, 2 + len(local[1]))}))
    return out[:SAMPLE_REGIONS]


def train(texts: list[str], steps: int = STEPS) -> np.ndarray:
    """Maximum-likelihood segment weights per type; without examples nothing is ever chosen."""
    rows, parts_of, truth = [], [], []
    for text, region, known in _examples(texts):
        tokens = tokens_of(text, region)[:SAMPLE_TOKENS]
        parts = segments(text, tokens, 0, len(tokens))
        parts_of.append((len(tokens), len(rows), parts))
        for _, _, s, e in parts:
            rows.append(features(text, s, e, region))
            truth.append([(kind, s, e) in known for kind in KINDS])
    if not rows:
        return np.concatenate([np.full((1, len(KINDS)), -1.0), np.zeros((FEATURES - 1, len(KINDS)))])
    x, gold = np.array(rows), np.array(truth, float)

    def gradient(weights: np.ndarray) -> np.ndarray:
        factor = np.exp(np.clip(x @ weights, -20, 20))
        total = factor.sum(1).tolist()
        share = np.zeros(len(x))
        for size, first, parts in parts_of:
            ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            order = sorted(range(len(parts)), key=lambda n: parts[n][1])
            at = 0
            for j in range(1, size + 1):
                ahead[j] += ahead[j - 1]
                while at < len(order) and parts[order[at]][1] == j:
                    ahead[j] += ahead[parts[order[at]][0]] * total[first + order[at]]
                    at += 1
            at = len(parts) - 1
            for i in range(size - 1, -1, -1):
                behind[i] += behind[i + 1]
                while at >= 0 and parts[at][0] == i:
                    behind[i] += behind[parts[at][1]] * total[first + at]
                    at -= 1
            for n, (i, j, _, _) in enumerate(parts):
                share[first + n] = ahead[i] * behind[j] / ahead[size]
        return x.T @ (gold - factor * share[:, None]) / len(parts_of)

    return climb(gradient, (FEATURES, len(KINDS)), steps, rate=0.2)


def find_personal(text: str, weights: np.ndarray) -> list[Span]:
    """Base spans, and chosen segments that overlap none of them."""
    found = base_spans(text)
    taken = bytearray(len(text))
    for _, start, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for region in regions(text):
        if taken.find(0, *region) >= 0:
            for span in decode(text, region, weights):
                if taken.find(1, span[1], span[2]) < 0:
                    found.append(span)
                    taken[span[1]:span[2]] = b"\1" * (span[2] - span[1])
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end, base) of the personal data in every text.

    Spans of the fixed patterns always stay; the field adds others of the same
    kinds beside them. Offsets count code points. Null and empty texts have
    none, and a corpus without examples adds none.
    """
    weights = train(sample_texts(docs, "[0-9]{3}|@", SAMPLE_DOCUMENTS, SAMPLE_SIZE, key, text))
    return find_spans(docs, lambda: lambda value: find_personal(value, weights), key, text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the base spans, and all spans."""
    return personal_spans(read_corpus(spark, data_dir)).select(
        "doc_id", *[base_count(kind) for kind in KINDS], base_digest(), joined("spans").alias("spans"))
