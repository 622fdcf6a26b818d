"""Vocabulary building and encoding."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqframe.operators import sequences as seq
from seqframe.operators.vocab import build_vocab, encode_tokens, token_counts, top_tokens
from seqframe.functions.applist_json import parse_app_lists
from seqframe.plans import applists
from seqframe.sources.tables import read_app_sources
from tests.pyref import parse


def _lists(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, tokens array<string>")


def test_vocab_and_encoding_hand_case(spark):
    df = _lists(spark, [["a", "a", "a", "b"], ["b", "c"], ["c", "d"], [], None, ["[CLS]", None, "a"]])
    vocab = build_vocab(top_tokens(token_counts(df.where("i < 5")), min_count=2, max_vocab_size=7))
    got = {r.token: (r.id, r["count"]) for r in vocab.collect()}
    assert got == {"[PAD]": (0, None), "[UNK]": (1, None), "[CLS]": (2, None), "[SEP]": (3, None),
                   "[MASK]": (4, None), "a": (5, 3), "b": (6, 2)}
    want = {0: [5, 5, 5, 6], 1: [6, 1], 2: [1, 1], 3: [], 4: None, 5: [2, 1, 5]}
    out = {r.i: r.ids for r in encode_tokens(df, vocab, "tokens", "ids").collect()}
    assert out == want
    with pytest.raises(ValueError, match="does not fit"):
        encode_tokens(df, vocab, "tokens", "ids", max_entries=6)


def test_specials_never_ranked(spark):
    df = _lists(spark, [["[PAD]", "x"]] * 3)
    top = top_tokens(token_counts(df), min_count=1, max_vocab_size=10).collect()
    assert [r.token for r in top] == ["x"]


def test_counts_match_python(spark, sf001):
    counts = {r.token: r["count"] for r in applists.app_token_counts(spark, sf001).collect()}
    want = Counter()
    for r in applists.union_app_sources(spark, sf001).collect():
        _, tokens = parse(r.app_name)
        want.update(t for t in (tokens or []) if t is not None)
    assert counts == dict(want)


def test_encoding_matches_a_plain_lookup(spark, sf001):
    vocab = applists.app_vocab(spark, sf001, min_count=2, max_vocab_size=300)
    raw = read_app_sources(spark, sf001)
    parsed = parse_app_lists(raw).withColumn("rid", F.monotonically_increasing_id())
    parsed = parsed.select("rid", "tokens").persist()
    a = {r.rid: r.ids for r in encode_tokens(parsed, vocab, "tokens", "ids").collect()}
    lookup = {r.token: r.id for r in vocab.collect()}
    for r in parsed.collect():
        want = None if r.tokens is None else [lookup.get(t, 1) if t is not None else 1 for t in r.tokens]
        assert a[r.rid] == want


def test_frame_and_pad_hand_cases(spark):
    df = spark.createDataFrame([(0, []), (1, [5, 6]), (2, [5, 6, 7, 8, 9]), (3, None)],
                               "i int, ids array<int>")
    out = {r.i: (r.input_ids, r.attention_mask) for r in df.select(
        "i", seq.input_ids("ids", 6).alias("input_ids"),
        seq.framed_attention_mask("ids", 6).alias("attention_mask")).collect()}
    assert out[0] == ([2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0])
    assert out[1] == ([2, 5, 6, 3, 0, 0], [1, 1, 1, 1, 0, 0])
    assert out[2] == ([2, 5, 6, 7, 8, 3], [1, 1, 1, 1, 1, 1])
    assert out[3] == out[0]
