"""Property checks of encoding, framing and exact splits on generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqframe.operators import sequences as seq
from seqframe.operators.ranking import exact_split
from seqframe.operators.vocab import build_vocab, encode_tokens, token_counts, top_tokens

tokens = st.sampled_from(["a", "b", "c", "d", "[CLS]", "é", "A"])
lists = st.one_of(st.none(), st.lists(st.one_of(tokens, st.none()), max_size=8))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lists, min_size=1, max_size=30), st.integers(1, 3), st.integers(5, 8))
def test_encoding_keeps_order_and_length(spark, rows, min_count, cap):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, tokens array<string>")
    vocab = build_vocab(top_tokens(token_counts(df), min_count, cap))
    lookup = {r.token: r.id for r in vocab.collect()}
    framed = encode_tokens(df, vocab, "tokens", "ids").select(
        "i", "ids", seq.input_ids("ids", 6).alias("x"), seq.framed_attention_mask("ids", 6).alias("m"))
    for r in framed.collect():
        src = rows[r.i]
        want = None if src is None else [lookup.get(t, 1) if t is not None else 1 for t in src]
        assert r.ids == want
        body = (want or [])[:4]
        assert r.x == [2] + body + [3] + [0] * (6 - len(body) - 2)
        assert r.m == [1] * (len(body) + 2) + [0] * (6 - len(body) - 2)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["x", "y", None])), min_size=1,
                max_size=60), st.floats(0.0, 1.0), st.integers(0, 100))
def test_exact_split_is_exact_and_complete(spark, rows, ratio, seed):
    df = spark.createDataFrame(rows, "a int, b string")
    out = exact_split(df, seed, ratio).collect()
    assert sum(r.split == "train" for r in out) == math.floor(len(rows) * ratio)
    assert sorted(map(repr, (tuple(r)[:2] for r in out))) == sorted(map(repr, rows))
