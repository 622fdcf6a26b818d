"""Property check: the Spark parser agrees with the plain-Python statement of
the rules on generated lists, including broken and oddly typed ones."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqframe.functions.applist_json import parse_app_lists
from tests.pyref import parse

names = st.one_of(st.none(), st.text(max_size=6), st.sampled_from(["a", "A", "a ", "é", "é", "[PAD]"]))
keys = st.one_of(st.none(), st.booleans(), st.integers(-3, 3), st.integers(10**11, 10**13),
                 st.floats(-5, 5, allow_nan=False), st.sampled_from(["9", "10", "b", ""]),
                 st.just([1]), st.just({"x": 1}))


@st.composite
def element(draw):
    obj = {}
    if draw(st.booleans()):
        obj["n"] = draw(names)
    if draw(st.booleans()):
        obj["t"] = draw(keys)
    if draw(st.booleans()):
        obj["other"] = draw(st.integers())
    return obj


@st.composite
def raw_list(draw):
    items = draw(st.lists(st.one_of(element(), st.just(1), st.none()), max_size=5))
    text = json.dumps(items, ensure_ascii=draw(st.booleans()))
    edit = draw(st.sampled_from(["none", "none", "none", "cut", "tail", "quotes", "object",
                                 "dup", "space"]))
    if edit == "cut" and text:
        text = text[:draw(st.integers(0, max(0, len(text) - 1)))]
    elif edit == "tail":
        text += draw(st.sampled_from([" x", "]", "[]", ",{}", " ", "\n"]))
    elif edit == "quotes":
        text = text.replace('"', "'")
    elif edit == "object":
        text = json.dumps({"n": "a", "t": 1})
    elif edit == "dup" and '"n"' in text:
        text = text.replace('"n":', '"n": "first", "n":', 1)
    elif edit == "space":
        text = "  " + text + "\t"
    return draw(st.one_of(st.just(text), st.just(text), st.none()))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_list(), min_size=40, max_size=40), st.booleans())
def test_parser_agrees_with_python(spark, texts, descending):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, app_name string")
    out = parse_app_lists(df, sort_key="t", extract_key="n", descending=descending)
    got = {r.i: (r.parse_status, r.tokens) for r in out.collect()}
    for i, text in enumerate(texts):
        assert got[i] == parse(text, "t", "n", descending), text
