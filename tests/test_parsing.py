"""JSON app-list parsing: hand-worked cases and a brute-force comparison."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqframe.functions.applist_json import parse_app_lists
from seqframe.sources.tables import read_app_sources
from tests.pyref import parse

CASES = [
    ('[{"a":"x","t":1},{"a":"y","t":2},{"a":"z","t":1}]', ["y", "x", "z"], ["x", "z", "y"]),
    ('[{"a":"x"},{"a":"y","t":-1},{"a":"z","t":1}]', ["z", "x", "y"], ["y", "x", "z"]),
    ('[{"t":9},{"a":"x","t":1}]', ["x"], ["x"]),
    ('[{"a":"x","t":1},{"a":"x","t":2}]', ["x", "x"], ["x", "x"]),
    ('[{"a":"x","t":"9"},{"a":"y","t":"10"}]', ["x", "y"], ["y", "x"]),
    ('[{"a":"x","t":"9"},{"a":"y","t":1}]', [], []),
    ('[{"a":"x","t":null},{"a":"y","t":1}]', [], []),
    ('[{"a":"x","t":null}]', ["x"], ["x"]),
    ('[{"a":null,"t":1}]', [None], [None]),
    ('[{"a":"x","a":"y","t":true},{"a":"z","t":0}]', ["y", "z"], ["z", "y"]),
    ('  [{"a":"\\u56fe","t":1}] ', ["图"], ["图"]),
    ("", [], []), ("[]", [], []), ('[{"a":"x"', [], []), ("[{'a':'x'}]", [], []),
    ('[{"a":"x"}] tail', [], []), ('[{"a":"x"}][]', [], []), ('[{"a":"x]"}]]', [], []),
    ("null", [], []), ('{"a":"x"}', [], []), ("[1,2]", [], []), ("   ", [], []),
    ('{"a":"x"} ]', [], []), (' {"a":"x","t":1}]', [], []),
    ('[{"a":"x","t":1700000000000000001},{"a":"y","t":1700000000000000002}]', ["y", "x"], ["x", "y"]),
    (None, None, None),
]


@pytest.mark.parametrize("descending", [True, False])
def test_hand_cases(spark, descending):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, app_name string")
    out = parse_app_lists(df, sort_key="t", extract_key="a", descending=descending)
    got = {r.i: (r.parse_status, r.tokens) for r in out.collect()}
    for i, (text, desc, asc) in enumerate(CASES):
        status, tokens = parse(text, "t", "a", descending)
        assert got[i] == (status, tokens), text
        assert tokens == (desc if descending else asc), text


def test_each_list_is_parsed_once_and_outside_of_variants(spark):
    lists = parse_app_lists(spark.createDataFrame([("[]",)], "app_name string"))
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "variant" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("descending", [True, False])
def test_matches_python_on_tables(spark, data_root, scale, descending):
    df = read_app_sources(spark, f"{data_root}/{scale}")
    rows = parse_app_lists(df, descending=descending).select(
        "app_name", "parse_status", "tokens").collect()
    assert rows
    for r in rows:
        assert (r.parse_status, r.tokens) == parse(r.app_name, descending=descending)


def test_python_tasks_get_few_lists_at_once(spark):
    lists = spark.range(5000).coalesce(1).select(F.lit("[]").alias("app_name"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    parsed = parse_app_lists(lists)
    assert max(r.n for r in parsed.mapInArrow(sizes, "n long").collect()) <= 1000
