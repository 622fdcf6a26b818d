"""Latest stamps before a time, and examples from the lists known at application."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from seqframe.operators.asof import latest_before
from seqframe.plans import examples
from seqframe.plans.applists import app_vocab
from tests.compare import assert_same, duck
from tests.pyref import parse

START = dt.datetime(2026, 1, 1)


def test_latest_before_equals_a_search(spark):
    draw = random.Random(4)

    def times(count):
        # Half of the rows belong to one key; times fall on full minutes, so many are equal.
        return [(draw.choice([1, draw.randrange(5), None]), START + dt.timedelta(minutes=draw.randrange(3000)))
                for _ in range(count)]

    stamps, asked = [*times(300), (1, None)], [*times(200), (7, START), (1, None)]
    found = latest_before(spark.createDataFrame(asked, "key int, until timestamp"),
                          spark.createDataFrame(stamps, "key int, stamp timestamp"))
    want = set()
    for key, until in asked:
        before = [s for k, s in stamps if k == key is not None and s and until and s < until]
        if before:
            want.add((key, until, max(before)))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_examples_use_the_list_known_at_application(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = examples.build_examples_as_of(spark, data_dir)
    assert_same(found.select("order_id", "apply_time", "collected_at", "label"), duck(data_dir),
                examples.LISTS_AT_APPLICATION_SQL)


def test_example_contents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ids = {r.token: r.id for r in app_vocab(spark, data_dir).collect()}
    raw = {}
    for rank, name in enumerate(("applist_main", "applist_backfill", "applist_partner")):
        for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect():
            order = (rank, r.app_name is None, r.app_name or "")
            key = (r.apply_no, r.collected_at)
            raw[key] = min(raw.get(key, order), order)
    rows = examples.build_examples_as_of(spark, data_dir).collect()
    assert len(rows) > 100
    for r in rows:
        _, missing, text = raw[r.order_id, r.collected_at]
        apps = [ids.get(t, 1) for t in parse(None if missing else text)[1] or []][:198]
        assert r.input_ids == ([2, *apps, 3] + [0] * 200)[:200]
        assert (r.weight is None) == (r.split == "oot")


def test_saved_examples_are_reused_and_summarised(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        found = examples.build_examples_as_of(spark, data_dir, output_dir=str(tmp_path))
    (runs,) = tmp_path.iterdir()
    (run,) = runs.iterdir()
    summary = spark.read.parquet(f"{run}/split_summary")
    assert summary.agg(F.sum("rows")).first()[0] == found.count()
