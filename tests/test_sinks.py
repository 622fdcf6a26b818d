"""Run folders: nothing is overwritten, only complete runs are reused."""

import json
import os
import tempfile

import pytest

from seqframe.sources import sinks


def test_runs_never_overwrite_and_reuse_complete_ones(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    calls = []

    def build(folder):
        calls.append(folder)
        sinks.write_table(df, folder + "/t")

    first = sinks.run_once(spark, base, build)
    second = sinks.run_once(spark, base, build)
    assert first != second and len(calls) == 2
    assert sinks.reuse_or_run(spark, base, build) == second and len(calls) == 2
    with pytest.raises(Exception):
        sinks.write_table(df, first.replace("file:", "") + "/t")


def test_incomplete_runs_are_ignored(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(base + "/run-999999999999999-deadbeef")
    assert sinks.complete_run(spark, base) is None
    folder = sinks.reuse_or_run(spark, base, lambda f: os.makedirs(f.replace("file:", "")))
    assert sinks.complete_run(spark, base) == folder


def test_replayed_batches_write_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_batch(spark, df, base, "v=", 3)
    sinks.write_batch(spark, df, base, "v=", 3)
    sinks.write_batch(spark, df, base, "v=", 5)
    assert sorted(sinks.batch_folders(spark, base, "v=")) == [3, 5]
    assert len(os.listdir(base)) == 2
    assert sinks.latest_batch(spark, base, before=5) == sinks.batch_folders(spark, base, "v=")[3]


def test_vocab_mapping_escapes_what_yaml_rejects(spark):
    names = ["a b", "c\u0085d", "e\u007ff", 'g"h\\', "图"]
    vocab = spark.createDataFrame(list(enumerate(names)), "id int, token string")
    path = sinks.write_vocab_mapping(vocab, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vocab")
    text = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert not set(text) & set(" \u0085\u007f")
    read = {json.loads(line.rpartition(": ")[0]): int(line.rpartition(": ")[2]) for line in text.splitlines()}
    assert read == {name: i for i, name in enumerate(names)}
