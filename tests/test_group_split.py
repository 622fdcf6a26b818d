"""Splits that keep keys whole."""

import os
import random
from collections import Counter

import pytest

from seqframe.operators.group_split import split_by_key
from seqframe.plans.examples import split_by_application


def check(rows, ratio):
    """Every key on one side, no more rows than allowed, and no room for another key."""
    sizes, sides = Counter(k for k, _ in rows), {}
    for key, side in rows:
        assert sides.setdefault(key, side) == side
    room = int(len(rows) * ratio) - sum(n for k, n in sizes.items() if sides[k] == "train")
    assert room >= 0 and all(n > room for k, n in sizes.items() if sides[k] == "valid")


@pytest.mark.parametrize("ratio", [0.0, 0.3, 0.7, 1.0])
@pytest.mark.parametrize("seed", [1, 2])
def test_keys_stay_whole(spark, ratio, seed):
    draw = random.Random(seed)
    keys = [k for k in range(150) for _ in range(draw.choice([2, 3, 5, 40]))] + [-1] * 900 + [None] * 5
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, row long")
    got = split_by_key(rows, "key", seed, ratio).collect()
    assert len(got) == len(keys)
    check([(r.key, r.split) for r in got], ratio)
    again = split_by_key(rows.repartition(3), "key", seed, ratio).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_split_of_nothing(spark):
    assert split_by_key(spark.range(0), "id", 1, 0.7).count() == 0


def test_applications_stay_whole(spark, data_root):
    rows = split_by_application(spark, os.path.join(data_root, "sf0.01")).select("apply_no", "split").collect()
    check([tuple(r) for r in rows], 0.7)
