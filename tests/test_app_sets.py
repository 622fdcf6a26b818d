"""Frequent sets of apps against counts over all applications."""

import os
from itertools import combinations

import pytest

from seqframe.plans import app_sets
from seqframe.plans.risk import labelled_apps


def expected(rows):
    """All frequent sets, grown by one app at a time."""
    total, late = sum(r.outcomes for r in rows), sum(r.late for r in rows)
    lists = [(frozenset(r.apps), r.outcomes, r.late) for r in rows]

    def counts(apps):
        have = [(n, k) for s, n, k in lists if apps <= s]
        return sum(n for n, _ in have), sum(k for _, k in have)

    def frequent(sets):
        return {s: c for s in sets if (c := counts(s))[0] >= 20 and c[0] * 20 >= total}

    level = {s: c for s, c in frequent({frozenset([a]) for s, _, _ in lists for a in s}).items() if c[0] * 2 <= total}
    found = {}
    while level:
        longer = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = frequent({s for s in longer if all(s - {a} in level for a in s)})
        found |= level
    return {tuple(sorted(s)): (n, k, k / n, (late - k) / (total - n)) for s, (n, k) in found.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sets_equal_counts_over_all_applications(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = app_sets.default_rate_by_app_set(spark, data_dir).collect()
    want = expected(labelled_apps(spark, data_dir).collect())
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(want[tuple(r.apps)])


def test_few_outcomes_give_no_sets(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    want = expected(labelled_apps(spark, data_dir).collect())
    assert app_sets.default_rate_by_app_set(spark, data_dir).count() == len(want)


def test_sets_are_searched_by_all_cores(spark, sf001, monkeypatch):
    parts, count = [], app_sets.set_counts
    monkeypatch.setattr(app_sets, "set_counts", lambda rows, *rest: (
        parts.append(rows.rdd.getNumPartitions()), count(rows, *rest))[1])
    app_sets.default_rate_by_app_set(spark, sf001)
    assert parts and min(parts) >= spark.sparkContext.defaultParallelism
