"""Groups of spellings and near names against comparisons of all pairs. All names are made up."""

import os
import random
import unicodedata
from collections import defaultdict

from seqframe.plans import spellings
from seqframe.plans.applists import app_token_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    groups = defaultdict(list)
    for token, count in counts.items():
        groups[unicodedata.normalize("NFC", token.strip().lower())].append((-count, token))
    app = {name: min(g)[1] for name, g in groups.items()}
    near = {n: sorted(app[m] for m in groups if abs(len(m) - len(n)) < 2 and one_edit(n, m)) for n in groups}
    return {t: (-c, app[n], -sum(x for x, _ in g), near[n]) for n, g in groups.items() for c, t in g}


def found(groups):
    return {r.token: (r["count"], r.app, r.app_count, r.near_apps) for r in groups.collect()}


def test_groups_equal_a_comparison_of_all_names(spark):
    draw = random.Random(3)
    names = {"".join(draw.choices("aAbé漢😀 ", k=draw.randint(0, 5))) for _ in range(400)}
    names |= {"Café", "Café", "café ", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "abc" * 50}
    counts = {n: draw.randint(1, 9) for n in names}
    rows = spark.createDataFrame(list(counts.items()), "token string, count long")
    assert found(spellings.spelling_groups(rows)) == expected(counts)
    assert spellings.spelling_groups(rows.where("false")).count() == 0


def test_grouping_leaves_fewer_apps_unknown(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = dict(app_token_counts(spark, data_dir).collect())
    assert found(spellings.group_app_spellings(spark, data_dir, str(tmp_path), min_count=20)) == expected(counts)
    (run,) = tmp_path.iterdir()
    before, after = spark.read.parquet(f"{run}/unknown_share").first()
    ids = [i for r in spark.read.parquet(f"{run}/encoded").select("app_name_encoded").collect() for i in r[0] or []]
    assert after < before and abs(ids.count(1) / len(ids) - after) < 0.01
