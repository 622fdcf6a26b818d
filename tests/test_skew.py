"""Results stay exact when one key or one repeated row holds a third of the rows."""

import datetime as dt
from collections import defaultdict

from seqframe.operators.snapshots import latest_per_key, repeat_report
from seqframe.operators.vocab import token_counts

HOT = 6000999999999999


def _rows():
    rows = []
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(300):
        # made-up upload rows: a hot application holds a third of them
        key = HOT if i % 3 == 0 else 1000 + i
        when = None if i % 17 == 0 else base + dt.timedelta(minutes=i % 7)
        source = ("main", "backfill", "partner")[i % 3 if key != HOT else (i // 3) % 3]
        text = None if i % 11 == 0 else f'[{{"appName":"a{i % 5}"}}]'
        rows.append((key, when, text, source))
    return rows


def _winner(rows):
    order = {"main": 0, "backfill": 1, "partner": 2}
    best = {}
    for key, when, text, source in rows:
        rank = (when is None, -(when.timestamp() if when else 0), order[source],
                text is None, (text or "").encode("utf-8"))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, when, text, source))
    naive = [(k, w.replace(tzinfo=None) if w else None, t, s) for k, w, t, s in
             (v[1] for v in best.values())]
    return sorted(naive, key=lambda r: r[0])


def test_latest_per_key_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "apply_no long, collected_at timestamp, app_name string, "
                                     "source string").repartition(7)
    got = sorted(map(tuple, latest_per_key(df).select(
        "apply_no", "collected_at", "app_name", "source").collect()), key=lambda r: r[0])
    assert got == _winner(rows)


def test_repeat_report_with_hot_key(spark):
    rows = [(k, None, w, t) for k, w, t, _ in _rows()] + [(HOT, None, None, None)] * 50
    df = spark.createDataFrame([("main",) + r for r in rows],
                               "source string, apply_no long, rn int, collected_at timestamp, "
                               "app_name string").repartition(5)
    got = repeat_report(df, ["apply_no", "rn", "collected_at", "app_name"]).collect()[0]
    per_key = defaultdict(list)
    for r in rows:
        per_key[r[0]].append(r)
    assert got.rows == len(rows)
    assert got.distinct_rows == len(set(rows))
    assert got.apply_nos == len(per_key)
    assert got.max_rows_per_apply_no == max(len(v) for v in per_key.values())
    assert got.multi_list_apply_nos == sum(len({r[3] for r in v}) >= 2 for v in per_key.values())


def test_token_counts_with_hot_token(spark):
    lists = [["hot"] * 50 + ["x"]] * 100 + [["y", None]] * 10 + [None, []]
    df = spark.createDataFrame([(t,) for t in lists], "tokens array<string>").repartition(4)
    got = {r.token: r["count"] for r in token_counts(df).collect()}
    assert got == {"hot": 5000, "x": 100, "y": 10}
