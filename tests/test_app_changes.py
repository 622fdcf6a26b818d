"""Apps installed and removed between uploads, against a plain comparison in Python."""

import os
import tempfile

import pytest

from seqframe.streaming.changes import stream_app_changes
from tests.pyref import parse

TABLES = ("applist_main", "applist_backfill", "applist_partner")


def _expected(spark, folder):
    kept = {}
    for rank, name in enumerate(TABLES):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").select("apply_no", "collected_at", "app_name").collect():
            apps = {t for t in (parse(r.app_name)[1] or []) if t is not None}
            if apps and r.collected_at:
                key = r.apply_no, r.collected_at
                kept[key] = min(kept.get(key, (rank, r.app_name, apps)), (rank, r.app_name, apps), key=lambda x: x[:2])
    rows, before = [], {}
    for (number, time), (_, _, apps) in sorted(kept.items()):
        old = before.get(number, apps)
        rows += [(number, time, t, "installed") for t in apps - old] + [(number, time, t, "removed") for t in old - apps]
        before[number] = apps
    return sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_uploads_correct_earlier_changes(spark, data_root, scale):
    """Later uploads come first; then the earlier ones, of which some lie between them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = {name: spark.read.parquet(os.path.join(data_root, scale, f"{name}.parquet")) for name in TABLES}
    late = "pmod(hash(apply_no, collected_at), 3) = 0"
    for name, rows in source.items():
        rows.where(f"not {late}").write.parquet(f"{folder}/{name}.parquet")
    got = sorted(map(tuple, stream_app_changes(spark, folder).collect()))
    assert got and got == _expected(spark, folder)
    for name, rows in source.items():
        rows.where(late).write.mode("append").parquet(f"{folder}/{name}.parquet")
    want = _expected(spark, folder)
    assert len(want) > len(got)
    # The second call finds nothing new and adds nothing.
    for _ in range(2):
        assert sorted(map(tuple, stream_app_changes(spark, folder).collect())) == want
