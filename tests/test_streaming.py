"""Streaming jobs end with the same tables as their batch counterparts,
and a second run from the checkpoint adds nothing."""

from pyspark.sql import functions as F

from seqframe.plans import applists
from seqframe.operators.vocab import token_counts
from seqframe.streaming import jobs


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_stream_encode_matches_batch(spark, sf001):
    want = _rows(applists.encode_with_saved_vocab(spark, sf001))
    assert _rows(jobs.stream_encode_app_lists(spark, sf001)) == want
    assert _rows(jobs.stream_encode_app_lists(spark, sf001)) == want


def test_stream_token_counts_match_batch(spark, sf001):
    want = _rows(token_counts(applists.parse_app_lists(spark, sf001)))
    assert _rows(jobs.stream_token_counts(spark, sf001)) == want


def test_stream_latest_matches_batch(spark, sf001):
    want = _rows(applists.latest_snapshots(spark, sf001))
    assert _rows(jobs.stream_latest_app_list(spark, sf001)) == want


def test_stream_validate_matches_batch(spark, sf001):
    batch = applists.validate_app_lists(spark, sf001).where(F.col("source") == "main")
    assert _rows(jobs.stream_validate_app_lists(spark, sf001)) == _rows(batch)


def test_stream_score_monitor(spark, sf001):
    out = jobs.stream_score_monitor(spark, sf001)
    total = out.agg(F.sum("rows")).collect()[0][0]
    assert total == spark.read.parquet(f"{sf001}/score_log.parquet").count()


def test_restart_picks_up_new_files_once(spark, sf001):
    """Uploads arriving after a stop are processed once; earlier ones are not redone."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main = spark.read.parquet(f"{sf001}/applist_main.parquet")
    first, second = main.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{folder}/applist_main.parquet")
    for name in ("saved_vocab", "applist_backfill", "applist_partner"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert jobs.stream_encode_app_lists(spark, folder).count() == first.count()
    jobs.stream_token_counts(spark, folder)
    jobs.stream_latest_app_list(spark, folder, buckets=4)
    second.write.mode("append").parquet(f"{folder}/applist_main.parquet")
    latest = _rows(jobs.stream_latest_app_list(spark, folder, buckets=4))
    assert latest == _rows(applists.latest_snapshots(spark, folder))
    want = _rows(applists.encode_with_saved_vocab(spark, folder))
    assert len(want) == main.count()
    assert _rows(jobs.stream_encode_app_lists(spark, folder)) == want
    counts = _rows(jobs.stream_token_counts(spark, folder))
    assert counts == _rows(token_counts(applists.parse_app_lists(spark, folder)))


def test_large_backlogs_are_dealt_over_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_BYTES", 10_000)
    plan = jobs.read_stream(spark, sf001, "applist_main", spread=True)._jdf.queryExecution().logical().toString()
    assert int(plan.split("Repartition ")[1].split(",")[0]) > 4 * spark.sparkContext.defaultParallelism
