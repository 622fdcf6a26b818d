"""Streaming versions of the upload and score jobs.

Each job reads its tables as file streams, keeps its progress in a
checkpoint folder and writes to a sink that is exactly-once on restart:
the Parquet file sink (append), or ``foreachBatch`` writes into folders named
by the batch id, where a replayed batch finds its complete copy and writes
nothing (a partial copy from a stopped attempt is never read).
No watermark is set: late rows are never dropped. ``available_now`` runs
every job to the end of its input, so the same code serves backfills and
tests; a long-running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import UNUSABLE, parse_app_lists
from seqframe.functions.scores import logits_to_prob
from seqframe.operators.snapshots import latest_per_key
from seqframe.operators.vocab import encode_tokens
from seqframe.operators.sequences import list_length
from seqframe.plans.preprocess import param_key
from seqframe.session import configure, input_fingerprint, output_path
from seqframe.sources.sinks import (batch_folders, is_folder, latest_batch, list_folders,
                                    write_batch, write_table)
from seqframe.sources.tables import APP_SOURCES, SCHEMAS, read_table, table_path


# A backlog of small files is worked off in few batches.
FILES_PER_BATCH = 1000
# Of the files waiting at the start, a task gets no more than this when a batch is dealt out.
TASK_BYTES = 16 << 20


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int = FILES_PER_BATCH, spread: bool = False) -> DataFrame:
    """A table as a file stream with its declared schema.

    When ``<data_dir>/<name>.parquet`` is a folder, new part files arriving
    in it are picked up; when it is a single file, new files named
    ``<name>.parquet`` or ``<name>-<part>.parquet`` in ``data_dir`` are. With
    ``spread`` each micro-batch is dealt round-robin over all task slots:
    per-row JSON parsing costs far more than moving the rows, and a batch of
    a few large files would otherwise run on a few cores. A large backlog is
    dealt over more tasks, so that none gets more of it than of a small one.
    """
    configure(spark)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}{{.parquet,-*.parquet}}").parquet(data_dir)
    if not spread:
        return df
    [(_, waiting, _)] = input_fingerprint(spark, [path])
    return df.repartition(max(spark.sparkContext.defaultParallelism, -(-waiting // TASK_BYTES)))


def run_stream(writer, available_now: bool = True, timeout: float | None = None):
    """Start a stream and wait for its end; its failure is raised here."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def _paths(spark: SparkSession, job: str, data_dir: str, **params) -> tuple[str, str]:
    base = output_path(spark, job, param_key(data_dir=data_dir, **params))
    return base + "/table", base + "/checkpoint"


def stream_encode_app_lists(spark: SparkSession, data_dir: str,
                            vocab_table: str = "saved_vocab") -> DataFrame:
    """Encode arriving main-table lists against the saved vocabulary, appending
    them to the encoded table (file sink, exactly-once)."""
    configure(spark)
    table, ckpt = _paths(spark, "stream_encode_app_lists", data_dir)
    vocab = read_table(spark, data_dir, vocab_table)
    parsed = parse_app_lists(read_stream(spark, data_dir, "applist_main", spread=True), status_col=None)
    encoded = encode_tokens(parsed, vocab, "tokens", config.OUTPUT_COL).select(
        "apply_no", "collected_at", config.OUTPUT_COL)
    run_stream(encoded.writeStream.format("parquet").option("checkpointLocation", ckpt)
               .outputMode("append").option("path", table))
    return spark.read.schema(encoded.schema).parquet(table)


def _version_each_batch(spark: SparkSession, path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch, path, "v=", batch_id)
    return write


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running app-name counts over arriving main-table lists.

    Counts live in the streaming state store; after each batch the full
    current table is written as a new version keyed by the batch id.
    """
    configure(spark)
    table, ckpt = _paths(spark, "stream_token_counts", data_dir)
    parsed = parse_app_lists(read_stream(spark, data_dir, "applist_main", spread=True), status_col=None)
    counts = (parsed.select(F.explode_outer("tokens").alias("token"))
              .where(F.col("token").isNotNull())
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    run_stream(counts.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
               .foreachBatch(_version_each_batch(spark, table)))
    return _latest(spark, table, "token string, count long")


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, unusable logits and mean probability per model, kept as state."""
    configure(spark)
    table, ckpt = _paths(spark, "stream_score_monitor", data_dir)
    scores = read_stream(spark, data_dir, "score_log").select(
        "model_version", F.to_date("scored_at").alias("day"), logits_to_prob("logits").alias("prob"))
    agg = scores.groupBy("model_version", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prob").isNull()).alias("bad_rows"),
        F.sum("prob").alias("__sf_sum"), F.count("prob").alias("__sf_n"))
    monitor = agg.select("model_version", "day", "rows", "bad_rows",
                         F.when(F.col("__sf_n") > 0, F.col("__sf_sum") / F.col("__sf_n")).alias("mean_prob"))
    run_stream(monitor.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
               .foreachBatch(_version_each_batch(spark, table)))
    return _latest(spark, table,
                   "model_version string, day date, rows long, bad_rows long, mean_prob double")


def _latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    path = latest_batch(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


KEY_BUCKETS = 64


def _bucket_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """For each key bucket, its folder in the newest complete version (below ``before``)."""
    latest: dict[int, tuple[int, str]] = {}
    for batch, folder in batch_folders(spark, table, "v=").items():
        if before is not None and batch >= before:
            continue
        for name, path in list_folders(spark, folder):
            if name.startswith("bucket="):
                b = int(name[len("bucket="):])
                if b not in latest or batch > latest[b][0]:
                    latest[b] = (batch, path)
    return {b: path for b, (_, path) in latest.items()}


def stream_latest_app_list(spark: SparkSession, data_dir: str,
                           buckets: int = KEY_BUCKETS) -> DataFrame:
    """Latest list per application, upserted as uploads arrive from all sources.

    A streaming ``min`` over the winner ordering keeps each key's current
    winner in state; update mode emits only the keys a batch touched. The
    keyed table is split into hash buckets of ``apply_no``; each batch
    rewrites only the buckets it touches (previous rows of those buckets,
    minus the touched keys, plus their new winners) into a new version, and
    readers take every bucket from its newest complete version.
    """
    configure(spark)
    table, ckpt = _paths(spark, "stream_latest_app_list", data_dir, buckets=buckets)
    streams = None
    for source, name in APP_SOURCES:
        s = read_stream(spark, data_dir, name).select(
            "apply_no", "collected_at", "app_name", F.lit(source).alias("source"))
        streams = s if streams is None else streams.unionByName(s)
    winners = latest_per_key(streams)
    bucket = F.pmod(F.xxhash64("apply_no"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in batch_folders(spark, table, "v="):
            return
        batch = batch.withColumn("bucket", bucket).persist()
        touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
        previous = _bucket_versions(spark, table, before=batch_id)
        paths = [previous[b] for b in touched if b in previous]
        merged = batch
        if paths:
            current = spark.read.schema(_LATEST_SCHEMA).parquet(*paths).withColumn("bucket", bucket)
            merged = current.join(batch.select("apply_no"), "apply_no", "left_anti").unionByName(batch)
        write_table(merged, f"{table}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}",
                    partition_by=["bucket"])
        batch.unpersist()

    run_stream(winners.writeStream.outputMode("update").option("checkpointLocation", ckpt)
               .foreachBatch(merge))
    paths = list(_bucket_versions(spark, table).values())
    if not paths:
        return spark.createDataFrame([], _LATEST_SCHEMA)
    return spark.read.schema(_LATEST_SCHEMA).parquet(*paths)


_LATEST_SCHEMA = "apply_no long, collected_at timestamp, app_name string, source string"


def stream_validate_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate arriving main-table lists; unusable ones go to quarantine with their text.

    Each batch is written under its batch id in the quarantine and validated
    tables; a replayed batch finds its complete copy and writes nothing.
    """
    configure(spark)
    base = output_path(spark, "stream_validate_app_lists", param_key(data_dir=data_dir))
    ckpt = base + "/checkpoint"
    checked = parse_app_lists(read_stream(spark, data_dir, "applist_main", spread=True), status_col="status")
    rows = checked.select(F.lit("main").alias("source"), "apply_no", "collected_at", "status",
                          list_length("tokens").alias("n_tokens"), "app_name")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = F.col("status").isin(*UNUSABLE)
        write_batch(spark, batch.where(bad), f"{base}/quarantine", "batch=", batch_id)
        write_batch(spark, batch.where(~bad).drop("app_name"), f"{base}/validated", "batch=", batch_id)
        batch.unpersist()

    run_stream(rows.writeStream.option("checkpointLocation", ckpt).foreachBatch(route))
    cols = ["source", "apply_no", "collected_at", "status", "n_tokens"]
    paths = [p for sub in ("quarantine", "validated")
             for p in batch_folders(spark, f"{base}/{sub}", "batch=").values()]
    if not paths:
        schema = "source string, apply_no long, collected_at timestamp, status string, n_tokens int"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths).select(*cols)
