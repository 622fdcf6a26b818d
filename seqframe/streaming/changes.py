"""Apps installed and removed between an applicant's uploads, as the uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.applist_json import parse_app_lists
from seqframe.operators.list_changes import list_changes
from seqframe.operators.snapshots import source_rank
from seqframe.plans.preprocess import param_key
from seqframe.session import configure, output_path
from seqframe.sources.sinks import batch_folders, write_batch
from seqframe.sources.tables import APP_SOURCES
from seqframe.streaming.jobs import FILES_PER_BATCH, read_stream, run_stream

UPLOADS = "apply_no long, collected_at timestamp, rank struct<source: int, text: string>, apps array<string>"
CHANGES = "apply_no long, collected_at timestamp, changes array<struct<token: string, change: string>>, batch long"


def _uploads(batch: DataFrame) -> DataFrame:
    """One list with apps per application and time: the earlier source's, then the smaller text's."""
    apps = F.array_distinct(F.filter("tokens", lambda t: t.isNotNull()))
    rows = parse_app_lists(batch.where(F.col("collected_at").isNotNull()), status_col=None).select(
        "apply_no", "collected_at", source_rank().alias("source"), F.col("app_name").alias("text"), apps.alias("apps"))
    # Lists without apps lose to all others and go after the aggregation: an
    # earlier filter would parse every text a second time.
    best = F.min(F.struct((F.coalesce(F.size("apps"), F.lit(0)) <= 0).alias("none"),
                          F.struct("source", "text").alias("rank"), "apps")).alias("best")
    return (rows.groupBy("apply_no", "collected_at").agg(best).where("not best.none")
            .select("apply_no", "collected_at", "best.rank", "best.apps"))


def stream_app_changes(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each app that one of an application's uploads holds and the one before it doesn't, or the reverse.

    A batch adds its lists to a table of uploads, then compares them, and the
    uploads that follow them, with their predecessors. An upload that arrives
    late thus corrects what was reported for its successor: readers take the
    newest comparison of each upload. Both tables grow by one folder a batch
    and are never rewritten, and a batch that is repeated after a stop finds
    its folders and adds nothing.
    """
    configure(spark)
    base = output_path(spark, "stream_app_changes", param_key(data_dir=data_dir))
    streams = None
    for source, name in APP_SOURCES:
        rows = read_stream(spark, data_dir, name, files_per_batch, spread=True).select(
            "apply_no", "collected_at", "app_name", F.lit(source).alias("source"))
        streams = rows if streams is None else streams.unionByName(rows)

    def compare(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, _uploads(batch), f"{base}/uploads", "batch=", batch_id)
        folders = batch_folders(spark, f"{base}/uploads", "batch=")
        known = spark.read.schema(UPLOADS).parquet(*[path for b, path in folders.items() if b <= batch_id])
        found = list_changes(known, spark.read.schema(UPLOADS).parquet(folders[batch_id]))
        found = found.withColumn("batch", F.lit(batch_id).cast("long"))
        write_batch(spark, found, f"{base}/changes", "batch=", batch_id)

    run_stream(streams.writeStream.option("checkpointLocation", base + "/checkpoint").foreachBatch(compare))
    paths = list(batch_folders(spark, f"{base}/changes", "batch=").values())
    changes = spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)
    newest = changes.groupBy("apply_no", "collected_at").agg(F.max_by("changes", "batch").alias("changes"))
    return newest.select("apply_no", "collected_at", F.inline("changes"))
