"""Session helpers: recommended settings, checkpoint and output folders."""

from __future__ import annotations

import os

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings the jobs rely on. Duplicate keys in a JSON object keep their last
# value, as in common JSON parsers, and all times are handled in UTC. Python
# tasks get few rows at once, so that their memory doesn't grow with the input.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "seqframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        # Run directly with ``python -m``: use the local cores.
        builder = builder.master("local[*]")
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path


def output_root(spark: SparkSession) -> str:
    """Shared root folder for tables the jobs write.

    ``spark.seqframe.outputDir`` if set, else the checkpoint folder, else the
    session's warehouse folder - all of which a cluster points at shared
    storage.
    """
    root = spark.conf.get("spark.seqframe.outputDir", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/seqframe"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seqframe"


def output_path(spark: SparkSession, job: str, *parts: str) -> str:
    """Folder for a job's written tables, below the shared output root."""
    return "/".join([output_root(spark), job, *parts])


def spread(df):
    """Round-robin ``df`` over all task slots when its scan yields fewer splits.

    Large inputs already arrive in many splits and are left alone; a handful
    of big row groups (one per file) would otherwise leave most cores idle
    during the per-row parsing work.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def input_fingerprint(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """(path, bytes, newest modification time) of each input, from the file system.

    Keys of reusable outputs include it, so changed inputs are never served
    tables built from their older contents.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            out.append((path, -1, -1))
            continue
        size, newest = 0, 0
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            size += status.getLen()
            newest = max(newest, status.getModificationTime())
        out.append((path, int(size), int(newest)))
    return out
