"""Writers for result tables, run folders and the vocabulary mapping file.

Nothing here deletes data: tables are written with ``errorifexists`` into
folders made for the current run. A run folder is marked complete only after
all of its tables are written, so a stopped job leaves an unmarked folder
that readers skip, and a restarted job either reuses a complete folder of
the same parameters or writes a new one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE_MARKER = "_COMPLETE"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new ``path`` (never over an existing one)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + COMPLETE_MARKER), False).close()


def _children(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    fs, hpath, _ = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), s.getPath().toString())
            for s in fs.listStatus(hpath) if s.isDirectory()]


def list_folders(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    """(name, path) of the folders directly below ``base``."""
    return _children(spark, base)


def complete_runs(spark: SparkSession, base: str) -> list[str]:
    """All complete ``run-*`` folders below ``base``, oldest first."""
    runs = sorted(name for name, _ in _children(spark, base) if name.startswith("run-"))
    folders = [base.rstrip("/") + "/" + name for name in runs]
    return [f for f in folders if path_exists(spark, f + "/" + COMPLETE_MARKER)]


def complete_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete ``run-*`` folder below ``base``, if any."""
    runs = sorted(name for name, _ in _children(spark, base) if name.startswith("run-"))
    for name in reversed(runs):
        folder = base.rstrip("/") + "/" + name
        if path_exists(spark, folder + "/" + COMPLETE_MARKER):
            return folder
    return None


def new_run(base: str) -> str:
    """A new folder name below ``base`` for this run (sortable by start time)."""
    return f"{base.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_once(spark: SparkSession, base: str, build: Callable[[str], None]) -> str:
    """Write a new run folder with ``build`` and mark it complete."""
    folder = new_run(base)
    build(folder)
    mark_complete(spark, folder)
    return folder


def reuse_or_run(spark: SparkSession, base: str, build: Callable[[str], None]) -> str:
    """Reuse the newest complete run below ``base``, or write one with ``build``."""
    return complete_run(spark, base) or run_once(spark, base, build)


def batch_folders(spark: SparkSession, base: str, prefix: str) -> dict[int, str]:
    """Complete per-batch folders ``<prefix><batch id>-<suffix>`` below ``base``."""
    found: dict[int, str] = {}
    for name, path in _children(spark, base):
        if not name.startswith(prefix):
            continue
        try:
            batch = int(name[len(prefix):].split("-")[0])
        except ValueError:
            continue
        if batch not in found and path_exists(spark, path + "/_SUCCESS"):
            found[batch] = path
    return found


def write_batch(spark: SparkSession, df: DataFrame, base: str, prefix: str, batch_id: int) -> None:
    """Write one micro-batch's table unless a complete copy of it is already there.

    A replayed batch recomputes the same rows, so an existing complete copy
    is kept; a partial copy from a stopped attempt is ignored by readers.
    """
    if batch_id in batch_folders(spark, base, prefix):
        return
    write_table(df, f"{base.rstrip('/')}/{prefix}{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def latest_batch(spark: SparkSession, base: str, prefix: str = "v=",
                 before: int | None = None) -> str | None:
    """The complete batch folder with the highest batch id (below ``before`` if given)."""
    found = batch_folders(spark, base, prefix)
    ids = [b for b in found if before is None or b < before]
    return found[max(ids)] if ids else None


# Characters that JSON allows as they are and YAML does not.
_YAML_UNSAFE = r"[\x7F-\x9F\u2028\u2029\uFEFF\uFFFE\uFFFF]"


def write_vocab_mapping(vocab: DataFrame, path: str) -> str:
    """Save the vocabulary as a UTF-8 YAML mapping of token to id, in id order.

    Each line is ``"token": id``; tokens are written as double-quoted
    scalars with JSON escapes, which YAML reads back unchanged. The vocabulary
    is bounded by its cap, so one output file in id order is cheap.
    """
    token = F.expr("substr(to_json(array(token)), 2, length(to_json(array(token))) - 2)")
    escaped = F.array_join(F.transform(F.split(token, ""), lambda c: F.when(
        c.rlike(_YAML_UNSAFE), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c)), "")
    token = F.when(F.col("token").rlike(_YAML_UNSAFE), escaped).otherwise(token)
    lines = vocab.select("id", F.concat(token, F.lit(": "), F.col("id").cast("string")).alias("value"))
    (lines.repartition(1).sortWithinPartitions("id").select("value")
     .write.mode("errorifexists").option("encoding", "UTF-8").text(path))
    return path
