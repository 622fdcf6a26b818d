"""Keep summaries of a growing table without reading its older files again.

Each update reads only files that are new or changed, and writes their
summary rows, with the file's path, into a run folder of its own. The files'
sizes and ages are written next to them, and the folder is marked complete
last: a stopped update leaves nothing behind that readers would see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe.sources.sinks import complete_runs, run_once, write_table

FILES = "path string, version string, run string"


def file_versions(spark: SparkSession, table: str) -> dict[str, str]:
    """Size and modification time of each data file of a Parquet table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for name in spark.read.parquet(table).inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found[name] = f"{status.getLen()}-{status.getModificationTime()}"
    return found


def _read_files(spark: SparkSession, runs: list[str]) -> DataFrame:
    """Each file's newest version and the run that summarised it."""
    if not runs:
        return spark.createDataFrame([], FILES)
    files = spark.read.schema(FILES).parquet(*[r + "/files" for r in runs])
    return files.groupBy("path").agg(F.max_by(F.struct("version", "run"), "run").alias("last")).select(
        "path", "last.version", "last.run")


def updated_summary(spark: SparkSession, table: str, schema: T.StructType, store: str,
                    summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summarise the table's new files into ``store``; returns the summary rows of all files.

    ``summarise`` gets the rows of the new files with their ``path`` and must
    keep that column. A changed file replaces its earlier summary; that of a
    file deleted since stays. Without new files nothing is written.
    """
    known = {r.path: r.version for r in _read_files(spark, complete_runs(spark, store)).collect()}
    new = {p: v for p, v in file_versions(spark, table).items() if known.get(p) != v}

    def build(folder: str) -> None:
        rows = spark.read.schema(schema).parquet(*new).select("*", F.input_file_name().alias("path"))
        run = folder.rsplit("/", 1)[1]
        write_table(summarise(rows).withColumn("run", F.lit(run)), folder + "/summary")
        write_table(spark.createDataFrame([(p, v, run) for p, v in new.items()], FILES).coalesce(1), folder + "/files")

    if new:
        run_once(spark, store, build)
    return stored_summary(spark, store)


def stored_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summary rows of all files, without a look at the table itself."""
    runs = complete_runs(spark, store)
    rows = spark.read.parquet(*[r + "/summary" for r in runs])
    return rows.join(_read_files(spark, runs).select("path", "run"), ["path", "run"], "left_semi").drop("path", "run")
