"""Declared schemas of the input tables and readers for them.

Every reader applies the declared schema, so a file whose columns drift in
type fails at the scan instead of leaking a wrong type downstream, and the
scan only reads the columns a job goes on to use (Parquet column pruning).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe import config
from seqframe.session import configure, spread

APP_LIST_SCHEMA = T.StructType([
    T.StructField("apply_no", T.LongType()),
    T.StructField("rn", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("app_name", T.StringType()),
])

PARTNER_LIST_SCHEMA = T.StructType([
    T.StructField("apply_no", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("app_name", T.StringType()),
])

LOAN_OUTCOME_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("dpd5_ever", T.IntegerType()),
    T.StructField("apply_time", T.TimestampType()),
    T.StructField("product", T.StringType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("apply_no", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

VOCAB_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("id", T.IntegerType()),
])

SCHEMAS = {
    "applist_main": APP_LIST_SCHEMA,
    "applist_backfill": APP_LIST_SCHEMA,
    "applist_partner": PARTNER_LIST_SCHEMA,
    "loan_outcome": LOAN_OUTCOME_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "saved_vocab": VOCAB_SCHEMA,
}

# The app-list sources in their tie-break order: an earlier source wins when
# two snapshots of one application were collected at the same time.
APP_SOURCES = (("main", "applist_main"), ("backfill", "applist_backfill"),
               ("partner", "applist_partner"))
SOURCE_RANK = {name: i for i, (name, _) in enumerate(APP_SOURCES)}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (and the required session settings)."""
    configure(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None,
                drop_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet source and drop the listed columns that exist in it.

    With a declared ``schema`` the file's own columns (from its footer) must
    be exactly the declared ones, so a missing or extra column fails here
    instead of turning into a silent column of nulls; the declared types are
    then applied to the scan.
    """
    if schema is None:
        df = spark.read.parquet(path)
    else:
        found = set(spark.read.parquet(path).columns)
        declared = set(schema.fieldNames())
        if found != declared:
            raise ValueError(f"{path}: columns {sorted(found)} differ from the declared "
                             f"{sorted(declared)}")
        df = spark.read.schema(schema).parquet(path)
    present = [c for c in drop_cols if c in df.columns]
    return df.drop(*present) if present else df


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; fails unless all frames have the same columns."""
    if not frames:
        raise ValueError("no sources to union")
    first = frames[0]
    expected = sorted(first.columns)
    for other in frames[1:]:
        if sorted(other.columns) != expected:
            raise ValueError(
                f"source columns differ: {sorted(other.columns)} != {expected}")
    return reduce(lambda a, b: a.unionByName(b), frames[1:], first)


def read_app_sources(spark: SparkSession, base_dir: str, with_source: bool = False,
                     extra_paths: tuple[str, ...] = (), input_col: str = config.INPUT_COL) -> DataFrame:
    """The three app-list tables as one table, without removing repeats.

    The snapshot rank ``rn`` is dropped from the main and backfill files; the
    partner feed never has it. ``extra_paths`` are further Parquet sources
    read as they are. With ``with_source`` a ``source`` column tells the
    table each row came from. ``input_col`` names the column of raw lists.
    """
    configure(spark)
    frames = []
    for source, name in APP_SOURCES:
        schema = T.StructType([T.StructField(input_col if f.name == config.INPUT_COL else f.name, f.dataType)
                               for f in SCHEMAS[name]])
        df = read_source(spark, table_path(base_dir, name), schema, ("rn",))
        if with_source:
            df = df.withColumn("source", F.lit(source))
        frames.append(df)
    for i, path in enumerate(extra_paths):
        df = read_source(spark, path)
        if with_source:
            df = df.withColumn("source", F.lit(f"extra{i}"))
        frames.append(df)
    return spread(union_sources(frames))
