"""App-list jobs: union, parse, validate, vocabulary, encoding and profiles.

Every function reads the app-list tables below ``data_dir`` and returns a
lazy DataFrame; nothing is pulled to the driver except vocabularies, whose
size is capped by ``max_vocab_size`` (or checked before broadcasting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import UNUSABLE, parse_app_lists as parse_lists
from seqframe.operators import sequences as seq
from seqframe.operators.snapshots import latest_per_key, repeat_report
from seqframe.operators.vocab import encode_tokens, token_counts, top_tokens
from seqframe.plans.preprocess import preprocessed, stored_checks, stored_tokens
from seqframe.session import output_path, spread
from seqframe.sources.sinks import run_once, write_table
from seqframe.sources.tables import APP_SOURCES, read_app_sources, read_table


def union_app_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """UNION ALL of the three upload tables (``rn`` dropped), repeats kept."""
    return read_app_sources(spark, data_dir).select("apply_no", "collected_at", "app_name")


def _parsed_main(spark: SparkSession, data_dir: str, descending: bool) -> DataFrame:
    df = spread(read_table(spark, data_dir, "applist_main"))
    return (parse_lists(df, status_col=None, descending=descending)
            .select("apply_no", "collected_at", "tokens"))


def parse_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main-table list as app names, most recently updated first.

    The preprocessing job parses every source with these rules and writes
    the result; the main-table rows are read from there.
    """
    return (stored_tokens(spark, data_dir).where(F.col("source") == "main")
            .select("apply_no", "collected_at", "tokens"))


def parse_app_lists_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main-table list as app names, oldest update first."""
    return _parsed_main(spark, data_dir, False)


def validate_app_lists(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Classify each raw list; unusable ones go to a quarantine table with their text.

    Statuses: null, blank, malformed, not_list, unsortable, empty, ok. The
    preprocessing job records every row's status (and keeps the raw text of
    unusable rows), so this job reads that table: it writes the
    classification partitioned by status, the quarantine table (malformed,
    not_list and unsortable rows with their raw ``app_name``) from those
    partitions alone, and the counts per source and status.
    """
    checked = stored_checks(spark, data_dir)

    def build(folder: str) -> None:
        write_table(checked, folder + "/checked", partition_by=["status"])
        written = spark.read.parquet(folder + "/checked")
        write_table(written.where(F.col("status").isin(*UNUSABLE)), folder + "/quarantine")
        counts = written.groupBy("source", "status").agg(F.count(F.lit(1)).alias("rows"))
        write_table(counts.coalesce(1), folder + "/status_counts")

    folder = run_once(spark, output_dir or output_path(spark, "validate_app_lists"), build)
    written = spark.read.parquet(folder + "/checked")
    return written.select("source", "apply_no", "collected_at", "status", "n_tokens")


def app_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each app name over all parsed lists of the three sources."""
    return token_counts(stored_tokens(spark, data_dir))


def top_app_tokens(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                   max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """App names passing the minimum count, ranked, up to the vocabulary cap."""
    return top_tokens(app_token_counts(spark, data_dir), min_count, max_vocab_size)


def app_vocab(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
              max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """The vocabulary (token, id, count) over the three sources."""
    return preprocessed(spark, data_dir, min_count, max_vocab_size)[1]


def build_app_vocab(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    min_count: int = config.MIN_APP_COUNT,
                    max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Build the vocabulary, write it as a table and as a YAML token-to-id mapping."""
    from seqframe.sources.sinks import write_vocab_mapping
    vocab = app_vocab(spark, data_dir, min_count, max_vocab_size)

    def build(folder: str) -> None:
        write_table(vocab.coalesce(1), folder + "/vocab")
        write_vocab_mapping(spark.read.parquet(folder + "/vocab"), folder + "/vocab.yaml")

    folder = run_once(spark, output_dir or output_path(spark, "build_app_vocab"), build)
    return spark.read.parquet(folder + "/vocab")


def encode_app_sequences(spark: SparkSession, data_dir: str,
                         min_count: int = config.MIN_APP_COUNT,
                         max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Every union row with its token list replaced by vocabulary ids."""
    encoded, _ = preprocessed(spark, data_dir, min_count, max_vocab_size)
    return encoded.select("apply_no", "collected_at", config.OUTPUT_COL)


def encode_with_saved_vocab(spark: SparkSession, data_dir: str,
                            vocab_table: str = "saved_vocab") -> DataFrame:
    """Encode the main-table lists against a previously saved vocabulary."""
    vocab = read_table(spark, data_dir, vocab_table)
    parsed = parse_lists(spread(read_table(spark, data_dir, "applist_main")), status_col=None)
    return (encode_tokens(parsed, vocab, "tokens", config.OUTPUT_COL)
            .select("apply_no", "collected_at", config.OUTPUT_COL))


def framed_inputs(encoded: DataFrame, ids_col: str = config.OUTPUT_COL,
                  max_len: int = config.MAX_LEN) -> DataFrame:
    return encoded.select("apply_no", "collected_at",
                          seq.input_ids(ids_col, max_len).alias("input_ids"),
                          seq.framed_attention_mask(ids_col, max_len).alias("attention_mask"))


def frame_and_pad(spark: SparkSession, data_dir: str, max_len: int = config.MAX_LEN) -> DataFrame:
    """Encoded lists framed with CLS/SEP, truncated and right-padded, with masks."""
    return framed_inputs(encode_app_sequences(spark, data_dir), max_len=max_len)


def attention_mask_from_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default attention mask derived from the padded ids (1 where not PAD)."""
    framed = frame_and_pad(spark, data_dir)
    return framed.select("apply_no", "collected_at",
                         seq.attention_mask_from_ids("input_ids").alias("attention_mask"))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(read_app_sources(spark, data_dir, with_source=True))


def latest_app_list(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per application: its most recent snapshot over all sources.

    The result is written as a table hash-partitioned on ``apply_no`` and read back.
    """
    latest = latest_snapshots(spark, data_dir)
    folder = run_once(spark, output_dir or output_path(spark, "latest_app_list"),
                      lambda f: write_table(latest, f + "/latest"))
    return spark.read.parquet(folder + "/latest")


def duplicate_app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and applications with several different lists, per source."""
    frames = []
    for source, name in APP_SOURCES:
        df = read_table(spark, data_dir, name)
        if "rn" not in df.columns:
            df = df.withColumn("rn", F.lit(None).cast("int"))
        frames.append(df.select(F.lit(source).alias("source"), "apply_no", "rn",
                                "collected_at", "app_name"))
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return _every_source(spark, repeat_report(union, ["apply_no", "rn", "collected_at", "app_name"]))


def _every_source(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Give sources without rows a row of their own, with counts of 0."""
    names = spark.createDataFrame([(name,) for name, _ in APP_SOURCES], "source string")
    counts = [name for name, kind in report.dtypes if kind == "bigint"]
    return names.join(report, "source", "left").fillna(0, counts)


def sequence_length_profile(spark: SparkSession, data_dir: str,
                            max_len: int = config.MAX_LEN) -> DataFrame:
    """Parsed list lengths per source: nulls, empties, mean, max and truncated lists."""
    df = stored_tokens(spark, data_dir)
    n = seq.list_length("tokens")
    report = (df.select("source", n.alias("n"))
              .groupBy("source")
              .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).cast("long").alias("null_lists"),
                   F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("long").alias("empty_lists"),
                   F.avg("n").alias("mean_len"),
                   F.max("n").cast("int").alias("max_len"),
                   F.sum(F.when(F.col("n") > max_len - 2, 1).otherwise(0)).cast("long")
                   .alias("truncated")))
    return _every_source(spark, report)


def vocab_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of app occurrences outside the vocabulary, per source."""
    encoded, _ = preprocessed(spark, data_dir)
    enc = encoded.withColumnRenamed(config.OUTPUT_COL, "ids")
    return (enc.groupBy("source")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.coalesce(F.sum(F.size(F.coalesce("ids", F.array().cast("array<int>")))),
                            F.lit(0)).cast("long").alias("tokens"),
                 F.coalesce(F.sum(F.size(F.filter(F.coalesce("ids", F.array().cast("array<int>")),
                                                  lambda x: x == config.UNK_ID))),
                            F.lit(0)).cast("long").alias("unk_tokens"))
            .withColumn("unk_share", F.expr("try_divide(unk_tokens, tokens)").cast("double")))


def vocab_drift(spark: SparkSession, data_dir: str, vocab_table: str = "saved_vocab") -> DataFrame:
    """Tokens kept, added and dropped between the saved and the new vocabulary."""
    saved = read_table(spark, data_dir, vocab_table).select("token", F.col("id").alias("saved_id"))
    new = app_vocab(spark, data_dir).select("token", F.col("id").alias("new_id"))
    joined = saved.join(new, "token", "full_outer")
    status = (F.when(F.col("saved_id").isNotNull() & F.col("new_id").isNotNull(), "kept")
              .when(F.col("new_id").isNotNull(), "added").otherwise("dropped"))
    return joined.select("token", "saved_id", "new_id", status.alias("status"))


def scoring_inputs(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   vocab_table: str = "saved_vocab", max_len: int = config.MAX_LEN) -> DataFrame:
    """One framed, padded model input per application from its latest list.

    The latest list is parsed, encoded against the saved vocabulary, framed
    and padded; the result is written as a table keyed by ``apply_no``.
    """
    latest = latest_snapshots(spark, data_dir)
    parsed = parse_lists(latest, status_col=None)
    vocab = read_table(spark, data_dir, vocab_table)
    enc = encode_tokens(parsed, vocab, "tokens", "ids")
    out = enc.select("apply_no", "collected_at",
                     seq.input_ids("ids", max_len).alias("input_ids"),
                     seq.framed_attention_mask("ids", max_len).alias("attention_mask"))
    folder = run_once(spark, output_dir or output_path(spark, "scoring_inputs"),
                      lambda f: write_table(out.repartition("apply_no"), f + "/inputs"))
    return spark.read.parquet(folder + "/inputs")


def sequence_length_psi(spark: SparkSession, data_dir: str,
                        cutoff: str = config.OOT_CUTOFF) -> DataFrame:
    """PSI of parsed main-table list length, before the cutoff (expected) against after it."""
    from seqframe.operators import metrics as M
    df = stored_tokens(spark, data_dir).where(
        (F.col("source") == "main") & F.col("tokens").isNotNull())
    sample = F.when(F.col("collected_at") < F.to_timestamp(F.lit(cutoff)), "expected") \
        .otherwise("actual")
    # One population: the key is a data-derived constant (lists are
    # non-null here), so joins on it stay hash joins.
    lengths = df.select(F.col("tokens").isNotNull().alias("__sf_g"), sample.alias("sample"),
                        F.size("tokens").cast("double").alias("n"))
    counts = lengths.agg(
        F.count_if(F.col("sample") == "expected").alias("expected_rows"),
        F.count_if(F.col("sample") == "actual").alias("actual_rows"))
    edges = M.quantile_edges(lengths.where(F.col("sample") == "expected"), ["__sf_g"], "n")
    shares = M.bin_shares(lengths, edges, ["__sf_g"], "n")
    # One group, so the index is a single number: read it and put it beside the counts.
    value = M.psi_from_shares(shares, ["__sf_g"]).collect()
    psi = value[0]["psi"] if value else None
    return counts.select(F.col("expected_rows").cast("long"), F.col("actual_rows").cast("long"),
                         F.lit(psi).cast("double").alias("psi"))


# DuckDB statements stating what the jobs above return, over the input
# tables registered as views under their names.
UNION_APP_SOURCES_SQL = """
SELECT apply_no, collected_at, app_name FROM applist_main
UNION ALL SELECT apply_no, collected_at, app_name FROM applist_backfill
UNION ALL SELECT apply_no, collected_at, app_name FROM applist_partner
"""

LATEST_APP_LIST_SQL = """
WITH u AS (
  SELECT apply_no, collected_at, app_name, 'main' AS source, 0 AS r FROM applist_main
  UNION ALL SELECT apply_no, collected_at, app_name, 'backfill', 1 FROM applist_backfill
  UNION ALL SELECT apply_no, collected_at, app_name, 'partner', 2 FROM applist_partner)
SELECT apply_no, collected_at, app_name, source FROM (
  SELECT *, row_number() OVER (PARTITION BY apply_no
      ORDER BY collected_at DESC NULLS LAST, r, app_name COLLATE "C" ASC NULLS LAST) AS k FROM u)
WHERE k = 1
"""

DUPLICATE_APP_LISTS_SQL = """
WITH u AS (
  SELECT 'main' AS source, apply_no, rn, collected_at, app_name FROM applist_main
  UNION ALL SELECT 'backfill', apply_no, rn, collected_at, app_name FROM applist_backfill
  UNION ALL SELECT 'partner', apply_no, NULL, collected_at, app_name FROM applist_partner),
d AS (SELECT source, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM u) GROUP BY ALL),
k AS (SELECT source, apply_no, count(*) AS n,
             count(DISTINCT app_name) + max(CASE WHEN app_name IS NULL THEN 1 ELSE 0 END) AS lists
      FROM u GROUP BY ALL)
SELECT k.source, sum(n) AS rows, max(d.distinct_rows) AS distinct_rows,
       sum(n) - max(d.distinct_rows) AS repeated_rows, count(*) AS apply_nos,
       count(*) FILTER (WHERE lists >= 2) AS multi_list_apply_nos, max(n) AS max_rows_per_apply_no
FROM k JOIN d USING (source) GROUP BY k.source
"""
