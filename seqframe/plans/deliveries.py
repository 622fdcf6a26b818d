"""Preprocessing of app lists delivery by delivery.

Each run reads only raw files that no earlier run has read. Their parsed
lists are one part of the table; their token counts are stored, so the
vocabulary over all deliveries needs no old list. Earlier parts stay where
they are unless one of their apps has got another id, and then only the lists
with such apps are encoded again. Run by hand after each delivery::

    python -m seqframe.plans.deliveries --data-dir IN --store STORE [--min-count 200] [--max-vocab 10000]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import parse_app_lists
from seqframe.operators.vocab import build_vocab, encode_tokens, token_counts, top_tokens
from seqframe.session import build_session, configure, output_path, spread
from seqframe.sources.increments import file_versions
from seqframe.sources.sinks import complete_runs, new_run, path_exists, run_once, write_table
from seqframe.sources.tables import APP_SOURCES, SCHEMAS, table_path, union_sources

ENCODED = ("apply_no", "collected_at", config.INPUT_COL, config.OUTPUT_COL)


def _new_files(spark: SparkSession, tables: dict[str, str], runs: list[str]) -> dict[str, dict[str, str]]:
    """Files of each table that no run has read, with their versions."""
    known = {r.path: r.version for run in runs for r in spark.read.parquet(run + "/files").collect()}
    found = {}
    for name, path in tables.items():
        versions = file_versions(spark, path)
        changed = [p for p, v in versions.items() if known.get(p, v) != v]
        if changed:
            raise ValueError(f"{changed[0]} was changed after it was read; start a new store")
        found[name] = {p: v for p, v in versions.items() if p not in known}
    return {name: files for name, files in found.items() if files}


def _encoded_again(rows: DataFrame, vocab: DataFrame, changed: DataFrame) -> DataFrame:
    """``rows`` with new ids for the lists that hold a changed token."""
    marked = encode_tokens(rows, changed, config.INPUT_COL, "__sf_changed")
    holds = F.coalesce(F.exists("__sf_changed", lambda i: i != config.UNK_ID), F.lit(False))
    again = encode_tokens(marked.where(holds).drop(config.OUTPUT_COL), vocab, config.INPUT_COL)
    return again.select(*ENCODED).unionByName(marked.where(~holds).select(*ENCODED))


def process_new_uploads(spark: SparkSession, tables: dict[str, str], store: str, min_count: int = config.MIN_APP_COUNT,
                        max_vocab_size: int = config.MAX_VOCAB_SIZE) -> None:
    """Add the tables' unread files to ``store``; without any, nothing changes.

    ``tables`` maps input tables to their paths. A run counts once it is
    complete, so one that was stopped is simply repeated.
    """
    configure(spark)
    runs = complete_runs(spark, store)
    new = _new_files(spark, tables, runs)

    def build(folder: str) -> None:
        raw = union_sources([spark.read.schema(SCHEMAS[name]).parquet(*files).select(
            "apply_no", "collected_at", config.INPUT_COL) for name, files in new.items()])
        lists = parse_app_lists(spread(raw), status_col=None).drop(config.INPUT_COL).withColumnRenamed(
            "tokens", config.INPUT_COL)
        write_table(lists, folder + "/lists")
        lists = spark.read.parquet(folder + "/lists")
        write_table(token_counts(lists, config.INPUT_COL), folder + "/counts")
        counts = spark.read.parquet(*[r + "/counts" for r in (*runs, folder)]).groupBy("token").agg(
            F.sum("count").alias("count"))
        write_table(build_vocab(top_tokens(counts, min_count, max_vocab_size)).coalesce(1), folder + "/vocab")
        vocab = spark.read.parquet(folder + "/vocab")
        write_table(encode_tokens(lists, vocab, config.INPUT_COL).select(*ENCODED), f"{folder}/encoded/{_name(folder)}")
        if runs:
            before = spark.read.parquet(runs[-1] + "/vocab").select("token", F.col("id").alias("old"))
            # Any id but that of unknown apps will do as a mark.
            changed = vocab.join(before, "token", "full_outer").where(~F.col("id").eqNullSafe(F.col("old"))).select(
                "token", F.lit(config.FIRST_APP_ID).alias("id"))
            write_table(changed.coalesce(1), folder + "/changed")
            changed = spark.read.parquet(folder + "/changed")
            for run, part in zip(runs, _parts(spark, runs)):
                if not spark.read.parquet(run + "/counts").join(changed, "token", "left_semi").isEmpty():
                    write_table(_encoded_again(spark.read.parquet(part), vocab, changed), f"{folder}/encoded/{_name(run)}")
        files = [(path, version) for found in new.values() for path, version in found.items()]
        write_table(spark.createDataFrame(files, "path string, version string").coalesce(1), folder + "/files")

    if new:
        run_once(spark, store, build)


def _name(run: str) -> str:
    return run.rsplit("/", 1)[1]


def _parts(spark: SparkSession, runs: list[str]) -> list[str]:
    """Where the lists of each run are encoded with the newest ids."""
    return [next(p for r in reversed(runs) if path_exists(spark, p := f"{r}/encoded/{_name(run)}")) for run in runs]


def processed_uploads(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The encoded lists of all runs so far, and their vocabulary."""
    runs = complete_runs(spark, store)
    return spark.read.parquet(*_parts(spark, runs)).select(*ENCODED), spark.read.parquet(runs[-1] + "/vocab")


def preprocess_new_uploads(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                           max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Process the main, backfill and partner lists as three deliveries into a new store."""
    store = new_run(output_path(spark, "preprocess_new_uploads"))
    arrived = {}
    for _, name in APP_SOURCES:
        arrived[name] = table_path(data_dir, name)
        process_new_uploads(spark, arrived, store, min_count, max_vocab_size)
    return processed_uploads(spark, store)[0]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Preprocess app lists that were delivered since the last run.")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--store", required=True)
    parser.add_argument("--min-count", type=int, default=config.MIN_APP_COUNT)
    parser.add_argument("--max-vocab", type=int, default=config.MAX_VOCAB_SIZE)
    args = parser.parse_args(argv)
    spark = build_session(app_name="preprocess_new_uploads")
    tables = {name: path for _, name in APP_SOURCES if path_exists(spark, path := table_path(args.data_dir, name))}
    process_new_uploads(spark, tables, args.store, args.min_count, args.max_vocab)


if __name__ == "__main__":
    main()
