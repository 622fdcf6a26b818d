"""Preprocessing job: raw JSON app lists of all sources to the vocabulary and
the encoded table.

Stages, each written to shared storage so a restarted job and every
executor see the same data:

1. union the sources (``rn`` dropped, columns checked) and parse each list
   into time-ordered tokens - one pass over the raw JSON;
2. count tokens and rank the vocabulary (partial aggregation, bounded top-k),
   written as a table and as a YAML token-to-id mapping in id order;
3. encode every list with the broadcast vocabulary, written with all columns.

Run standalone::

    python -m seqframe.plans.preprocess --data-dir IN --output-dir OUT \
        [--min-count 200] [--max-vocab 10000]
"""

from __future__ import annotations

import argparse
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import OUTPUT_FORMAT, config
from seqframe.functions.applist_json import UNUSABLE, parse_app_lists
from seqframe.operators.vocab import build_vocab, encode_tokens, extend_vocab, token_counts, top_tokens
from seqframe.session import build_session, configure, input_fingerprint, output_path
from seqframe.sources.sinks import mark_complete, reuse_or_run, run_once, write_table, write_vocab_mapping
from seqframe.sources.tables import APP_SOURCES, read_app_sources, read_table, table_path


def param_key(**params) -> str:
    """Short stable name for a parameter set and the output format, keying written outputs."""
    text = json.dumps({**params, "__format__": OUTPUT_FORMAT}, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def _paths(folder: str) -> dict[str, str]:
    return {"root": folder, "tokens": folder + "/tokens", "vocab": folder + "/vocab",
            "mapping": folder + "/vocab.yaml", "encoded": folder + "/encoded"}


def run_preprocess(spark: SparkSession, data_dir: str, output_dir: str,
                   min_count: int = config.MIN_APP_COUNT,
                   max_vocab_size: int = config.MAX_VOCAB_SIZE,
                   extra_paths: tuple[str, ...] = (), input_col: str = config.INPUT_COL,
                   output_col: str = config.OUTPUT_COL, sort_key: str = config.SORT_KEY,
                   extract_key: str = config.EXTRACT_KEY, descending: bool = True,
                   saved_vocab: DataFrame | None = None) -> dict[str, str]:
    """Run all stages into the new folder ``output_dir``; returns the table paths.

    With ``saved_vocab`` that vocabulary is extended instead of building a new one.
    """
    paths = _paths(output_dir)
    union = read_app_sources(spark, data_dir, with_source=True, extra_paths=extra_paths, input_col=input_col)
    # The raw text is kept only where the list was unusable, for quarantine.
    parsed = parse_app_lists(union, input_col, status_col="parse_status", sort_key=sort_key,
                             extract_key=extract_key, descending=descending)
    parsed = (parsed.withColumn("raw_text", F.when(F.col("parse_status").isin(*UNUSABLE),
                                                   F.col(input_col)))
              .drop(input_col).withColumnRenamed("tokens", input_col))
    write_table(parsed, paths["tokens"])
    tokens = spark.read.parquet(paths["tokens"])
    counts = token_counts(tokens, input_col)
    vocab = (build_vocab(top_tokens(counts, min_count, max_vocab_size)) if saved_vocab is None
             else extend_vocab(saved_vocab, counts, min_count, max_vocab_size))
    write_table(vocab.coalesce(1), paths["vocab"])
    vocab = spark.read.parquet(paths["vocab"])
    write_vocab_mapping(vocab, paths["mapping"])
    encoded = encode_tokens(tokens, vocab, input_col, output_col)
    write_table(encoded, paths["encoded"])
    return paths


def preprocessed(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                 max_vocab_size: int = config.MAX_VOCAB_SIZE,
                 reuse: bool = True) -> tuple[DataFrame, DataFrame]:
    """The encoded table and the vocabulary, built once per parameter set and input.

    The encoded table keeps ``source`` and ``parse_status`` beside the token
    list (``app_name``) and the ids. Outputs are keyed by the parameters, the
    code version and the size and age of the input files, so a repeated call
    reads the written tables instead of parsing the raw lists again.
    """
    base = _store(configure(spark), data_dir, min_count, max_vocab_size)

    def build(folder: str) -> None:
        run_preprocess(spark, data_dir, folder, min_count, max_vocab_size)

    folder = reuse_or_run(spark, base, build) if reuse else run_once(spark, base, build)
    paths = _paths(folder)
    return spark.read.parquet(paths["encoded"]), spark.read.parquet(paths["vocab"])


def stored_tokens(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                  max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """The parsed token lists of all sources as written by the preprocessing job."""
    encoded, _ = preprocessed(spark, data_dir, min_count, max_vocab_size)
    return encoded.select("apply_no", "collected_at", "source", "parse_status",
                          F.col("app_name").alias("tokens"))


def stored_checks(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                  max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Parse status and length of every list, with the raw text of unusable ones."""
    encoded, _ = preprocessed(spark, data_dir, min_count, max_vocab_size)
    n = F.when(F.col("app_name").isNull(), F.lit(None).cast("int")) \
        .otherwise(F.size("app_name").cast("int"))
    return encoded.select("source", "apply_no", "collected_at",
                          F.col("parse_status").alias("status"), n.alias("n_tokens"),
                          F.col("raw_text").alias("app_name"))


APP_TABLES = tuple(name for _, name in APP_SOURCES)


def inputs_of(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> list:
    """Size and age of the named input tables, for keying reusable outputs."""
    return input_fingerprint(spark, [table_path(data_dir, name) for name in tables])


def _store(spark: SparkSession, data_dir: str, min_count: int, max_vocab_size: int) -> str:
    key = param_key(data_dir=data_dir, min_count=min_count, max_vocab_size=max_vocab_size,
                    inputs=inputs_of(spark, data_dir, APP_TABLES))
    return output_path(spark, "preprocess_app_lists", key)


def preprocess_app_lists(spark: SparkSession, data_dir: str,
                         min_count: int = config.MIN_APP_COUNT,
                         max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Encoded table: apply_no, collected_at, app_name (tokens), app_name_encoded."""
    encoded, _ = preprocessed(spark, data_dir, min_count, max_vocab_size, reuse=False)
    return encoded.select("apply_no", "collected_at", "app_name", config.OUTPUT_COL)


def extend_vocab_and_encode(spark: SparkSession, data_dir: str, min_count: int = config.MIN_APP_COUNT,
                            max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Encode all lists with the saved vocabulary plus newly frequent apps.

    Saved ids stay as they are, so a trained model can be trained further.
    """
    saved = read_table(spark, data_dir, "saved_vocab")
    folder = run_once(spark, output_path(spark, "extend_vocab_and_encode"), lambda f: run_preprocess(
        spark, data_dir, f, min_count, max_vocab_size, saved_vocab=saved))
    return spark.read.parquet(_paths(folder)["encoded"]).select("apply_no", "collected_at", config.OUTPUT_COL)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    parser.add_argument("--min-count", type=int, default=config.MIN_APP_COUNT)
    parser.add_argument("--max-vocab", type=int, default=config.MAX_VOCAB_SIZE)
    parser.add_argument("--extra-source", action="append", default=[])
    parser.add_argument("--input-col", default=config.INPUT_COL)
    parser.add_argument("--output-col", default=config.OUTPUT_COL)
    parser.add_argument("--sort-key", default=config.SORT_KEY)
    parser.add_argument("--extract-key", default=config.EXTRACT_KEY)
    parser.add_argument("--ascending", action="store_true", help="oldest item first")
    parser.add_argument("--extend-vocab", metavar="TABLE", help="saved vocabulary (token, id) to extend")
    args = parser.parse_args(argv)
    spark = build_session(app_name="preprocess_app_lists")
    paths = run_preprocess(spark, args.data_dir, args.output_dir, args.min_count,
                           args.max_vocab, tuple(args.extra_source), args.input_col, args.output_col,
                           args.sort_key, args.extract_key, not args.ascending,
                           spark.read.parquet(args.extend_vocab) if args.extend_vocab else None)
    mark_complete(spark, args.output_dir)
    print(json.dumps(paths))


if __name__ == "__main__":
    main()
