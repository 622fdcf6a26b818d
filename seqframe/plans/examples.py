"""Model-example jobs: exact random splits, masked-token (MLM) examples and
weighted classification (CLS) examples.

The dataset jobs run standalone, take their parameters as arguments, write
their splits partitioned by ``split`` under a folder derived from the
parameters, and reuse a complete earlier write of the same parameters::

    python -m seqframe.plans.examples mlm --data-dir IN [--seed 42 ...]
    python -m seqframe.plans.examples cls --data-dir IN [--cutoff ...]
    python -m seqframe.plans.examples as-of --data-dir IN [--cutoff ...]
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe import config
from seqframe.functions.applist_json import parse_app_lists as parse_lists
from seqframe.operators import sequences as seq
from seqframe.operators.asof import latest_before
from seqframe.operators.group_split import split_by_key
from seqframe.operators.masking import mask_rates, mask_tokens
from seqframe.operators.ranking import exact_split, numbered_copies
from seqframe.operators.snapshots import latest_per_key
from seqframe.operators.vocab import encode_tokens
from seqframe.plans.applists import app_vocab, encode_app_sequences, union_app_sources
from seqframe.plans.labels import binary_labels, count_weight, label_join, oot_label, year_weight
from seqframe.plans.preprocess import APP_TABLES, inputs_of, param_key, preprocessed
from seqframe.session import build_session, output_path, spread
from seqframe.sources.sinks import reuse_or_run, write_table
from seqframe.sources.tables import read_app_sources, read_table

# What tells rows apart when their masks are drawn, beside their ids.
MASK_KEY = ("apply_no", "collected_at", "copy")
# How long after an application its own list may arrive.
GRACE_HOURS = 24


def ratio_split(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                train_ratio: float = config.TRAIN_RATIO) -> DataFrame:
    """Main-table rows split train/valid with exactly floor(n * ratio) train rows."""
    df = read_table(spark, data_dir, "applist_main")
    return exact_split(df, seed, train_ratio).select(
        "apply_no", "rn", "collected_at", "app_name", "split")


def split_by_application(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                         train_ratio: float = config.TRAIN_RATIO) -> DataFrame:
    """All uploaded lists split train/valid, with every application on one side only."""
    lists = union_app_sources(spark, data_dir)
    return split_by_key(lists, "apply_no", seed, train_ratio)


def _numbered(encoded: DataFrame, max_len: int) -> DataFrame:
    """Lists cut to the model's length, with a ``copy`` number that tells equal ones apart."""
    ids = F.slice(F.coalesce(config.OUTPUT_COL, F.array().cast("array<int>")), 1, max_len - 2)
    kept = [c for c in encoded.columns if c != config.OUTPUT_COL]
    return numbered_copies(encoded.select(*kept, ids.alias(config.OUTPUT_COL)))


def _padded(lists: DataFrame, max_len: int) -> DataFrame:
    """Framed inputs. Rows are sent to other tasks before this, as padding makes them much longer."""
    return lists.select(
        *[c for c in lists.columns if c != config.OUTPUT_COL], seq.input_ids(config.OUTPUT_COL, max_len).alias("input_ids"),
        seq.framed_attention_mask(config.OUTPUT_COL, max_len).alias("attention_mask"))


def _framed(spark: SparkSession, data_dir: str, max_len: int) -> tuple[DataFrame, int]:
    encoded = encode_app_sequences(spark, data_dir)
    vocab_size = app_vocab(spark, data_dir).count()
    return _padded(_numbered(encoded, max_len), max_len), vocab_size


def mlm_mask_eval(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                  mlm_prob: float = config.MLM_PROB, max_len: int = config.MAX_LEN) -> DataFrame:
    """Framed sequences with a fixed per-row mask (epoch 0), for validation."""
    framed, vocab_size = _framed(spark, data_dir, max_len)
    return mask_tokens(framed, vocab_size, seed, mlm_prob, key_cols=MASK_KEY).select(
        "apply_no", "collected_at", "input_ids", "attention_mask", "labels")


def mlm_mask_train(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                   mlm_prob: float = config.MLM_PROB, epochs: int = config.MLM_EPOCHS,
                   max_len: int = config.MAX_LEN) -> DataFrame:
    """Framed sequences with a fresh mask for every epoch 1..epochs."""
    framed, vocab_size = _framed(spark, data_dir, max_len)
    per_epoch = framed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    return mask_tokens(per_epoch, vocab_size, seed, mlm_prob, epoch_col="epoch", key_cols=MASK_KEY).select(
        "apply_no", "collected_at", "epoch", "input_ids", "attention_mask", "labels")


def build_mlm_examples(spark: SparkSession, data_dir: str, seed: int = config.SEED,
                       train_ratio: float = config.TRAIN_RATIO, max_len: int = config.MAX_LEN,
                       mlm_prob: float = config.MLM_PROB, epochs: int = config.MLM_EPOCHS,
                       min_count: int = config.MIN_APP_COUNT,
                       max_vocab_size: int = config.MAX_VOCAB_SIZE,
                       output_dir: str | None = None) -> DataFrame:
    """Train (one example per epoch) and valid (epoch 0) masked-token examples."""
    params = dict(data_dir=data_dir, seed=seed, train_ratio=train_ratio, max_len=max_len,
                  mlm_prob=mlm_prob, epochs=epochs, min_count=min_count,
                  max_vocab_size=max_vocab_size, inputs=inputs_of(spark, data_dir, APP_TABLES))
    base = f"{output_dir or output_path(spark, 'build_mlm_examples')}/{param_key(**params)}"

    def build(folder: str) -> None:
        encoded, vocab = preprocessed(spark, data_dir, min_count, max_vocab_size)
        vocab_size = vocab.count()
        rows = encoded.select("apply_no", "collected_at", config.OUTPUT_COL)
        split = exact_split(rows, seed, train_ratio)
        write_table(_numbered(split, max_len), folder + "/lists")
        lists = spark.read.parquet(folder + "/lists")
        # Each split is written by itself: one write of both would sort every task's padded examples.
        for name, first, last in (("train", 1, epochs), ("valid", 0, 0)):
            framed = _padded(spread(lists.where(F.col("split") == name)), max_len).withColumn(
                "epoch", F.explode(F.sequence(F.lit(first), F.lit(last))))
            examples = mask_tokens(framed, vocab_size, seed, mlm_prob, epoch_col="epoch", key_cols=MASK_KEY)
            write_table(examples.select("apply_no", "collected_at", "epoch", "input_ids", "attention_mask", "labels"),
                        f"{folder}/examples/split={name}")

    folder = reuse_or_run(spark, base, build)
    return spark.read.parquet(folder + "/examples").select(
        "apply_no", "collected_at", "split", "epoch", "input_ids", "attention_mask", "labels")


def mlm_mask_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masking rates of the pre-training examples per split."""
    ex = build_mlm_examples(spark, data_dir)
    return mask_rates(ex, ["split"]).select(
        "split", "examples", "selectable", "selected", "masked", "replaced", "kept")


def build_cls_examples(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF,
                       max_len: int = config.MAX_LEN, use_sample_weight: bool = True,
                       use_time_weight: bool = True, min_count: int = config.MIN_APP_COUNT,
                       max_vocab_size: int = config.MAX_VOCAB_SIZE,
                       output_dir: str | None = None, label_col: str = config.LABEL_COL) -> DataFrame:
    """Labelled, framed examples split train/oot by application time, weighted.

    Train rows weigh ``count_weight(n_valid) * year_weight(apply_time)``
    (the year factor only with ``use_time_weight``; no weight at all without
    ``use_sample_weight``); oot rows carry no weight. A row-count and
    positive-rate summary per split is written next to the examples.
    """
    params = dict(data_dir=data_dir, cutoff=cutoff, max_len=max_len,
                  use_sample_weight=use_sample_weight, use_time_weight=use_time_weight,
                  min_count=min_count, max_vocab_size=max_vocab_size, label_col=label_col,
                  inputs=inputs_of(spark, data_dir, APP_TABLES + ("loan_outcome",)))
    base = f"{output_dir or output_path(spark, 'build_cls_examples')}/{param_key(**params)}"

    def build(folder: str) -> None:
        encoded, _ = preprocessed(spark, data_dir, min_count, max_vocab_size)
        labels = binary_labels(read_table(spark, data_dir, "loan_outcome"), label_col) \
            .where(F.col("apply_time").isNotNull())
        # Upload times tell the lists of a frequent application apart when they are dealt out.
        joined = label_join(labels, encoded.select("apply_no", "collected_at", config.OUTPUT_COL))
        _write_labelled(_labelled_examples(joined.drop("collected_at"), cutoff, max_len, use_sample_weight,
                                           use_time_weight, label_col), folder)

    folder = reuse_or_run(spark, base, build)
    return spark.read.parquet(folder + "/examples").select(
        "order_id", "apply_time", "split", "input_ids", "attention_mask", "label", "weight")


def _labelled_examples(joined: DataFrame, cutoff: str, max_len: int, use_sample_weight: bool,
                       use_time_weight: bool, label_col: str) -> DataFrame:
    """Examples from outcomes joined to encoded lists; a ``collected_at`` of the list is kept."""
    weight = count_weight(seq.valid_count(config.OUTPUT_COL, max_len), max_len)
    if use_time_weight:
        weight = weight * year_weight("apply_time", cutoff)
    split = oot_label("apply_time", cutoff)
    weight = F.when(split == "train", weight) if use_sample_weight else F.lit(None)
    return joined.select(
        "order_id", "apply_time", *[c for c in joined.columns if c == "collected_at"], split.alias("split"),
        seq.input_ids(config.OUTPUT_COL, max_len).alias("input_ids"),
        seq.framed_attention_mask(config.OUTPUT_COL, max_len).alias("attention_mask"),
        F.col(label_col).cast("int").alias("label"), weight.cast("double").alias("weight"))


def _write_labelled(examples: DataFrame, folder: str) -> None:
    """Write examples by split, and the summary of their splits."""
    write_table(examples, folder + "/examples", partition_by=["split"])
    summary = split_rates(examples.sparkSession.read.parquet(folder + "/examples"))
    write_table(summary.coalesce(1), folder + "/split_summary")


def lists_at_application(outcomes: DataFrame, lists: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Outcomes with ``collected_at`` of the latest list that their applicant had when applying.

    ``lists`` needs ``apply_no`` and ``collected_at`` only. An application's own
    upload arrives shortly after it, so lists count up to ``grace_hours`` later.
    Outcomes without such a list are left out; repeated outcomes stay repeated.
    """
    until = F.col("apply_time") + F.make_dt_interval(hours=F.lit(grace_hours))
    asked = outcomes.select("*", until.alias("__sf_until"))
    found = latest_before(asked.select(F.col("order_id").alias("key"), F.col("__sf_until").alias("until")),
                          lists.select(F.col("apply_no").alias("key"), F.col("collected_at").alias("stamp")))
    found = found.select(F.col("key").alias("__sf_key"), F.col("until").alias("__sf_at"),
                         F.col("stamp").alias("collected_at"))
    return asked.join(found, (F.col("order_id") == F.col("__sf_key")) & (F.col("__sf_until") == F.col("__sf_at"))
                      ).select(*outcomes.columns, "collected_at")


def build_examples_as_of(spark: SparkSession, data_dir: str, cutoff: str = config.OOT_CUTOFF,
                         max_len: int = config.MAX_LEN, use_sample_weight: bool = True,
                         use_time_weight: bool = True, min_count: int = config.MIN_APP_COUNT,
                         max_vocab_size: int = config.MAX_VOCAB_SIZE, output_dir: str | None = None,
                         label_col: str = config.LABEL_COL, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Classification examples from the list that each applicant had when applying.

    Lists that were collected later would leak what happened after the
    decision. Times are matched first; only the lists that an outcome needs
    are then read in full. Splits, weights and files are those of
    ``build_cls_examples``.
    """
    params = dict(data_dir=data_dir, cutoff=cutoff, max_len=max_len, use_sample_weight=use_sample_weight,
                  use_time_weight=use_time_weight, min_count=min_count, max_vocab_size=max_vocab_size,
                  label_col=label_col, grace_hours=grace_hours,
                  inputs=inputs_of(spark, data_dir, APP_TABLES + ("loan_outcome",)))
    base = f"{output_dir or output_path(spark, 'build_examples_as_of')}/{param_key(**params)}"
    upload = F.struct("apply_no", "collected_at")

    def build(folder: str) -> None:
        outcomes = binary_labels(read_table(spark, data_dir, "loan_outcome"), label_col) \
            .where(F.col("apply_time").isNotNull())
        lists = read_app_sources(spark, data_dir, with_source=True)
        write_table(lists_at_application(outcomes, lists, grace_hours), folder + "/matches")
        matches = spark.read.parquet(folder + "/matches").select(
            "order_id", "apply_time", label_col, F.struct(F.col("order_id").alias("apply_no"), "collected_at").alias("needs"))
        needed = matches.select("needs.*").distinct()
        chosen = latest_per_key(lists.join(needed, ["apply_no", "collected_at"], "left_semi")
                                .withColumn("upload", upload), "upload")
        _, vocab = preprocessed(spark, data_dir, min_count, max_vocab_size)
        encoded = encode_tokens(parse_lists(chosen.select("upload", "collected_at", config.INPUT_COL), status_col=None), vocab)
        # Outcomes can be repeated as well: those of a frequent upload are dealt over several tasks.
        joined = label_join(encoded.select("upload", "collected_at", config.OUTPUT_COL), matches, "upload", "needs")
        _write_labelled(_labelled_examples(joined, cutoff, max_len, use_sample_weight, use_time_weight, label_col), folder)

    folder = reuse_or_run(spark, base, build)
    return spark.read.parquet(folder + "/examples").select(
        "order_id", "apply_time", "collected_at", "split", "input_ids", "attention_mask", "label", "weight")


def split_rates(examples: DataFrame) -> DataFrame:
    """Rows, positives and positive rate (percent) per split."""
    return (examples.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("positive_rate", 100.0 * F.col("positives") / F.col("rows")))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and positive rate of each classification split."""
    return split_rates(build_cls_examples(spark, data_dir)).select(
        "split", "rows", "positives", "positive_rate")


# DuckDB statement for the list that each outcome takes in ``build_examples_as_of``.
LISTS_AT_APPLICATION_SQL = """
SELECT order_id, apply_time, max(collected_at) AS collected_at, any_value(dpd5_ever) AS label
FROM (SELECT row_number() OVER () AS row, * FROM loan_outcome WHERE dpd5_ever IN (0, 1) AND apply_time IS NOT NULL)
JOIN (SELECT apply_no, collected_at FROM applist_main UNION ALL SELECT apply_no, collected_at FROM applist_backfill
      UNION ALL SELECT apply_no, collected_at FROM applist_partner)
ON order_id = apply_no AND collected_at < apply_time + INTERVAL 24 HOUR
GROUP BY row, order_id, apply_time
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build MLM or CLS example splits.")
    parser.add_argument("kind", choices=["mlm", "cls", "as-of"])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir")
    parser.add_argument("--seed", type=int, default=config.SEED)
    parser.add_argument("--train-ratio", type=float, default=config.TRAIN_RATIO)
    parser.add_argument("--max-len", type=int, default=config.MAX_LEN)
    parser.add_argument("--mlm-prob", type=float, default=config.MLM_PROB)
    parser.add_argument("--epochs", type=int, default=config.MLM_EPOCHS)
    parser.add_argument("--cutoff", default=config.OOT_CUTOFF)
    parser.add_argument("--label-col", default=config.LABEL_COL)
    parser.add_argument("--no-sample-weight", action="store_true")
    parser.add_argument("--no-time-weight", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"build_{args.kind}_examples")
    if args.kind == "mlm":
        df = build_mlm_examples(spark, args.data_dir, args.seed, args.train_ratio, args.max_len,
                                args.mlm_prob, args.epochs, output_dir=args.output_dir)
        print(json.dumps([r.asDict() for r in mask_rates(df, ["split"]).collect()]))
    else:
        build = build_cls_examples if args.kind == "cls" else build_examples_as_of
        df = build(spark, args.data_dir, args.cutoff, args.max_len, not args.no_sample_weight,
                   not args.no_time_weight, output_dir=args.output_dir, label_col=args.label_col)
        print(json.dumps([r.asDict() for r in split_rates(df).collect()]))


if __name__ == "__main__":
    main()
