"""Spellings of one app grouped together, and apps whose names are nearly equal."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqframe import config
from seqframe.operators.vocab import build_vocab, encode_tokens, top_tokens
from seqframe.plans.applists import app_token_counts
from seqframe.plans.preprocess import stored_tokens
from seqframe.session import output_path
from seqframe.sources.sinks import run_once, write_table

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


@F.pandas_udf(T.StringType())
def folded(tokens: pd.Series) -> pd.Series:
    """Names without outer white space, in lower case and composed form."""
    return tokens.map(lambda t: unicodedata.normalize("NFC", t.strip().lower()))


def shortened(text: str) -> list[int]:
    """Hashes of ``text`` and of all texts that lack one of its characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    # What follows the missing character moves one place to the left.
    return np.unique(np.append(sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE, sums[-1])).astype(np.int64).tolist()


@F.pandas_udf(T.ArrayType(T.LongType()))
def shortened_forms(names: pd.Series) -> pd.Series:
    return names.map(shortened)


def near_names(names: DataFrame) -> DataFrame:
    """Pairs ``name``, ``near`` of distinct names that are exactly one edit apart, both ways.

    Two such names become equal when one character is left out of one of
    them, or of both. Names meet under the hashes of all their shortened forms,
    and the edit distance confirms each meeting.
    """
    forms = names.select("name", F.explode(shortened_forms("name")).alias("form"))
    met = forms.join(forms.withColumnRenamed("name", "near"), "form").where("name != near").select("name", "near").distinct()
    return met.where(F.levenshtein("name", "near", 1) == 1)


def spelling_groups(counts: DataFrame) -> DataFrame:
    """Each token with its group's main spelling and count, and the apps with nearly equal names."""
    tokens = counts.select("token", "count", folded("token").alias("name"))
    apps = tokens.groupBy("name").agg(
        F.min_by("token", F.struct(-F.col("count"), "token")).alias("app"), F.sum("count").alias("app_count"))
    near = (near_names(apps.select("name")).join(apps.select(F.col("name").alias("near"), F.col("app").alias("near_app")), "near")
            .groupBy("name").agg(F.sort_array(F.collect_set("near_app")).alias("near_apps")))
    apps = apps.join(near, "name", "left")
    return tokens.join(apps, "name").select("token", "count", "app", "app_count", F.coalesce(
        "near_apps", F.array().cast("array<string>")).alias("near_apps"))


def group_app_spellings(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        min_count: int = config.MIN_APP_COUNT, max_vocab_size: int = config.MAX_VOCAB_SIZE) -> DataFrame:
    """Group the spellings of each app, and encode all lists with one id per group.

    The groups, the vocabulary, the encoded lists and the share of unknown
    apps before and after grouping are written next to each other.
    """
    def build(folder: str) -> None:
        write_table(spelling_groups(app_token_counts(spark, data_dir)), folder + "/spellings")
        groups = spark.read.parquet(folder + "/spellings")
        apps = groups.where("token = app").select("token", F.col("app_count").alias("count"))
        write_table(build_vocab(top_tokens(apps, min_count, max_vocab_size)).coalesce(1), folder + "/vocab")
        vocab = spark.read.parquet(folder + "/vocab").select(F.col("token").alias("app"), "id")
        # Special tokens keep their ids, also where an app has such a name.
        special = F.col("token").isin(*config.SPECIAL_TOKENS)
        ids = groups.where(~special).join(vocab, "app").select("token", "id").unionByName(
            vocab.where(F.col("app").isin(*config.SPECIAL_TOKENS)).withColumnRenamed("app", "token"))
        write_table(ids, folder + "/token_ids")
        ids = spark.read.parquet(folder + "/token_ids")
        encoded = encode_tokens(stored_tokens(spark, data_dir), ids)
        write_table(encoded.select("apply_no", "collected_at", config.OUTPUT_COL), folder + "/encoded")
        before = top_tokens(groups, min_count, max_vocab_size).select("token", F.lit(True).alias("known"))
        known = groups.join(before, "token", "left").join(ids.select("token", F.lit(True).alias("grouped")), "token", "left")
        write_table(known.agg(*[F.try_divide(F.sum(F.when(F.col(c).isNull(), F.col("count")).otherwise(0)), F.sum("count"))
                                .alias(name) for c, name in (("known", "unknown_before"), ("grouped", "unknown_after"))])
                    .coalesce(1), folder + "/unknown_share")

    folder = run_once(spark, output_dir or output_path(spark, "group_app_spellings"), build)
    return spark.read.parquet(folder + "/spellings")
