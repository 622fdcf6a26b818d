"""Build a tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``, so that a
restarted run or a lost executor never repeats more than one stage. All but
the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored
from seqframe.llm.bpe import default_tokenizer, encode_texts
from seqframe.llm.exact_dedup import exact_groups
from seqframe.llm.language import has_letters, identify, language_samples
from seqframe.llm.mixing import mixed
from seqframe.llm.near_dedup import near_groups


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; fill in labels that are missing.

    Where no document has a label to learn from, all of them become ``und``.
    """
    found = identify(docs, language_samples(docs), carry=tuple(docs.columns))
    label = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.where(has_letters(F.col("row.text"))).select(
        *[label if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """Give each row a number of its own: ids can be missing, or stand for several rows."""
    return stored(docs.withColumn("_content", F.xxhash64(*docs.columns))
                  .withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _one_each(rows: DataFrame, groups: DataFrame, group: str, largest: bool) -> DataFrame:
    """Keep one row of each group: that with the largest or smallest id, and an id if any has one.

    Rows with the same id are told apart by their content, so that reruns keep the same.
    """
    order = F.struct("doc_id", "_content", "_row")
    best = F.max(order) if largest else F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), order)), F.min(order))
    members = stored(groups.select("_row", F.col(group).alias("_group"))
                     .join(rows.select("_row", "doc_id", "_content"), "_row"), "members")
    kept = members.groupBy("_group").agg(best.alias("best")).select("best._row")
    dropped = stored(members.select("_row").join(kept, "_row", "left_anti"), "dropped")
    return rows.join(dropped, "_row", "left_anti").drop("_row", "_content")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = _numbered(docs)
    groups = exact_groups(rows, key="_row").where("group_size > 1")
    return _one_each(rows, groups, "keep_id", largest=True).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    rows = _numbered(docs)
    return _one_each(rows, near_groups(rows, key="_row"), "component_id", largest=False).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight.

    Documents are told apart by id and text together, as no two have the same
    text after deduplication. The draw thus depends on nothing else.
    """
    rows = docs.withColumn("_key", F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")))
    copies = (mixed(rows, key="_key").where("copies > 0")
              .groupBy("_key").agg(F.max("copies").alias("_copies")))
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int")))
    return rows.join(copies, "_key").select(*docs.columns, repeats.alias("_again")).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_texts(docs, default_tokenizer()).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table and return the tokenized corpus."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus/" + name.replace(" ", "_"))
    return docs
