"""Document quality by hierarchical empirical Bayes.

A classifier gives each document's own evidence. The average over a host and
over a path below it says what to expect of a document from there; sparse
hosts are shrunk toward the global rate, and sparse paths toward their host.
How strongly is itself estimated, from how much the groups differ beyond
chance. Evidence and expectation are then combined as odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored, text_bytes, text_slices
from seqframe.llm.spans import climb
from seqframe.llm.words import sequence_hashes, word_hashes

# Labelled documents that the classifier learns from, at most about this many.
SAMPLE_DOCUMENTS = 4000
STEPS = 400
KEEP_FROM = 0.5
FEATURES = 14
# Bounds of the prior's weight, in documents.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0


def _classes() -> np.ndarray:
    """Upper case, lower case or above ASCII, digit, common punctuation, other symbol, as columns."""
    table = np.zeros((256, 5), np.float32)
    table[65:91, 0] = 1
    table[97:123, 1] = table[128:, 1] = 1
    table[48:58, 2] = 1
    table[[ord(c) for c in ",.;:'\"-?()"], 3] = 1
    rest = [c for c in range(33, 127) if not table[c].any()]
    table[rest, 4] = 1
    return table


CLASSES = _classes()


def features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes and of repeated words; one row per text."""
    data, starts = text_bytes(texts)
    words, places = word_hashes(texts)
    size = np.maximum(np.diff(starts), 1)
    count = np.diff(places)
    shares = np.empty((len(size), 5))
    for i in range(5):
        sums = np.concatenate([[0], np.cumsum(CLASSES[:, i][data], dtype=np.float64)])
        shares[:, i] = (sums[starts[1:]] - sums[starts[:-1]]) / size
    distinct, threes, again = np.ones(len(size)), np.ones(len(size)), np.zeros(len(size))
    runs = sequence_hashes(words, 3)
    for i, (a, b) in enumerate(zip(places[:-1], places[1:])):
        if b - a > 3:
            distinct[i] = len(np.unique(words[a:b])) / (b - a) ** 0.8
            threes[i] = len(np.unique(runs[a:b - 2])) / (b - a - 2)
            again[i] = (words[a + 1:b] == words[a:b - 1]).mean()
    length = size / np.maximum(count, 1)
    return np.column_stack([
        np.ones(len(size)), shares[:, 0] * 3, shares[:, 0] > 0.3, shares[:, 2] * 5, shares[:, 3] * 10, shares[:, 4] * 10,
        shares[:, 4] > 0.05, distinct, threes, threes < 0.8, again * 5, np.abs(np.log(length / 6)), count < 5,
        np.log1p(count) / 5])


def fit(rows: np.ndarray, good: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Logistic weights; without labels every document is as likely good as bad."""
    if not len(rows):
        return np.zeros(FEATURES)
    return climb(lambda w: rows.T @ (good - 1 / (1 + np.exp(-rows @ w))) / len(rows), (FEATURES,), steps)


def learned_weights(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality") -> np.ndarray:
    """Fit the classifier on a bounded sample of labelled documents, picked by hash."""
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    every = max(1, -(-labels.count() // SAMPLE_DOCUMENTS))
    some = labels.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(key, F.col(label).alias("label"))

    def measure(batches):
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))],
                ["id", "label", "row"])

    rows = (docs.join(F.broadcast(some), key)
            .select(F.col(key).cast("long").alias("id"), F.col("label").cast("double").alias("label"),
                    F.col(text).alias("text"))
            .mapInArrow(measure, "id long, label double, row array<double>").collect())
    rows.sort()
    return fit(np.array([r.row for r in rows]), np.array([r.label for r in rows]))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _prior_weight(toward: Column) -> Column:
    """Documents that the prior counts for: chance variance over the variance between groups."""
    chance = F.sum(toward * (1 - toward))
    between = F.sum(F.col("n") * (F.col("mean") - toward) ** 2)
    # E[between] = chance + (variance between groups) * documents
    excess = F.greatest((between - chance) / F.sum("n"), F.lit(1e-9))
    weight = F.avg(toward * (1 - toward)) / excess
    return F.coalesce(F.least(F.greatest(weight, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT)), F.lit(MOST_WEIGHT))


def with_site_evidence(scored: DataFrame) -> DataFrame:
    """Add ``prior``, ``host_rate``, ``path_rate`` and the combined ``score``.

    ``scored`` has ``host``, ``path`` and ``own``, the classifier's probability.
    Null hosts and paths are groups of their own.
    """
    def shrunk(groups: DataFrame, toward: str, name: str) -> DataFrame:
        weight = F.lit(groups.agg(_prior_weight(F.col(toward))).first()[0])
        return groups.withColumn(name, (F.col("n") * F.col("mean") + weight * F.col(toward))
                                 / (F.col("n") + weight)).drop("n", "mean")

    sums = stored(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("total")),
                  "quality")
    overall = sums.agg(F.sum("total") / F.sum("n")).first()[0]
    hosts = (sums.groupBy("host").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
             .withColumn("prior", F.lit(overall).cast("double")))
    hosts = stored(shrunk(hosts, "prior", "host_rate"), "quality")
    paths = (sums.select(F.col("host").alias("of"), F.col("path").alias("below"), "n",
                         (F.col("total") / F.col("n")).alias("mean"))
             .join(hosts, F.col("of").eqNullSafe(F.col("host"))).drop("host"))
    paths = stored(shrunk(paths, "host_rate", "path_rate"), "quality")
    found = scored.join(paths, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("below")))
    odds = _logit(F.col("own")) + _logit(F.col("path_rate")) - _logit(F.col("prior"))
    return found.drop("of", "below").withColumn("score", 1 / (1 + F.exp(-odds)))


def quality_scores(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text",
                   host: str = "source", path: str = "lang") -> DataFrame:
    """``key``, the classifier's ``own`` probability, group rates, ``score`` and ``kept``.

    Every row gets a score, those with null or blank texts too; they count as
    texts without words. Repeated rows stay repeated; other columns are left out.
    """
    def judge(batches):
        for part in text_slices(batches, "text"):
            own = 1 / (1 + np.exp(-features(part.column("text")) @ weights))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("key", "host", "path")] + [pa.array(own)],
                                             ["key", "host", "path", "own"])

    rows = docs.select(F.col(key).alias("key"), F.col(host).cast("string").alias("host"),
                       F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = stored(rows.mapInArrow(judge, f"key {kind}, host string, path string, own double"), "quality")
    return with_site_evidence(scored).select(
        F.col("key").alias(key), "own", "prior", "host_rate", "path_rate", "score",
        (F.col("score") >= KEEP_FROM).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the host and its language section the path."""
    docs = read_corpus(spark, data_dir)
    return quality_scores(docs, learned_weights(docs, read_corpus(spark, data_dir, "labels")))
