"""Whitening of embeddings: uncorrelated components of unit variance.

Equal vectors are grouped, so each distinct one is centred, multiplied and
projected once, however often it occurs; its count weighs it in the
covariance. Tasks add up matrix products of their distinct vectors; only the
sum, of a size given by the number of dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Directions whose variance is below this share of the largest carry rounding only.
FLAT = 1e-12
# A vector that more than one in this many rows share is joined apart from the rest.
FREQUENT = 1000
RESULT = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double",
          "identity_error": "double"}


class Whitening(NamedTuple):
    """What turns vectors of one length into whitened components."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("x")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _weighted_products(points: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``weight * v v'`` over all points, with ``v = values(x)``."""
    def multiply(batches):
        total = 0.0
        for batch in batches:
            v = values(_matrix(batch))
            total += (v * batch.column("weight").to_numpy()[:, None]).T @ v
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))],
                ["line", "products"])

    def add(lines):
        """One line of the matrix, of which each task has given a part."""
        total = np.vstack(lines.column("products").to_pylist()).sum(0)
        return pa.table({"line": lines.column("line")[:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "line int, products array<double>"
    lines = points.select("x", "weight").mapInArrow(multiply, schema).groupBy("line").applyInArrow(add, schema)
    return np.array([r.products for r in lines.orderBy("line").collect()])


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of ``points``: distinct vectors ``x`` of one length, with a ``weight``."""
    dims = F.posexplode("x").alias("dim", "value")
    sums = (points.select("weight", dims).groupBy("dim").agg(
        F.sum(F.col("value") * F.col("weight")).alias("total"), F.sum("weight").alias("rows")).orderBy("dim").toPandas())
    rows, totals = int(sums["rows"][0]), sums["total"].to_numpy(np.int64)
    covariance = _weighted_products(points, lambda x: x - totals / rows) / rows
    variances, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > variances[-1] * FLAT]
    return Whitening(rows, totals, axes[:, order], variances[order], variances[order] / np.trace(covariance))


def project(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened components of the rows of ``x``."""
    return (x - model.sums / model.rows) @ model.axes / np.sqrt(model.variances)


def deviations(model: Whitening, x: np.ndarray) -> list[int | None]:
    """Exact sums over dimensions of ``(rows * x - sums) ** 2``; none where 64 bits can't hold it."""
    reach = model.rows * int(np.abs(x).max(initial=0)) + int(np.abs(model.sums).max(initial=0))
    if reach < 1 << 62:
        far = model.rows * x - model.sums
        if x.shape[1] * int(np.abs(far).max(initial=0)) ** 2 < 1 << 63:
            return (far * far).sum(1).tolist()
    exact = [sum((model.rows * a - b) ** 2 for a, b in zip(row, model.sums.tolist())) for row in x.tolist()]
    return [d if d < 1 << 63 else None for d in exact]


def _joined_back(members: DataFrame, found: DataFrame, total: int) -> DataFrame:
    """Members with what was found for their vector.

    At most ``FREQUENT`` vectors have so many members that they could fill a
    task; these are sent to the members instead.
    """
    frequent = F.col("weight") * FREQUENT > total
    few = stored(found.where(frequent), "whitening")
    often = members.join(F.broadcast(few), "x")
    rest = members.join(F.broadcast(few.select("x")), "x", "left_anti")
    return often.unionByName(rest.join(found.where(~frequent), "x"))


def _whitened(members: DataFrame, points: DataFrame, components: int) -> DataFrame:
    """Whitened components of all members, whose vectors have one length."""
    model = fit(points, components)
    covariance = _weighted_products(points, lambda x: project(model, x)) / model.rows
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def apply(batches):
        for batch in batches:
            x = _matrix(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("weight"), pa.array(deviations(model, x), pa.int64()),
                 pa.array(list(project(model, x)), pa.list_(pa.float64()))], ["x", "weight", "deviation", "values"])

    found = stored(points.select("x", "weight").mapInArrow(
        apply, "x array<bigint>, weight bigint, deviation bigint, values array<double>"), "whitening")
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (_joined_back(members, found, model.rows)
            .select("id", "deviation", F.posexplode("values").alias("i", "whitened"))
            .select("id", (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``vectors``: ``id`` and ``x``, an array<bigint> without nulls.

    Returns one row per input row and component, from 1 by falling variance:
    ``id``, ``component``, ``n`` (rows), ``deviation`` (squared distance from the
    mean, times n squared; null beyond 64 bits), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error`` (largest entry of the components'
    covariance minus the identity). Vectors of each length are whitened on their
    own. Directions without variance have no component, so where all vectors are
    equal, or there are none, no rows come back; repeated rows stay repeated.
    """
    members = stored(vectors.select("id", "x", F.size("x").alias("width")), "whitening")
    points = stored(members.groupBy("width", "x").agg(F.count(F.lit(1)).alias("weight")), "whitening")
    widths = [r.width for r in points.where("width > 0").select("width").distinct().orderBy("width").collect()]
    parts = [_whitened(*[t.where(F.col("width") == w).drop("width") for t in (members, points)], components)
             for w in widths]
    return reduce(DataFrame.unionByName, parts) if parts else vectors.where("false").select(
        "id", *[F.lit(0).cast(kind).alias(name) for name, kind in RESULT.items()])


def whole_components(vector: Column) -> Column:
    """Components scaled to positive whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding.

    Vectors that are null, or hold a null or a non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = read_corpus(spark, data_dir, "embeddings").where(F.coalesce(finite, F.lit(False)))
    return whitened(rows.select(F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("x"))
                    ).withColumnRenamed("id", "vec_id")
