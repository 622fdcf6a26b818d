"""Distributed running totals, exact quantiles and exact-size random splits.

A running total over a global order is the textbook single-task window. Here
arithmetic on the value gives each row an order-preserving bucket; the window
runs inside each bucket and the buckets' totals (a small table) give the
offsets. The plan is the same for every number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of log(1 + distance * 1e6), with the distance to 0 or 1, whichever
# is nearer: values differ by at most 0.025 % of it within a bucket, also where a
# very sure model puts most of its scores. Scores fill 107,000 buckets.
VALUE_RESOLUTION = 4096
# Leading bits of a uniform 64-bit hash that number its bucket.
HASH_BUCKET_BITS = 16
# Groups of a report whose per-group figures are shipped to every task.
MAX_REPORT_GROUPS = 100_000


def value_bucket(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises in Spark's sort order."""
    x = value.cast("double")
    size = F.abs(x)

    def steps(distance: Column) -> Column:
        return F.log1p(distance * 1e6)

    half = math.log1p(0.5e6)
    place = (F.when(size <= 0.5, steps(size)).when(size <= 1, 2 * half - steps(1 - size))
             .otherwise(2 * half + steps(size - 1)))
    place = F.floor(F.signum(x) * place * VALUE_RESOLUTION)
    return (F.when(x.isNull(), F.lit(-(1 << 63))).when(F.isnan(x), F.lit((1 << 63) - 1))
            .otherwise(place))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   sum_cols: list[str], bucket: Column | None = None) -> DataFrame:
    """Add ``cum_<c>``, the sum of ``c`` over rows with ``order_col`` <= this row's,
    and ``total_<c>``, the group's sum.

    Rows must be unique per (group, order value), as after a ``groupBy``.
    ``bucket`` replaces the bucket of numeric values where the order column
    is spread otherwise, as hashes are; it must preserve the order.
    """
    keyed = df.withColumn("__sf_bucket", value_bucket(F.col(order_col)) if bucket is None else bucket)
    key = [*group_cols, "__sf_bucket"]
    within = Window.partitionBy(*key).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("__sf_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = group.orderBy("__sf_bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    totals = keyed.groupBy(*key).agg(*[F.sum(c).alias(f"__sf_tot_{c}") for c in sum_cols])
    offsets = totals.select(
        *[F.col(c).alias(f"__sf_of_{c}") for c in key],
        *[F.coalesce(F.sum(f"__sf_tot_{c}").over(before), F.lit(0)).alias(f"__sf_off_{c}") for c in sum_cols],
        *[F.sum(f"__sf_tot_{c}").over(everything).alias(f"total_{c}") for c in sum_cols])
    local = keyed.select("*", *[F.sum(c).over(within).alias(f"__sf_local_{c}") for c in sum_cols])
    same = [F.col(c).eqNullSafe(F.col(f"__sf_of_{c}")) for c in key]
    return local.join(offsets, same, "left").select(
        *df.columns,
        *[(F.col(f"__sf_local_{c}") + F.col(f"__sf_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[f"total_{c}" for c in sum_cols])


def fixed_table(small: DataFrame) -> DataFrame:
    """Evaluate a report's per-group figures once and ship them to every task.

    More than ``MAX_REPORT_GROUPS`` rows are refused: such a table is no
    report's and would not fit the memory set aside for it.
    """
    rows = small.limit(MAX_REPORT_GROUPS + 1).collect()
    if len(rows) > MAX_REPORT_GROUPS:
        raise ValueError(f"more than {MAX_REPORT_GROUPS} groups in one report")
    return F.broadcast(small.sparkSession.createDataFrame(rows, small.schema))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    fractions: list[float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    For a group of n values sorted ``x0 <= ... <= x(n-1)``, quantile q is read
    at position ``q * (n - 1)``. Values are first reduced to distinct values
    with counts; running totals say which positions each of them covers.
    Returns one row per group with ``quantiles`` (array<double>, in the order
    of ``fractions``); null values are left out.
    """
    values = df.where(F.col(value_col).isNotNull())
    if not group_cols:
        # A constant key, so that no values give no row.
        keyed = values.withColumn("__sf_g", F.lit(True))
        return exact_quantiles(keyed, ["__sf_g"], value_col, fractions).drop("__sf_g")
    counts = (values.groupBy(*group_cols, F.col(value_col).cast("double").alias("__sf_x"))
              .agg(F.count(F.lit(1)).alias("__sf_c")))
    ranked = running_totals(counts, group_cols, "__sf_x", ["__sf_c"])
    last = F.col("total___sf_c") - 1

    def at(rank: Column) -> Column:
        """The value that covers a position."""
        covers = (rank < F.col("cum___sf_c")) & (rank >= F.col("cum___sf_c") - F.col("__sf_c"))
        return F.max(F.when(covers, F.col("__sf_x")))

    found = ranked.groupBy(*group_cols).agg(
        F.max(last).alias("__sf_last"),
        *[at(F.floor(last * float(q))).alias(f"__sf_lo{i}") for i, q in enumerate(fractions)],
        *[at(F.ceil(last * float(q))).alias(f"__sf_hi{i}") for i, q in enumerate(fractions)])
    between = [F.col(f"__sf_lo{i}") + F.pmod(F.col("__sf_last") * float(q), F.lit(1.0))
               * (F.col(f"__sf_hi{i}") - F.col(f"__sf_lo{i}")) for i, q in enumerate(fractions)]
    return found.select(*group_cols, F.array(*between).alias("quantiles"))


def exact_split(df: DataFrame, seed: int, ratio: float, label_col: str = "split",
                first: str = "train", second: str = "valid") -> DataFrame:
    """Label exactly ``floor(n * ratio)`` rows ``first`` and the rest ``second``.

    The choice is pseudo-random but fixed by the seed and the row contents:
    rows are ordered by a 64-bit hash of (seed, all columns), which does not
    depend on partitioning or row order. Rows sharing a hash are identical
    (barring collisions), so which copies of a repeated row fall on either
    side does not change the result. The cut key is found from per-key
    counts (a partial aggregation, so a heavily repeated row costs one row per
    task) with distributed running totals; the copies at the cut key are
    regenerated from their count in chunks, so no task ever holds a whole
    group of repeats.
    """
    cols = df.columns
    keyed = df.withColumn("__sf_key", F.xxhash64(F.lit(seed), *cols))
    n = keyed.count()
    cut = int(math.floor(n * float(ratio)))
    if cut <= 0 or cut >= n:
        side = first if cut >= n else second
        return keyed.drop("__sf_key").withColumn(label_col, F.lit(side))
    counts = keyed.groupBy("__sf_key").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, [], "__sf_key", ["n"],
                         bucket=F.shiftright("__sf_key", 64 - HASH_BUCKET_BITS))
    pivot = (cum.where((F.col("cum_n") >= cut) & (F.col("cum_n") - F.col("n") < cut))
             .select("__sf_key", (F.lit(cut) - (F.col("cum_n") - F.col("n"))).alias("take"), "n")
             .collect())[0]
    k, take, total = pivot["__sf_key"], pivot["take"], pivot["n"]
    rest = keyed.where(F.col("__sf_key") != k).select(
        *cols, F.when(F.col("__sf_key") < k, first).otherwise(second).alias(label_col))
    if take == total:
        at = keyed.where(F.col("__sf_key") == k).select(*cols, F.lit(first).alias(label_col))
        return rest.unionByName(at)
    at = _split_copies(keyed.where(F.col("__sf_key") == k).drop("__sf_key"), cols, take,
                       label_col, first, second)
    return rest.unionByName(at)


def numbered_copies(df: DataFrame, number_col: str = "copy") -> DataFrame:
    """Add a number to each row that tells equal rows apart: 0, 1, 2 and so on.

    Equal rows are counted, with partial counts before the shuffle, and made
    again from their count, so the result never depends on row order.
    """
    return _unrolled(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__sf_n")), df.columns, number_col)


def _unrolled(counted: DataFrame, cols: list[str], number_col: str, chunk: int = 100_000) -> DataFrame:
    """``__sf_n`` numbered copies of each row, at most ``chunk`` of them in one task."""
    chunks = counted.withColumn("__sf_chunk", F.explode(F.sequence(
        F.lit(0), ((F.col("__sf_n") - 1) / chunk).cast("long"))))
    return (chunks.repartition("__sf_chunk", *cols)
            .withColumn(number_col, F.explode(F.sequence(
                F.col("__sf_chunk") * chunk,
                F.least(F.col("__sf_n"), (F.col("__sf_chunk") + 1) * chunk) - 1)))
            .drop("__sf_chunk", "__sf_n"))


def _split_copies(rows: DataFrame, cols: list[str], take: int, label_col: str,
                  first: str, second: str) -> DataFrame:
    """Rebuild the rows at the cut key with exactly ``take`` labelled ``first``.

    Distinct contents are ordered by their columns (hash collisions only);
    each gets its share of ``take`` in that order, then its copies are
    re-created chunk by chunk.
    """
    grouped = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__sf_n"))
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    alloc = grouped.withColumn(
        "__sf_before", F.coalesce(F.sum("__sf_n").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)))
    alloc = alloc.withColumn("__sf_take", F.greatest(F.lit(0), F.least(
        F.col("__sf_n"), F.lit(take) - F.col("__sf_before"))))
    copies = _unrolled(alloc, cols, "__sf_i")
    return copies.select(*cols, F.when(F.col("__sf_i") < F.col("__sf_take"), first)
                         .otherwise(second).alias(label_col))
