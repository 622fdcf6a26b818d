"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows of a group are the leaves of a binary hash tree; the groups' roots are
the leaves of a last tree, whose root stands for the whole dataset. A proof
holds the digests that lead from a leaf to that root. Proofs are found by
pointer jumping: every node starts with its sibling and a pointer to its
parent; joining the nodes with themselves doubles the distance of the
pointers and appends the siblings on the way, until all leaves reach the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.batches import read_corpus, stored

# Tree levels that are hashed within one row, and so leaves (two to this power) that it holds.
BLOCK_LEVELS = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPER_STEP = 7
# The tree above all groups; the groups' own trees have numbers from 0.
TOP = -1


def text_of(digest: Column) -> Column:
    """A digest as lowercase hex."""
    return F.lower(F.hex(digest))


def hashed(text: Column) -> Column:
    """SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: ``-`` for each null, else the value's length in bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    return hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]))


def _placed(rows: DataFrame, group: str, order: list[str], ties: str) -> DataFrame:
    """Add each row's ``tree``, its ``place`` there from 0 and the tree's ``size``.

    Trees follow the order of their groups. Rows are sorted over all tasks;
    only the first row and the count of each group within a task are totalled.
    The ranges of the tasks do not depend on ``ties``, so Spark looks for them
    without computing it.
    """
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    at = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by, ties)
                .withColumn("_at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("_at", 33)
    spans = at.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("_group")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(spans.select(
        "_group", "_part", F.min("_first").over(tree).alias("tree"), F.sum("_rows").over(tree).alias("size"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")), "manifest")
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return at.join(spans, same).select(
        *rows.columns, "tree", (F.col("_at") + F.col("_shift")).alias("place"), "size")


def _halved(level: Column) -> Column:
    """The next level up: each two neighbours hashed together, a last single one alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), lambda i: hashed(
        F.concat(text_of(F.get(level, i * 2)), F.coalesce(text_of(F.get(level, i * 2 + 1)), F.lit("")))))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _first_step(level: Column, i: Column) -> list[Column]:
    """A node's sibling and on which side it stands: left, right, or none."""
    other = F.get(level, i.bitwiseXOR(F.lit(1)))
    return [F.coalesce(other, F.unhex(F.lit(""))).alias("siblings"),
            F.when(other.isNull(), "-").when(i % 2 == 1, "L").otherwise("R").alias("sides")]


def _hash_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hash the trees of ``leaves`` (tree, place, size, digest, row).

    Returns the leaves with their first step, the nodes between leaves and
    roots with theirs, and the roots (tree, depth, digest).
    """
    steps, nodes, roots = None, [], []
    height, largest = 0, 2
    while largest > 1:
        width = 1 << BLOCK_LEVELS
        fields = [F.col("place"), F.col("digest"), *([F.col("row")] if height == 0 else [])]
        blocks = leaves.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("leaves"),
            F.first("size").alias("size"))
        depth = F.when(F.col("size") == 1, 0).otherwise(
            F.least(F.lit(BLOCK_LEVELS), F.length(F.bin(F.col("size") - 1))))
        blocks = blocks.select("*", depth.alias("depth"), F.col("leaves.digest").alias("level0"))
        for i in range(BLOCK_LEVELS):
            blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("depth") > i, _halved(F.col(f"level{i}"))))
        blocks = stored(blocks, "manifest")

        if height == 0:
            inner = blocks.select("tree", "size", "level0", F.posexplode("leaves").alias("i", "leaf"))
            sibling, side = _first_step(F.col("level0"), F.col("i"))
            alone = F.col("size") == 1
            # A tree of one leaf has its root in the leaf's place.
            steps = inner.select(
                "leaf.row", "leaf.digest", sibling, F.when(alone, "").otherwise(side).alias("sides"),
                _node(F.col("tree"), F.when(alone, 0).otherwise(1),
                      F.shiftright("leaf.place", 1)).alias("up"))
        levels = [F.struct(F.lit(i).alias("i"), F.col(f"level{i}").alias("digests"))
                  for i in range(1 if height == 0 else 0, BLOCK_LEVELS)]
        inner = (blocks.select("tree", "block", "depth", F.explode(F.array(*levels)).alias("level"))
                 .where("level.i < depth")
                 .select("tree", "block", "level", F.posexplode("level.digests").alias("i", "digest")))
        place = F.col("i") + F.col("block") * F.call_function("shiftright", F.lit(width), F.col("level.i"))
        level = F.col("level.i") + height
        nodes.append(inner.select(_node(F.col("tree"), level, place).alias("node"),
                                  *_first_step(F.col("level.digests"), F.col("i")),
                                  _node(F.col("tree"), level + 1, F.shiftright(place, 1)).alias("up")))
        top = F.coalesce(*[F.col(f"level{i}") for i in range(BLOCK_LEVELS, -1, -1)])[0]
        done = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                             (F.col("depth") + height).alias("depth"), top.alias("digest"))
        roots.append(done.where("size = 1").select("tree", "depth", "digest"))
        leaves = done.where("size > 1")
        largest = leaves.agg(F.max("size")).first()[0] or 0
        height += BLOCK_LEVELS
    return steps, reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, roots)


def proofs(rows: DataFrame, digest: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the proof ``siblings`` and ``sides``.

    Leaves are the rows' ``digest`` (32 bytes), sorted by ``order`` within their
    ``group``, nulls first; equal rows get a leaf each. ``siblings`` holds 32 bytes
    for each level with a sibling, from the leaf up; ``sides`` has a letter for each
    level: L or R for where the sibling stands, - for none. An empty table stays empty.
    """
    placed = _placed(rows, group, order, digest).select(
        "tree", "place", "size", F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves, nodes, subroots = _hash_trees(placed)
    subroots = stored(subroots, "manifest")
    # The groups' roots, in the order of their groups, are the leaves of the last tree.
    tops = _placed(subroots.select(F.lit(0).alias("all"), "digest", F.struct("tree", "depth").alias("row")),
                   "all", ["row"], "digest").select(F.lit(TOP).alias("tree"), "place", "size", "digest", "row")
    lasts, upper, root = _hash_trees(tops)
    found = root.first()
    nothing = F.lit(None).cast("binary")
    top_depth, whole = (found.depth, found.digest) if found else (0, b"")
    root_node = _node(F.lit(TOP), F.lit(top_depth), F.lit(0))
    # A pointer that arrives at the root ends there.
    ended = F.when(F.col("up") != root_node, F.col("up")).alias("up")
    lasts = lasts.select(
        _node(F.col("row.tree"), F.col("row.depth"), F.lit(0)).alias("node"), "siblings", "sides",
        ended, F.col("digest").alias("subroot"),
        F.lit(True).alias("upper"))
    upper = upper.select("node", "siblings", "sides", ended, nothing.alias("subroot"),
                         F.lit(True).alias("upper"))
    nodes = stored(nodes.select("*", nothing.alias("subroot"), F.lit(False).alias("upper"))
                   .unionByName(lasts).unionByName(upper), "manifest")

    def jumped(from_nodes: DataFrame, to: DataFrame) -> DataFrame:
        """Move each pointer on by the way that its target has already gone."""
        target = to.select(F.col("node").alias("_node"), *[F.col(c).alias("_" + c)
                                                           for c in ("siblings", "sides", "up", "subroot")])
        # Pointers that have ended meet nothing; they are dealt out by their way.
        near = F.coalesce("up", _node(F.lit(TOP - 1), F.lit(0), F.crc32("siblings")))
        return from_nodes.join(target, near == F.col("_node"), "left").select(
            *[c for c in from_nodes.columns if c not in ("siblings", "sides", "up", "subroot")],
            F.concat("siblings", F.coalesce("_siblings", F.unhex(F.lit("")))).alias("siblings"),
            F.concat("sides", F.coalesce("_sides", F.lit(""))).alias("sides"),
            F.col("_up").alias("up"), F.coalesce("subroot", "_subroot").alias("subroot"))

    leaves = leaves.withColumn("subroot", nothing)
    height = top_depth + (subroots.agg(F.max("depth")).first()[0] or 0)
    for i in range((height + 1).bit_length()):
        leaves = jumped(leaves, nodes)
        # From now on pointers from leaves arrive only at every second of these levels.
        nodes = stored(jumped(nodes.where(F.col("upper") | (F.col("node.level") % (2 << i) == 0)), nodes), "manifest")
    return leaves.select("row.*", "subroot", F.lit(whole).alias("root"), "siblings", "sides")


def folded(digest: Column, siblings: Column, sides: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    def level(state: Column, side: Column) -> Column:
        other = text_of(F.substring(siblings, state.used * 32 + 1, F.lit(32)))
        own = text_of(state.digest)
        both = F.when(side == "L", F.concat(other, own)).when(side == "R", F.concat(own, other)).otherwise(own)
        return F.struct(F.when(side == "", state.digest).otherwise(hashed(both)).alias("digest"),
                        (state.used + side.isin("L", "R").cast("int")).alias("used"))

    start = F.struct(digest.alias("digest"), F.lit(0).alias("used"))
    return F.aggregate(F.split(sides, ""), start, level).digest


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, roots and proof of every document, and a check that finds altered ones.

    For every seventh checksum the check is given a document whose character
    count is off by one, as a proof of the proofs.
    """
    docs = read_corpus(spark, data_dir).select(*LEAF_COLUMNS)
    leaf = row_digest(*map(F.col, LEAF_COLUMNS))
    altered = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS])
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPER_STEP == 0
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, altered).alias("altered"))
    proved = proofs(rows, "leaf", "lang", ["doc_id"])
    found = proved.withColumn("folded", folded(F.coalesce("altered", "leaf"), F.col("siblings"), F.col("sides")))
    return found.select(
        "doc_id", *[text_of(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(text_of(F.col("siblings")), 256).alias("proof_sha256"),
        text_of(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
