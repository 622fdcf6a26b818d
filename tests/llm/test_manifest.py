"""Dataset manifests against a plain hash tree in memory. All texts are made up."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seqframe.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, node int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and for each leaf its siblings with the side where they stand."""
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(under):
            other = nodes[i ^ 1:(i ^ 1) + 1]
            for m in members:
                ways[m].append((i % 2, *other))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0] or 0), leaf(*r))):
        groups.setdefault(r[2], []).append(r)
    trees = [tree([leaf(*r) for r in g]) for g in groups.values()]
    root, tops = tree([t[0] for t in trees])
    out = []
    for g, (subroot, ways), top in zip(groups.values(), trees, tops):
        for r, way in zip(g, ways):
            way = way + top
            altered = r[0] is not None and r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
            node = leaf(*r[:4], r[4] + 1) if altered else leaf(*r)
            for right, *other in way:
                node = digest(*other, node) if right else digest(node, *other)
            out.append((r[0], leaf(*r), subroot, root, digest(*[w[1] for w in way if len(w) > 1]), node, node == root))
    return sorted(out, key=repr)


def rows_of(sizes, seed=3):
    draw = random.Random(seed)
    ids = iter(draw.sample(range(10**6), sum(sizes.values())))
    return [(i, draw.choice([None, "", "é☃", f"text {i}"]), lang, draw.choice([None, "a", "b"]),
             draw.choice([None, 5]), "x", 1) for lang, n in sizes.items() for i in (next(ids) for _ in range(n))]


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2}, {None: 1, "": 1, "de": 1}, {"en": 5, None: 3, "é": 1, "z": 2, "Z": 9},
    {"en": 700, "de": 256, "fr": 257, None: 1}], ids=str)
def test_manifest_equals_a_plain_hash_tree(spark, tmp_path, sizes):
    rows = rows_of(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()), key=repr)
    assert got == expected(rows)


def test_repeated_rows_and_missing_ids_get_leaves_of_their_own(spark, tmp_path):
    rows = rows_of({"en": 9, None: 2})
    rows += rows[:4] * 2 + [(None, *rows[5][1:]), (rows[6][0], "another text", *rows[6][2:])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()), key=repr) == expected(rows)


def test_manifest_of_nothing(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf binary")
    assert manifest.proofs(rows, "leaf", "lang", ["doc_id"]).count() == 0


def test_trees_of_many_blocks(spark):
    rows = spark.range(70_000).select("id", F.lit("all").alias("set"), manifest.row_digest(F.col("id")).alias("leaf"))
    found = manifest.proofs(rows, "leaf", "set", ["id"])
    wrong = found.where(manifest.folded(F.col("leaf"), F.col("siblings"), F.col("sides")) != F.col("root"))
    root, ways = tree([digest(f"{len(str(i))}:{i}") for i in range(70_000)])
    assert wrong.count() == 0
    assert {bytes(r[0]).hex() for r in found.select("root").distinct().collect()} == {root}
    assert len(bytes(found.where("id = 69999").first().siblings)) == 32 * sum(len(w) > 1 for w in ways[-1])
