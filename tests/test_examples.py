"""Exact splits, masked-token examples and weights."""

import math

import pytest
from pyspark.sql import functions as F

from seqframe.operators.masking import mask_rates, mask_tokens
from seqframe.operators.ranking import exact_split, numbered_copies, running_totals
from seqframe.plans import examples, labels


@pytest.mark.parametrize("n", [1, 2, 10, 90, 333])
def test_exact_split_sizes_and_determinism(spark, n):
    rows = [(i % 7, f"r{i % 13}") for i in range(n)]
    df = spark.createDataFrame(rows, "a int, b string")
    out = exact_split(df, 42, 0.7)
    assert out.where("split = 'train'").count() == math.floor(n * 0.7)
    again = exact_split(df.repartition(5), 42, 0.7)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    assert sorted(map(tuple, out.drop("split").collect())) == sorted(rows)


def test_exact_split_with_a_hot_repeated_row(spark):
    df = spark.createDataFrame([(1, "x")] * 400 + [(i, "y") for i in range(50)], "a int, b string")
    out = exact_split(df, 3, 0.7)
    assert out.where("split = 'train'").count() == math.floor(450 * 0.7)
    assert out.count() == 450


def test_running_totals(spark):
    df = spark.createDataFrame([(g, float(i), 1) for g in range(3) for i in range(150)],
                               "g int, x double, v int")
    out = running_totals(df, ["g"], "x", ["v"])
    assert out.where(F.col("cum_v") != F.col("x") + 1).count() == 0


def _framed(spark):
    return spark.createDataFrame(
        [(i, None, [2] + [5 + (i + j) % 50 for j in range(n)] + [3] + [0] * (60 - n - 2),
          [1] * (n + 2) + [0] * (60 - n - 2)) for i, n in enumerate(range(0, 58))],
        "apply_no long, collected_at timestamp, input_ids array<int>, attention_mask array<int>")


def test_mask_extremes(spark):
    framed = _framed(spark)
    none = mask_tokens(framed, 100, mlm_prob=0.0).collect()
    by_key = sorted(framed.collect(), key=lambda r: r.apply_no)
    for r, f in zip(sorted(none, key=lambda r: r.apply_no), by_key):
        assert r.input_ids == f.input_ids and set(r.labels) == {-100}
    every = mask_tokens(framed, 100, mlm_prob=1.0).collect()
    for r in every:
        n = sum(r.attention_mask)
        assert all(l != -100 for l in r.labels[1:n - 1])
        assert r.labels[0] == -100 and all(l == -100 for l in r.labels[n - 1:])


def test_mask_is_repeatable_across_partitionings(spark):
    framed = _framed(spark)
    a = sorted(map(tuple, mask_tokens(framed, 100).collect()))
    b = sorted(map(tuple, mask_tokens(framed.repartition(7), 100).collect()))
    assert a == b


def test_equal_rows_get_masks_of_their_own(spark):
    framed = _framed(spark).where(F.size(F.array_remove("input_ids", 0)) > 20).limit(1)
    copies = framed.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(8)))).drop("again")

    def masks(df):
        rows = mask_tokens(numbered_copies(df), 100, key_cols=examples.MASK_KEY).collect()
        return sorted(tuple(r.labels) for r in rows)

    found = masks(copies)
    assert len(found) == 8 and len(set(found)) > 5
    assert masks(copies.repartition(5)) == found


def test_mlm_examples_sizes_and_rates(spark, sf001):
    ex = examples.build_mlm_examples(spark, sf001)
    n = examples.encode_app_sequences(spark, sf001).count()
    train = math.floor(n * 0.7)
    counts = {r.split: r["count"] for r in ex.groupBy("split").count().collect()}
    assert counts == {"train": train * 10, "valid": n - train}
    for r in mask_rates(ex, ["split"]).collect():
        for num, den, p in ((r.selected, r.selectable, 0.15), (r.masked, r.selected, 0.8),
                            (r.replaced + r.kept, r.selected, 0.2)):
            sd = math.sqrt(den * p * (1 - p))
            assert abs(num - den * p) <= 4 * sd, (r, num, den, p)


def test_cls_examples(spark, sf001):
    ex = examples.build_cls_examples(spark, sf001).collect()
    assert ex
    for r in ex:
        assert len(r.input_ids) == 200 and len(r.attention_mask) == 200
        assert r.label in (0, 1)
        if r.split == "oot":
            assert r.weight is None
        else:
            assert r.weight is not None and 0 < r.weight < math.inf


def test_time_weight_monotone(spark, sf001):
    rows = labels.time_weight(spark, sf001).select("year", "weight").distinct().collect()
    by_year = sorted((r.year, r.weight) for r in rows)
    assert all(w > 0 for _, w in by_year)
    assert all(a[1] <= b[1] for a, b in zip(by_year, by_year[1:]))


def test_running_totals_of_odd_values(spark):
    inf, nan = float("inf"), float("nan")
    values = [None, -inf, -1e300, -3.5, -1e-9, 0.0, 1e-12, 0.25, 0.2500001, 7.0, 1e300, inf, nan]
    df = spark.createDataFrame([(g, x, 1) for g in ("a", None) for x in values], "g string, x double, v int")
    out = running_totals(df.repartition(5), ["g"], "x", ["v"]).orderBy("g", "x").collect()
    assert [r.cum_v for r in out] == 2 * list(range(1, len(values) + 1))
    assert {r.total_v for r in out} == {len(values)}


def test_one_output_folder_keeps_cutoffs_apart(spark, sf0001, tmp_path):
    from seqframe.plans.examples import build_cls_examples
    sizes = [build_cls_examples(spark, sf0001, cutoff=c, output_dir=str(tmp_path)).where("split = 'oot'").count()
             for c in ("2026-03-01 00:00:00", "2025-09-01 00:00:00")]
    assert sizes[0] < sizes[1]


def test_masked_examples_are_written_without_sorting_them(spark, sf0001, tmp_path, monkeypatch):
    written = []
    write = examples.write_table
    monkeypatch.setattr(examples, "write_table", lambda df, path, partition_by=None: (
        written.append((path.rsplit("/", 1)[1], partition_by)), write(df, path, partition_by)))
    made = examples.build_mlm_examples(spark, sf0001, epochs=2, output_dir=str(tmp_path))
    assert written == [("lists", None), ("split=train", None), ("split=valid", None)]
    assert {tuple(r) for r in made.select("split", "epoch").distinct().collect()} == {
        ("train", 1), ("train", 2), ("valid", 0)}


def test_masks_are_drawn_for_whole_batches_from_the_hashes_of_positions(spark):
    ids = "concat(array(2), transform(sequence(1, 60), x -> cast(5 + (x * id) % 90 as int)), array(3, 0, 0))"
    rows = spark.range(1, 300).selectExpr("id", f"{ids} AS input_ids", "7 AS epoch").selectExpr(
        "*", "transform(input_ids, x -> int(x != 0)) AS attention_mask")
    masked = mask_tokens(rows, 100, seed=3, epoch_col="epoch", key_cols=("id",))
    plan = masked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

    def draw(purpose):
        return f"(xxhash64(3, 7, xxhash64(id, ids), pos, {purpose}) & {(1 << 53) - 1}) / double({1 << 53})"

    known = rows.selectExpr("id", "input_ids AS ids", "posexplode(input_ids) AS (pos, was)")
    found = masked.selectExpr("id", "posexplode(arrays_zip(input_ids, labels)) AS (pos, now)")
    wrong = known.join(found, ["id", "pos"]).selectExpr("*", f"was > 3 AND {draw(1)} < 0.15 AS chosen").where(f"""
        now.labels != if(chosen, was, -100) OR now.input_ids != CASE WHEN NOT chosen THEN was
        WHEN {draw(2)} < 0.8 THEN 4 WHEN {draw(2)} < 0.9 THEN 5 + int(floor({draw(3)} * 95)) ELSE was END""")
    assert found.count() == 299 * 64 and wrong.count() == 0
