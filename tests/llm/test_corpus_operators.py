"""Corpus operators against plain statements of their results.

All texts, credentials and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seqframe.llm import (bpe, exact_dedup, language, mixing, near_dedup, personal_data, quality,
                          repeats, secrets, top_vectors)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int"
WORDS = [a + b for a in "ka lo mi ru te sho".split() for b in "ba den fi gor hul".split()]


def prose(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def table(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", 1)
         for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    return [None, "", "  \n", "A b", "a B", base, base.upper(), " ".join(near), base[:700] + prose(2, 50),
            prose(3, 20_000), "é" * 60, "é" * 60 + "x", "123 456", "one two three four five six", None,
            'token = "0123456789abcdef0123456789abcdef" joe@mail.example.com', prose(4, 40), prose(4, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(exact_dedup.sha256(c), 1, 1)])
def test_exact_groups_even_when_digests_collide(docs, digest):
    groups = defaultdict(list)
    for i, t in enumerate(odd_texts()):
        groups[lower(t)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = exact_dedup.exact_groups(docs, digest=digest).drop("digest")
    assert {tuple(r) for r in got.collect()} == want


def test_rows_with_one_id_are_not_joined_with_each_other(spark):
    texts = ["same"] * 300 + ["other", "Other", "unique"]
    rows = spark.createDataFrame([(7, t) for t in texts], "id long, text string")
    found = rows.select("id", exact_dedup.sha256(exact_dedup.normalised(F.col("text"))).alias("digest"))
    sizes = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    looked_up = found.join(sizes, "digest").withColumn("keep", F.lit(7))
    assert exact_dedup._hits(rows, looked_up).count() == 302
    got = Counter(r.group_size for r in exact_dedup.exact_groups(rows, key="id").collect())
    assert got == {300: 300, 2: 2, 1: 1}


def test_near_groups_equal_brute_force(docs):
    sets = []
    for t in odd_texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    got = {tuple(r) for r in near_dedup.near_groups(docs).collect()}
    assert got == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_repeats_equal_brute_force(docs):
    seen, want = set(), set()
    for i, t in enumerate(odd_texts()):
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        spans = sum(k - 1 not in gone for k in gone)
        want.add((i, bytes(c for k, c in enumerate(data) if k not in gone), len(gone), spans))
        seen |= set(strings)
    assert {(r[0], bytes(r[1]), r[2], r[3]) for r in repeats.without_repeats(docs).collect()} == want


def test_bpe_equals_the_whole_text_encoder(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    extra = ["a<|endoftext|>b", "don't 'S 12३४", "\x85a\x1c b", "İstanbul ﬁ ̈x"]
    texts = odd_texts() + extra
    rows = table(docs.sparkSession, texts)
    for r in bpe.encode_texts(rows, bpe.default_tokenizer()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_mix_meets_targets(spark):
    rows = table(spark, [prose(i, 20 + i % 50) for i in range(600)] + [None, ""])
    got = mixing.mixed(rows).collect()
    assert len(got) == 602 and {r.copies for r in got} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 35 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed(rows.repartition(7)).collect()))


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(900, 8)).round(2)
    vectors[10:20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 8), (951, [None] * 8)]
    whole = top_vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    scaled = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 900, 50):
        others = sorted((-int(scaled[i] @ scaled[q]), i) for i in range(900) if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(others[:5])}
    assert {tuple(r) for r in top_vectors.top_matches(whole, whole.where("id % 50 = 0")).collect()} == want


def test_language_on_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_texts_without_letters(docs):
    found = {r.row.doc_id: r.lang_pred for r in language.identify(docs, language.language_samples(docs)).collect()}
    assert {i for i, name in found.items() if name == "und"} == {0, 1, 2, 12, 14}


def test_quality_separates_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    weights = quality.learned_weights(documents, labels.where("doc_id % 2 = 0"))
    found = quality.quality_scores(documents, weights).join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert found.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_secrets_keep_base_spans_and_add_tagged_ones():
    texts = [f'{prose(i, 5)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {10**15 + i * 7919} {prose(i, 5)}'
             for i in range(200)]
    chain = secrets.Chain(secrets.train(secrets.labelled_chains(texts)))
    text = 'API_KEY: "abcd1234" auth = "Zk3vQ8sLw02Jx7TtRb91MnPc" order 4491382641088554'
    found = secrets.find_secrets(text, chain)
    assert [(k, text[a:b]) for k, a, b, _ in found] == [
        ("assign", 'API_KEY: "abcd1234'), ("tagged", "Zk3vQ8sLw02Jx7TtRb91MnPc")]


@pytest.mark.parametrize("value", ["k9Xm2Lq7", "QxvTrLmWpzKd", "k9!Xm2$Lq7vB", "Zk3vQ8sLw02Jx7TtRb91MnPc"])
def test_secrets_of_any_length_and_alphabet(value):
    texts = [f'{prose(i, 60)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {10**15 + i * 7919} {prose(i, 60)}'
             for i in range(200)]
    chain = secrets.Chain(secrets.train(secrets.labelled_chains(texts)))
    text = f'{prose(7, 30)} pwd = "{value}" {prose(8, 30)}'
    assert [text[a:b] for _, a, b, _ in secrets.find_secrets(text, chain)] == [value]


def test_personal_data_base_spans_equal_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    for text in ["a@b.c@d.e f@@g.h i@j..k %@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "", "é 9.9.9.9"]:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)
                if k == "email" or all(int(n) < 256 for n in m[0].split("."))]
        assert [s[:3] for s in personal_data.base_spans(text)] == want
    long = "1." + "0" * 5000 + ".1.1"
    assert [s[:3] for s in personal_data.base_spans(long)] == [("ip", 0, len(long))]
    text = "4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (301) 555-0346"
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.base_spans(text)] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (301) 555-0346")]


def test_personal_data_in_long_rows_of_numbers():
    made_up = [f"{prose(i, 5)} +1 ({200 + i}) 555-{i:04} {prose(i, 3)} {i}.{i * 7 % 97} {10**6 + i} {i} {prose(i, 3)}"
               for i in range(300)]
    weights = personal_data.train(made_up)
    phones = [f"(301) 555-{i:04}" for i in range(400)]
    for text, want in ((" ".join(phones), phones), ("12 " * 2000 + phones[7], phones[7:8])):
        found = personal_data.find_personal(text, weights)
        assert [text[a:b] for _, a, b, _ in found] == want


def test_spans_and_quality_of_odd_rows(docs):
    for find in (secrets.secret_spans, personal_data.personal_spans):
        assert find(docs).count() == len(odd_texts())
    assert quality.quality_scores(docs, np.zeros(quality.FEATURES)).where("score is not null").count() == len(odd_texts())


def test_empty_tables(nothing):
    for operator in (exact_dedup.exact_groups, near_dedup.near_groups, repeats.without_repeats, mixing.mixed,
                     secrets.secret_spans, personal_data.personal_spans,
                     lambda d: bpe.encode_texts(d, bpe.default_tokenizer()),
                     lambda d: language.identify(d, language.language_samples(d)),
                     lambda d: quality.quality_scores(d, np.zeros(quality.FEATURES))):
        assert operator(nothing).count() == 0
    none = nothing.selectExpr("doc_id as id", "array(doc_id) as vector")
    assert top_vectors.top_matches(none, none).count() == 0


def test_pipeline_stages_on_odd_and_empty_rows(spark, docs, nothing):
    for rows in (docs, nothing):
        for name, stage in corpus_pipeline.STAGES:
            before, rows = rows, stage(spark, rows, "").checkpoint()
            assert name == "tokenization" or rows.columns == before.columns
    assert rows.count() == 0


def test_pipeline_keeps_prose_without_any_language_label(spark, docs):
    found = corpus_pipeline.identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {r.doc_id for r in found} == set(range(len(odd_texts()))) - {0, 1, 2, 12, 14}
    assert {r.lang for r in found} == {"und"}


def test_pipeline_tells_rows_with_one_id_apart(spark):
    texts = [prose(i, 60) for i in range(5)]
    near = texts[3] + " " + texts[4][:6]
    rows = spark.createDataFrame(
        [(i, t, "en", "s", None, "x", 1) for i, t in [
            (1, texts[0]), (1, texts[0]),                     # loaded twice
            (2, texts[1]), (2, texts[2]), (3, texts[1]),      # one id for two texts, one of them copied
            (None, texts[3]), (None, near), (None, texts[4]), (None, texts[4])]], SCHEMA)
    once = corpus_pipeline.without_copies(spark, rows, "").checkpoint()
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == sorted(
        [(1, texts[0]), (3, texts[1]), (2, texts[2]), (0, texts[3]), (0, near), (0, texts[4])])
    apart = corpus_pipeline.without_near_copies(spark, once, "").checkpoint()
    left = [r.text for r in apart.collect()]
    assert len(left) == 5 and {*left} - {near, texts[3]} == {texts[0], texts[1], texts[2], texts[4]}
    mix = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, apart, "").collect())
    assert {*mix} == {*left} and sum(mix.values()) in (7, 8)
