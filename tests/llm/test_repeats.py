"""Passages that very many documents share, against a search through all earlier strings."""

import random

import pytest

from seqframe.llm import repeats


@pytest.mark.parametrize("frequent", [3, 1000])
def test_shared_passages_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    draw = random.Random(8)
    fresh = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passages = [fresh(130), fresh(52), "-" * 70]
    texts = [fresh(draw.randrange(90)) + draw.choice(passages) + fresh(draw.randrange(90)) + draw.choice(["", *passages])
             for _ in range(120)]
    seen, want = set(), set()
    for i, text in enumerate(texts):
        data = text.encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        want.add((i, bytes(c for k, c in enumerate(data) if k not in gone), len(gone),
                  sum(k - 1 not in gone for k in gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {(r[0], bytes(r[1]), r[2], r[3]) for r in repeats.without_repeats(docs).collect()}
    assert got == want


def test_a_frequent_passage_leaves_few_strings_to_compare(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 50)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 200)
    left, store = [], repeats.stored

    def stored(df, name):
        out = store(df, name)
        if "string" in out.columns:
            left.append(out.where("string is not null").count())
        return out

    monkeypatch.setattr(repeats, "stored", stored)
    passage = "".join(random.Random(3).choices("abcdefgh", k=120))
    docs = spark.createDataFrame([(i, f"{i:05d}{passage}") for i in range(120)], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()}
    assert removed[0] == 0 and min(removed[i] for i in range(1, 120)) >= 120
    assert 0 < sum(left) < 1500
