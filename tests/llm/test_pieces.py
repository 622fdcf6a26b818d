"""SentencePiece encoding against the library's own. All texts are made up."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from seqframe.llm import pieces

PARTS = ["a", "b", "the", "ing", " ", "   ", "▁", "\n", "é", "̈", "漢字", "😀", "\t", "012", ".", "...", "\x00",
         "<0x0A>", "<s>", "<unk>", "İ", "한국", " " * 20, "\r\n", "=====", "�"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.default_model())


def test_any_text_equals_the_library(library):
    encoder, draw = pieces.PieceEncoder(pieces.default_model()), random.Random(1)
    for text in ["", *["".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(4000)]]:
        ids = encoder.encode(text)
        assert ids == library.encode(text)
        assert encoder.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library):
    encoder, draw = pieces.PieceEncoder(pieces.default_model()), random.Random(2)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(300), draw.randrange(32_000)]) for _ in range(draw.randint(0, 8))]
        assert encoder.decode(ids) == library.decode(ids)


def test_prefix_table_equals_merging(library):
    encoder, draw = pieces.PieceEncoder(pieces.default_model()), random.Random(3)
    for _ in range(1000):
        text = "".join(draw.choices("abcdeinorst▁", k=draw.randint(1, 30)))
        assert encoder.tokens(text) == encoder.merged(text)


def test_encoded_rows(spark, library):
    texts = [None, "", "  ", "ab " * 40_000, "x" * 50_000, "same", "same", "\n\n"]
    rows = spark.createDataFrame([(i % 7, t, "k", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, ids int")
    got = sorted((r.doc_id, r.ids, r.decoded) for r in pieces.encode_pieces(rows, pieces.default_model()).collect())
    assert got == sorted((i % 7, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(texts))
    assert pieces.encode_pieces(rows.where("false"), pieces.default_model()).count() == 0
