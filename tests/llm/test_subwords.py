"""Subword ids and decoded texts equal those of the library that defines the model format."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from phrasekit.llm.subwords import encode_texts, subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "  a ", "a  b", "\ta\n\n b", "▁x ▁▁", "ﬁÅ漢字😀 é́", "<s></s><unk><0x41>", "a\0b", " " * 37 + "x" + " " * 50,
       "a" * 50, "=====-----....!!!!", "​﻿ x", "\r\n    def f(x):\n\treturn   x", " " * 20_000, "漢字" * 5000, "ab" * 20_000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_same_as_the_library(library):
    draw, model = random.Random(9), subwords(MODEL)
    parts = ["the", "in", " ", "  ", "er", "a", "e", "t", "on", "re", "\n", "é", "=", ".", "1", "0", "ation", "▁", "漢", "ing", "http", "//"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    for text in ODD + made:
        ids = library.encode(text)
        assert model.encode(text) == ids, repr(text[:80])
        assert model.decode(ids) == library.decode(ids), repr(text[:80])


def test_decoding_any_bytes(library):
    draw, model = random.Random(3), subwords(MODEL)
    for _ in range(500):
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(259, 32_000)]) for _ in range(draw.randint(1, 8))]
        assert model.decode(ids) == library.decode(ids), ids


def test_column(spark, library):
    rows = spark.createDataFrame([(1, "Hello there"), (2, None), (3, "")], "id int, text string").withColumn("ids", F.lit("clash"))
    found = {r["id"]: r["x"] for r in rows.select("id", encode_texts(F.col("text"), MODEL).alias("x")).collect()}
    assert found == {1: library.encode("Hello there"), 2: [], 3: []}
