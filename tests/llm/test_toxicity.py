"""Disguised words are restored, and made-up toxic documents are told from clean ones on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasekit.llm import toxicity

# Stand-ins for toxic words, made up for the test.
BAD = ["zubrok", "mestil", "gorfan", "plindat"]


def _documents(count):
    draw = random.Random(7)
    syllables = ["ta", "re", "lo", "min", "ser", "ka", "pol", "ni", "du", "ver"]
    rows = []
    for i in range(count):
        words = ["".join(draw.choice(syllables) for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            for word in draw.sample(BAD, 3):
                words.insert(draw.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def scorer(spark):
    rows = _documents(1500)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(-1, None, 1), (-2, "", None), (None, "text", 0)], "doc_id long, text string, toxic int")
    table = table.union(odd)
    return toxicity.train(table.withColumn("top", F.lit("clash")), table.select("doc_id", "toxic"))


def test_scores(scorer):
    fresh = _documents(3000)[1500:]
    found = [scorer.score(text) >= toxicity.THRESHOLD for _, text, _ in fresh]
    assert np.mean([f == bool(t) for f, (_, _, t) in zip(found, fresh, strict=True)]) > 0.98
    for disguised in ("zubr0k m3stil g0rfan", "ZUUUUBROK m.e.s.t.i.l gorfffan", "z u b r o k m3st1l gorf@n"):
        assert scorer.score(f"tare lomin {disguised} kapol") >= toxicity.THRESHOLD
    for clean in (None, "", "tare lomin", "!!! 123 ***", "re " * 100_000, "a" * 100_000):
        assert 0 <= scorer.score(clean) < toxicity.THRESHOLD


def test_restored_text(scorer):
    restore = scorer.restorer.restore
    assert restore("Ta re m3stil 2024 lo") == "ta re mestil 2024 lo"
    assert restore("plain words\nstay") == "plain words\nstay"
    assert restore("ser m.e.s.t.i.l du") == "ser mestil du"


def test_disguises_that_may_be_plain(scorer):
    # Look-alikes at the end, three letters apart, and one sign inside a word; all words are made up.
    restore = scorer.restorer.restore
    for disguised, word in (("mesti1", "mestil"), ("min t a s lo", "tas"), ("zub.rok", "zubrok"), ("gor-fan", "gorfan"), ("p1inda7", "plindat")):
        assert word in restore(f"tare {disguised} kapol").split()
    assert {"ser-ka", "lo!"} <= set(restore("ser-ka re lo! du").split())
    assert scorer.score("tare lomin mesti1 zub.rok plinda7 kapol") >= toxicity.THRESHOLD


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    scorer = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= scorer.score("any text") <= 1
    table = none.select("doc_id", toxicity.toxicity(F.col("text"), scorer, spark).alias("score"))
    assert table.count() == 0
