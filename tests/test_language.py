"""Language detection: accuracy on posts whose language is known, and odd texts."""

import os

from pyspark.sql import functions as F
from phrasekit.operators.language import detect_languages
from phrasekit.plans.forum import detect_language
from phrasekit.sources.tables import read_table


def test_held_out_accuracy(spark, sf_small):
    """Every post is judged without its own label, so the share of hits is a held-out accuracy."""
    posts = read_table(spark, sf_small, "forum_posts").withColumn("letters", F.length(F.regexp_replace("text", r"\P{L}", "")))
    found = detect_language(spark, sf_small)
    assert found.count() == posts.count()
    known = found.join(posts.select("post_id", "letters"), "post_id").where("lang is not null and letters >= 20")
    hits = known.select(F.avg((F.col("lang") == F.col("detected")).cast("int"))).first()[0]
    assert hits >= 0.97
    assert found.where("lang is null and detected is not null and filled_lang <> detected").isEmpty()
    assert found.where("lang is not null and filled_lang <> lang").isEmpty()


def test_own_label_does_not_decide(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(5)] + [(i + 10, "el gato y el perro", "es") for i in range(5)]
    rows += [(20, "the dog and a cat", "es"), (21, "el perro", None), (22, None, "en"), (23, "", None)]
    found = {r["id"]: r["detected"] for r in detect_languages(spark.createDataFrame(rows, "id int, text string, lang string")).collect()}
    assert found[20] == "en" and found[21] == "es" and found[22] is None and found[23] is None
    alone = spark.createDataFrame([(1, "only text", "en"), (2, "only text", "en"), (3, "other", None)], "id int, text string, lang string")
    assert {tuple(r) for r in detect_languages(alone).select("id", "detected").collect()} == {(1, None), (2, None), (3, "en")}
    assert detect_languages(alone.where("lang is null")).select("detected").first()[0] is None
    assert detect_languages(alone.limit(0)).count() == 0


def test_odd_posts(spark, odd_dir):
    rows = detect_language(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(os.path.join(odd_dir, "forum_posts.parquet")).count()
