"""The learned encoder: words of a subject lie together, and so do posts on it in different words."""

import random

import numpy as np
from pyspark.sql import functions as F

from phrasekit.operators.word_vectors import WordVectors, learn_word_vectors
from phrasekit.plans.forum import meaning_vectors
from phrasekit.sources.tables import read_table


def test_posts_on_a_subject_are_near(spark, sf_small):
    posts = read_table(spark, sf_small, "forum_posts").where("lang is not null").select("post_id", "forum", "lang", "text")
    found = meaning_vectors(spark, sf_small)
    assert found.count() == read_table(spark, sf_small, "forum_posts").where("text is not null").count()
    rows = [r for r in found.join(posts, "post_id").collect() if any(r["embedding"])]
    vectors = np.array([r["embedding"] for r in rows])
    assert vectors.shape[1] == 50 and np.isfinite(vectors).all()
    long_words = [{w for w in r["text"].lower().replace(".", " ").split() if len(w) >= 5} for r in rows]
    near = vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    same, other = [], []
    for i, one in enumerate(rows):
        for j in range(i):
            if one["lang"] == rows[j]["lang"] and not long_words[i] & long_words[j]:
                (same if one["forum"] == rows[j]["forum"] else other).append(near[i, j])
    assert np.mean(same) >= np.mean(other) + 0.1


def test_odd_texts(spark, odd_dir):
    per_text = meaning_vectors(spark, odd_dir).join(read_table(spark, odd_dir, "forum_posts"), "post_id")
    assert per_text.groupBy("text").agg(F.count_distinct("embedding").alias("n")).where("n > 1").isEmpty()
    assert learn_word_vectors(spark.createDataFrame([("",), (None,)], "text string")).count() == 0
    one = learn_word_vectors(spark.createDataFrame([("word",)], "text string")).first()
    assert one["word"] == "word" and len(one["vector"]) == 50
    assert not WordVectors([], np.zeros((0, 50))).encode(["text"]).any()
