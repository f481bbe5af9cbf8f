"""Ranked documents against scoring every made-up document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasekit.llm import lexical_search as module
from phrasekit.llm.lexical_search import Best, Queries, Vectors, ball_tree, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _expected(documents, queries, best):
    found = [(i, Counter(_terms(text))) for i, text in documents if i is not None]
    count, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    held = Counter(term for _, c in found for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
    asked = {}
    for i, text in queries:
        asked[i] = asked.get(i, set()) | set(_terms(text))
    for query, terms in asked.items():
        scores = []
        for i, c in found:
            m = 100 - 50 + 50 * c.total() * count // total
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:best], start=1):
            yield query, rank, i, -score


@pytest.mark.parametrize(("group_terms", "limits"), [(1000, {}), (40, {"block_rows": 50, "leaf_rows": 4})])
def test_ranks(spark, monkeypatch, group_terms, limits):
    monkeypatch.setattr(module, "GROUP_TERMS", group_terms)
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Wort", "wort's", "a_b", "x1"]
    text = lambda n: "".join(vocabulary[min(int(draw.expovariate(0.07)), 65)] + draw.choice(" .\n") for _ in range(n))
    documents = [(i, text(draw.randint(0, 60))) for i in range(300)]
    documents += [(i + 1000, documents[i][1]) for i in range(60)] + documents[:5]  # copies, and repeated rows
    documents += [(2000, None), (2001, ""), (2002, " .-\x7f"), (None, text(9)), (2003, "wort " * 50_000), (-5, "w1")]
    queries = [(i, text(draw.randint(1, 20))) for i in range(12)] + [(3, "w40"), (50, None), (51, ""), (52, "absent")]
    table = spark.createDataFrame(documents, "id long, text string").withColumn("terms", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(queries, "id long, text string").withColumn("n", F.lit("clash"))
    found = best_documents(table, asked, 20, **limits)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(documents, queries, 20))


def test_nothing_to_search(spark):
    some, none = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    for documents, queries in ((some, none), (none, some), (none, none)):
        assert best_documents(documents, queries).count() == 0


def test_far_balls_are_skipped():
    """Vectors in separate groups of terms: a query needs the leaves of its own group only."""
    draw = np.random.default_rng(2)
    rows = 4096
    terms = (np.arange(rows) % 16 * 4)[:, None] + np.arange(4)
    vectors = Vectors(np.arange(rows), np.arange(0, 4 * rows + 1, 4), terms.ravel(), draw.integers(900, 1000, 4 * rows))
    queries = Queries(np.arange(2), np.array([0, 4]), np.array([0, 1, 2, 3, 8, 9, 10, 11]), np.full(8, 5000))
    best = Best(queries, 64, 10)
    assert best.search(ball_tree(vectors, queries, 64)) < 2 * rows / 128 / 2
    for query, (scores, ids) in enumerate(best.found):
        totals = np.where(np.arange(rows) % 16 == 2 * query, vectors.values.reshape(rows, 4).sum(axis=1) * 5000, 0)
        order = np.lexsort((np.arange(rows), -totals))[:10]
        assert (ids == order).all() and (scores == totals[order]).all()
