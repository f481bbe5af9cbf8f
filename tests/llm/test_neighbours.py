"""Recall and exact details of the graph search against comparing all vectors."""

import numpy as np
import pytest

from phrasekit.llm import neighbours

SCHEMA = "id long, vector array<double>"


def _nearest(vectors, query, count):
    found = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(found)[:count]


def test_recall_over_shards(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 16)) * 3
    vectors = {i: centres[i % 20] + random.normal(size=16) for i in range(3000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    index = neighbours.build_index(table, shard_rows=700)
    assert index.count() == 5
    rows = neighbours.search_index(index, table.where("id % 50 = 0")).collect()
    found = {}
    for r in rows:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    hits = sum(len(set(found[q].values()) & set(_nearest(vectors, q, 10))) for q in found)
    assert len(found) == 60 and all(sorted(ranks) == list(range(1, 11)) for ranks in found.values())
    assert hits / 600 >= 0.95


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [1.0, 1.0]), (51, [1.0, -1.0])]
    odd = [(60, None), (61, [0.0, 0.0]), (62, [nan, 1.0]), (63, [inf, 1.0]), (64, [None, 1.0]), (65, [1.0, 2.0, 3.0]), (66, [])]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = {}
    for r in neighbours.search_index(neighbours.build_index(table, nearest=3), table, nearest=3).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found[0]) == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0)]
    assert sorted(found[50]) == [(1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)]
    assert set(found) == {i for i, _ in rows}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_too_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert neighbours.search_index(neighbours.build_index(table), table).count() == 0
