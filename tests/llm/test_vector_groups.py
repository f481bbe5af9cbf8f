"""Similar vectors against all cosines of made-up ones."""

import numpy as np
from pyspark.sql import functions as F

from phrasekit.llm import vector_groups

SCHEMA = "id long, vector array<double>, label int"


def _expected(rows, least):
    usable = [(i, np.array(v), label) for i, v, label in rows if v is not None and label is not None]
    usable = [r for r in usable if np.isfinite(r[1].astype(float)).all() and r[1].any()]
    links, names = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    pairs = []
    for n, (i, v, a) in enumerate(usable):
        for j, w, b in usable[:n]:
            if a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                pairs.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in rows:
        for i, j in pairs:
            names[i] = names[j] = min(names[i], names[j])
    return {i: (links[i], names[i]) for i in links}


def test_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "SEGMENT", 40)
    monkeypatch.setattr(vector_groups, "LEAF", 8)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random.normal(size=8) * 0.25).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(30)] + [(440, [2 * x for x in rows[0][1]], 0), (441, rows[0][1], 1)]
    nan = float("nan")
    rows += [(450, None, 0), (451, [0.0] * 8, 0), (452, [nan] * 8, 0), (453, rows[0][1], None), (454, [1.0, 0.0], 0), (455, [2.0, 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("weight", F.lit("clash"))
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_groups.similar_groups(table).collect()}
    assert found == _expected(rows, 0.93)


def test_no_vectors(spark):
    assert vector_groups.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_covers_all_rows_and_columns():
    near = np.random.default_rng(2).random((40, 30)) < 0.04
    names = list(range(70))
    root = lambda i: i if names[i] == i else root(names[i])
    for row, column in vector_groups.connected(near):
        assert near[row, column] or near[row].any()
        names[root(int(row))] = root(40 + int(column))
    for row, column in np.argwhere(near):
        assert root(int(row)) == root(40 + int(column))


def test_extreme_numbers_spoil_nothing(spark):
    """Vectors whose squares are too small or too large for doubles link like any others."""
    far = [[x * scale for x in (3.0, 4.0, 0.1)] for scale in (1.0, 1e-200, 1e200)]
    rows = [(i, v, 1) for i, v in enumerate([*far, [0.0, 1e-310, 0.0], [0.0, 1e300, 0.0], [5.0, -1.0, 0.0]])]
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_groups.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
