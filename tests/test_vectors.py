import math

import numpy as np
from pyspark.sql import functions as F

from phrasekit.functions import vectors as V
from phrasekit.sources.vectors import rejected_phrase_vectors, valid_phrase_vectors


def _rows(spark, texts):
    data = [(i, "u", "some phrase text", "a", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "vec_id long, user string, frase string, label string, embedding string")


def test_parse_and_reasons(spark):
    good = "[" + ", ".join(["1.5"] * 49 + ["-2e-3"]) + "]"
    spaced = "  [ " + " ,".join(["0.25"] * 50) + " ]  "
    texts = [
        good,
        spaced,
        None,
        "[1.5, x]",
        "[" + ", ".join(["1"] * 49) + "]",
        "[]",
        "[" + ", ".join(["1"] * 49 + ["nan"]) + "]",
        "[" + ", ".join(["1"] * 50),
        "[" + ", ".join(["0"] * 50) + "]",
    ]
    df = _rows(spark, texts)
    valid = {r["vec_id"]: r["embedding"] for r in valid_phrase_vectors(df).collect()}
    assert sorted(valid) == [0, 1, 8]
    assert valid[0][-1] == -0.002 and valid[0][0] == 1.5
    assert valid[1] == [0.25] * 50
    reasons = {r["vec_id"]: r["reason"] for r in rejected_phrase_vectors(df).collect()}
    assert reasons == {2: "null", 3: "parse", 4: "length", 5: "length", 6: "parse", 7: "parse"}
    # Law: valid plus rejected equals the input.
    assert len(valid) + len(reasons) == len(texts)


def test_distances_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(20, 7))
    cents = rng.normal(size=(4, 7)).tolist()
    df = spark.createDataFrame([(i, a[i].tolist()) for i in range(20)], "id long, v array<double>")
    got = df.select("id", V.distances_to_set(F.col("v"), cents, "cosine").alias("c"),
                    V.distances_to_set(F.col("v"), cents, "sqeuclidean").alias("e")).orderBy("id").collect()
    c = np.asarray(cents)
    for r in got:
        x = a[r["id"]]
        cos = 1 - (c @ x) / (np.linalg.norm(c, axis=1) * np.linalg.norm(x))
        sq = ((c - x) ** 2).sum(axis=1)
        assert np.allclose(r["c"], cos, atol=1e-12)
        assert np.allclose(r["e"], sq, atol=1e-9)


def test_l2_normalize_floor_and_unit(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    out = [r[0] for r in df.select(V.l2_normalize(F.col("v"))).collect()]
    assert out[0] == [0.6, 0.8]
    assert out[1] == [0.0, 0.0]
    un = df.select(V.unit(F.col("v"))).collect()
    assert un[1][0] is None
    assert math.isclose(sum(x * x for x in un[0][0]), 1.0)
