"""Steps whose cost must not grow with copies of an expression, files or tasks."""

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from phrasekit.functions.vectors import with_parsed_vector
from phrasekit.operators import assign
from phrasekit.operators.sampling import first_rows
from phrasekit.sources.tables import SCHEMAS
from phrasekit.streaming.assign import run_assign_stream
from phrasekit.streaming.phrases import run_phrase_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_vector_text_is_read_once_whatever_uses_the_vector(spark):
    texts = spark.createDataFrame([("[1.5, -2]",), ("[0, 0]",), ("[.5, +1]",), ("[1, 2] x",), (None,)], "t string")
    vectors = with_parsed_vector(texts, "t", "v", 2).where("v is not null and v[0] <> 0")
    used = vectors.select(F.transform("v", lambda x: x * 2).alias("v"), F.size("v").alias("n"))
    assert sorted(r["v"] for r in used.collect()) == [[1.0, 2.0], [3.0, -4.0]]
    assert _plan(used).count("from_json") == 1


def test_first_rows_are_gathered_by_a_task(spark):
    rows = spark.range(0, 1000, 1, 20).select((-F.col("id")).alias("draw"), "id", F.array("id").alias("v"))
    assert [tuple(r) for r in first_rows(rows, ["draw", "id"], 3)] == [(-n, n, [n]) for n in (999, 998, 997)]
    assert first_rows(rows.where("false"), ["draw", "id"], 3) == []


def test_many_centroids_are_compared_with_few_rows_at_a_time(monkeypatch):
    draw = np.random.default_rng(1)
    x, centroids, seen = draw.normal(size=(1000, 3)), draw.normal(size=(50, 3)), []
    whole = assign.distance_matrix(x, centroids, "sqeuclidean")
    distances = assign.distance_matrix
    monkeypatch.setattr(assign, "DISTANCES", 5000)
    monkeypatch.setattr(assign, "distance_matrix", lambda *a: seen.append(len(a[0])) or distances(*a))
    nearest, apart = assign.nearest_centroids(x, centroids, "sqeuclidean")
    assert max(seen) == 100
    assert (nearest == whole.argmin(axis=1)).all()
    np.testing.assert_allclose(apart, whole.min(axis=1))


def _table(spark, folder, name, rows, files):
    """A table of made-up rows in some small files."""
    rows = spark.createDataFrame(rows, SCHEMAS[name]).repartition(files)
    rows.write.parquet(os.path.join(folder, f"{name}.parquet"))


def _batches(query) -> int:
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_small_message_files_share_a_micro_batch(spark):
    base, at = tempfile.mkdtemp(prefix="small-messages-test-"), datetime(2024, 1, 1)
    _table(spark, base, "query_phrases", [(n, "made up", str([n % 3 - 1.0] * 50), at) for n in range(40)], 5)
    _table(spark, base, "cluster_models", [(1, 2, [[1.0] * 50, [-1.0] * 50], 0.0, 1, "cosine")], 1)
    queries = run_assign_stream(spark, base, os.path.join(base, "out"), os.path.join(base, "ckpt"))
    assert [_batches(query) for query in queries] == [1, 1]
    found = spark.read.parquet(os.path.join(base, "out", "assignments")).collect()
    assert {r["query_id"]: r["cluster"] for r in found} == {n: int(n % 3 == 0) for n in range(40) if n % 3 != 1}


def test_small_post_files_share_a_micro_batch(spark):
    base, at = tempfile.mkdtemp(prefix="small-posts-test-"), datetime(2024, 1, 1)
    # Made-up posts: every fourth says the same, and the one with the highest number arrived first.
    posts = [(n, "u", f"A made up post about subject {n % 4}", "x", "en", at, at - timedelta(hours=n)) for n in range(40)]
    _table(spark, base, "user_posts", posts, 5)
    assert _batches(run_phrase_stream(spark, base, os.path.join(base, "out"), os.path.join(base, "ckpt"))) == 1
    found = spark.read.parquet(os.path.join(base, "out", "phrases")).collect()
    assert sorted(r["rec_id"] for r in found) == [36, 37, 38, 39]
