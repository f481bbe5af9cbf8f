import os
import tempfile

from pyspark.sql import functions as F
from phrasekit.streaming.assign import ASSIGN_SCHEMA, run_assign_stream
from phrasekit.streaming.phrases import PHRASE_SCHEMA, run_phrase_stream


def test_phrase_stream_keys_unique_and_replay_safe(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="phrase-stream-test-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    run_phrase_stream(spark, odd_dir, out, ckpt).awaitTermination()
    first = spark.read.schema(PHRASE_SCHEMA).parquet(os.path.join(out, "phrases"))
    n = first.count()
    assert n == first.select("dedup_key").distinct().count()
    run_phrase_stream(spark, odd_dir, out, ckpt).awaitTermination()
    assert spark.read.schema(PHRASE_SCHEMA).parquet(os.path.join(out, "phrases")).count() == n


def _deliver(df, folder, name):
    """Add the rows to a folder table as one more file, named as Spark names its files."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_phrase_stream_takes_folder_tables_and_late_copies(spark, odd_dir):
    from phrasekit.sources.tables import read_table

    base = tempfile.mkdtemp(prefix="phrase-folder-test-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    posts = read_table(spark, odd_dir, "user_posts").cache()
    early = F.col("rec_id") % 2 == 0
    _deliver(posts.where(early), base, "user_posts")
    run_phrase_stream(spark, base, out, ckpt).awaitTermination()
    table = lambda: spark.read.schema(PHRASE_SCHEMA).parquet(os.path.join(out, "phrases"))
    before = {r["rec_id"] for r in table().select("rec_id").collect()}
    assert before and all(r % 2 == 0 for r in before)
    _deliver(posts, base, "user_posts")  # the other half, and all early records once more
    run_phrase_stream(spark, base, out, ckpt).awaitTermination()
    after = table()
    assert {r["rec_id"] for r in after.where(early).select("rec_id").collect()} == before
    assert after.where(~early).count() > 0
    assert after.count() == after.select("dedup_key").distinct().count()

    single = os.path.join(tempfile.mkdtemp(prefix="phrase-file-test-"), "out")
    run_phrase_stream(spark, odd_dir, single, single + "-ckpt").awaitTermination()
    keys = lambda df: {r["dedup_key"] for r in df.select("dedup_key").collect()}
    assert keys(after) == keys(spark.read.schema(PHRASE_SCHEMA).parquet(os.path.join(single, "phrases")))


def test_assign_stream_takes_folder_tables_and_late_copies(spark, odd_dir):
    from phrasekit.sources.tables import read_table

    base = tempfile.mkdtemp(prefix="assign-folder-test-")
    messages = read_table(spark, odd_dir, "query_phrases").cache()
    _deliver(read_table(spark, odd_dir, "cluster_models"), base, "cluster_models")
    placed = []
    for part in (messages.where("query_id % 3 = 0"), messages):
        _deliver(part, base, "query_phrases")
        for q in run_assign_stream(spark, base, os.path.join(base, "out"), os.path.join(base, "ckpt")):
            q.awaitTermination()
        placed.append(spark.read.schema(ASSIGN_SCHEMA).parquet(os.path.join(base, "out", "assignments")).collect())
    assert 0 < len(placed[0]) < len(placed[1])
    assert len(placed[1]) == len({r["query_id"] for r in placed[1]})
    assert set(placed[0]) <= set(placed[1])


def test_storage_errors_are_not_taken_for_an_empty_table(spark):
    import pytest

    from phrasekit.session import path_exists

    assert not path_exists(spark, os.path.join(tempfile.mkdtemp(), "none"))
    with pytest.raises(Exception, match="nosuchstore"):
        path_exists(spark, "nosuchstore://bucket/table")
