"""The corpus pipeline on a few made-up documents: what goes, what stays and what changes."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BASE = " ".join(f"word{i}" for i in range(200))


@pytest.mark.parametrize("labels", [[], [(1, None)], [(99, 1), (98, 0)], [(1, 1), (2, 1)]])
def test_all_documents_stay_without_usable_labels(spark, tmp_path, labels):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "s", 6) for i in range(5)], SCHEMA)
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.warns(UserWarning, match="labels of both kinds"):
        assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 5


def test_stages(spark, tmp_path):
    # Made-up documents; "gorfan mestil" stands for toxic text.
    rows = [(i, f"clean text number {i} about topic{i} and more{i}", i % 4 == 0) for i in range(400)]
    rows = [(i, text + " gorfan mestil zubrok" * bad, bad) for i, text, bad in rows]
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows], "doc_id long, toxic int")
    more = [(1000, BASE), (1001, BASE), (1002, BASE + " end"), (1003, "the password=abcdefgh1 here"), (1004, None), (1005, "")]
    table = [(i, t, "en", "s", len(t or "")) for i, t, *_ in rows + more]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn("id", F.lit("clash"))
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        if number < 3:
            assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    clean = {i for i, _, bad in rows if not bad}
    assert kept[0] == clean | {1000, 1001, 1002, 1003, 1004, 1005}
    assert kept[1] == kept[0] - {1001, 1002}
    assert kept[2] == kept[3] == kept[1]
    secret = spark.read.parquet(f"{tmp_path}/2").where("doc_id = 1003").first()
    assert (secret["text"], secret["n_chars"]) == ("the [assign] here", len("the [assign] here"))
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first() == docs.agg(F.sum("length")).first()


def test_no_documents_and_fewer_columns(spark, tmp_path):
    """Empty tables pass every stage; documents need no columns but their id and text."""
    folder = str(tmp_path)
    none = spark.createDataFrame([], "doc_id long, text string")
    none.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    with pytest.warns(UserWarning, match="no documents with labels"):
        assert corpus_pipeline.run(spark, folder).count() == 0
    assert corpus_pipeline.redact_secrets(spark, none, folder).columns == ["doc_id", "text"]
