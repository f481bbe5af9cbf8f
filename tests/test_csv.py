import tempfile

import pytest
from pyspark.sql import functions as F

from phrasekit.sources.tables import read_csv_table, read_table, write_csv_table
from phrasekit.sources.vectors import load_labelled_vectors, valid_phrase_vectors


@pytest.mark.parametrize("name", ["user_posts", "phrase_embeddings", "cluster_models"])
def test_csv_round_trip_is_exact(spark, odd_dir, name):
    df = read_table(spark, odd_dir, name)
    path = tempfile.mkdtemp(prefix="csv-") + "/" + name
    write_csv_table(df, path)
    back = read_csv_table(spark, path, name)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_strict_loader(spark, odd_dir):
    raw = read_table(spark, odd_dir, "phrase_embeddings")
    with pytest.raises(ValueError, match="vec_id="):
        load_labelled_vectors(raw)
    clean = raw.where(F.col("embedding").isNotNull()).limit(0)
    assert load_labelled_vectors(clean).count() == 0
    good = raw.join(valid_phrase_vectors(raw).select("vec_id"), "vec_id")
    out = load_labelled_vectors(good, null_label="nan")
    assert out.where(F.col("label").isNull()).count() == 0
