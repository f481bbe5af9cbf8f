"""Writers: typed vector table and quarantine, phrase table, class-geometry tables, trained model files."""

import os
import tempfile

import pytest

from phrasekit.plans import geometry, vectors


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_vector_tables(spark, tiny):
    out = tempfile.mkdtemp(prefix="vector-tables-")
    found = vectors.load_vectors(spark, tiny, out)
    typed = spark.read.parquet(f"{out}/typed")
    rejected = spark.read.parquet(f"{out}/quarantine")
    raw = spark.read.parquet(os.path.join(tiny, "phrase_embeddings.parquet"))
    assert dict(typed.dtypes)["embedding"] == "array<double>"
    assert found.count() == typed.count() and typed.count() + rejected.count() == raw.count()
    assert rejected.where("reason is null").isEmpty()


def test_class_geometry_tables(spark, tiny):
    out = tempfile.mkdtemp(prefix="geometry-")
    report = geometry.class_geometry_report(spark, tiny, out)
    sil = spark.read.option("header", True).csv(f"{out}/silhouette_by_class").collect()
    values = [float(r["silhouette_mean"]) for r in sil]
    assert values == sorted(values, reverse=True)
    square = spark.read.option("header", True).csv(f"{out}/class_centroid_distances")
    labels = [r["label_a"] for r in square.collect()]
    assert sorted(square.columns[1:]) == sorted(labels) == sorted(r["label"] for r in report.collect())
    assert spark.read.option("header", True).csv(f"{out}/intra_class_distance").count() == len(labels)


def test_single_class_tables(spark, tiny):
    out = tempfile.mkdtemp(prefix="geometry-")
    jobs = {
        "silhouette_by_class": geometry.silhouette_by_class,
        "intra_class_distance": geometry.class_intra_distance,
        "class_centroid_distances": geometry.class_centroid_distances,
    }
    for name, job in jobs.items():
        found = job(spark, tiny, out)
        labels = found.select(found.columns[0] if name != "silhouette_by_class" else "label").distinct().count()
        assert spark.read.option("header", True).csv(f"{out}/{name}").count() == labels
