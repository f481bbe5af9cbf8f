"""Compare a saved model's clusters with reference clusterings of the same vectors.

* external_kmeans_compare: Spark ML k-means with the model's k from ten
  seeded random starts (``k-means||`` seeding); the start with the lowest
  training cost is kept.
* hierarchical_compare: Ward's merging hierarchy cut at the model's k. For a
  cosine model it merges unit vectors, whose squared distance is twice their
  cosine distance.

Both score agreement with the model's assignment by Rand, adjusted Rand and
NMI on the cluster x cluster contingency table (k x k rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import unit
from ..operators import cluster_eval as ce
from ..operators.ward import ward_clusters
from ..session import materialized
from .clustering import DEFAULT_MODEL, assigned_vectors, model_of


def _features(a: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return a.select("vec_id", "cluster", array_to_vector("embedding").alias("features"))


def _scores(pred: DataFrame, method: str, k: int, detail: str) -> DataFrame:
    cont = ce.contingency(pred.select(F.col("cluster").cast("string").alias("label"),
                                      F.col("reference").alias("cluster")))
    ext = ce.external_scores(cont)
    return ext.select(F.lit(method).alias("method"), F.lit(k).alias("k"), F.lit(detail).alias("detail"),
                      "rand", "adjusted_rand", "nmi")


def external_kmeans_compare(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                            starts: int = 10, seed: int = 42) -> DataFrame:
    """Agreement of the model's clusters with the best of ten seeded Spark ML k-means runs."""
    from pyspark.ml.clustering import KMeans

    model = model_of(spark, data_dir, model_id)
    feats = _features(materialized(assigned_vectors(spark, data_dir, model, ["vec_id", "embedding"]), "assigned"))
    measure = "cosine" if model.metric == "cosine" else "euclidean"
    best = None
    for s in range(starts):
        fitted = KMeans(k=model.k, seed=seed + s, distanceMeasure=measure, maxIter=100,
                        predictionCol="reference").fit(feats)
        cost = fitted.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, fitted, seed + s)
    pred = best[1].transform(feats)
    return _scores(pred, "kmeans", model.k, f"seed={best[2]} cost={best[0]:.6g} measure={measure}")


def hierarchical_compare(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                         seed: int = 42) -> DataFrame:
    """Agreement of the model's clusters with Ward's merging hierarchy cut at the same k."""
    model = model_of(spark, data_dir, model_id)
    rows = assigned_vectors(spark, data_dir, model, ["vec_id", "embedding"])
    if model.metric == "cosine":
        rows = rows.withColumn("embedding", unit(F.col("embedding")))
    found = ward_clusters(rows, [model.k], ["vec_id", "cluster"], seed=seed)
    return _scores(found.withColumn("reference", F.col("clusters")[0]), "ward", model.k, f"measure={model.metric}")
