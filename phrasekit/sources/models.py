"""Saved cluster models: read, explode to centroids, save as JSON.

A model is one row ``(n_clusters, centroids, inertia, n_iter, distance_metric)``.
A null metric means cosine; any other name than ``cosine`` or ``euclidean``
is an error. A model's centroids are k x d numbers, bounded by the model and
not by the data, so a job may bring one model's centroids to the driver and
embed them in its plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import CLUSTER_MODELS_SCHEMA, read_table

METRICS = ("cosine", "euclidean")

MODEL_JSON_SCHEMA = T.StructType([f for f in CLUSTER_MODELS_SCHEMA.fields if f.name != "model_id"])


def resolve_metric(name: str | None) -> str:
    """Metric name of a model: null means cosine; unknown names raise."""
    if name is None:
        return "cosine"
    if name not in METRICS:
        raise ValueError(f"unknown distance metric {name!r}; expected one of {METRICS}")
    return name


def resolved_metric_column(col: str = "distance_metric"):
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit("cosine"))
        .when(c.isin(*METRICS), c)
        .otherwise(F.raise_error(F.concat(F.lit("unknown distance metric: "), c)))
    )


def centroid_rows(models: DataFrame) -> DataFrame:
    """One row per (model, centroid) with the resolved metric and centroid length."""
    return models.select(
        "model_id",
        F.posexplode("centroids").alias("cluster", "centroid"),
        "n_clusters",
        resolved_metric_column().alias("distance_metric"),
        "inertia",
        "n_iter",
    ).select(
        "model_id",
        F.col("cluster").cast("int").alias("cluster"),
        "centroid",
        F.size("centroid").cast("int").alias("dims"),
        "n_clusters",
        "distance_metric",
        "inertia",
        "n_iter",
    )


@dataclass(frozen=True)
class ClusterModel:
    """One saved model held on the driver: k centroids of d numbers."""

    centroids: list[list[float]]
    metric: str
    inertia: float | None = None
    n_iter: int | None = None
    model_id: int | None = None

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def distance(self) -> str:
        """Assignment distance: 1 - cos for cosine, squared Euclidean otherwise."""
        return "cosine" if self.metric == "cosine" else "sqeuclidean"

    @property
    def pair_distance(self) -> str:
        """Distance for internal measures: 1 - cos for cosine, plain Euclidean otherwise."""
        return "cosine" if self.metric == "cosine" else "euclidean"


def fetch_model(models: DataFrame, model_id: int = 1) -> ClusterModel:
    """Bring one model (k x d numbers) to the driver."""
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model with model_id={model_id}, found {len(rows)}")
    r = rows[0]
    cents = [list(map(float, c)) for c in r["centroids"]]
    if not cents:
        raise ValueError(f"model {model_id} has no centroids")
    return ClusterModel(cents, resolve_metric(r["distance_metric"]), r["inertia"], r["n_iter"], r["model_id"])


def load_model(spark: SparkSession, data_dir: str, model_id: int = 1) -> ClusterModel:
    return fetch_model(read_table(spark, data_dir, "cluster_models"), model_id)


def model_frame(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """The model as a one-row DataFrame with the saved-model fields."""
    row = (model.k, model.centroids, float(model.inertia or 0.0), int(model.n_iter or 0), model.metric)
    return spark.createDataFrame([row], MODEL_JSON_SCHEMA)


def save_model_json(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Save the model as one JSON object with its five fields."""
    model_frame(spark, model).coalesce(1).write.mode("overwrite").json(path)


def read_model_json(spark: SparkSession, path: str) -> ClusterModel:
    """Read a model saved as JSON (one object per file, single or multi-line)."""
    df = spark.read.schema(MODEL_JSON_SCHEMA).option("multiLine", True).json(path)
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one model object at {path}, found {len(rows)}")
    r = rows[0]
    return ClusterModel(
        [list(map(float, c)) for c in r["centroids"]], resolve_metric(r["distance_metric"]), r["inertia"], r["n_iter"]
    )
