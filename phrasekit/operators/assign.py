"""Nearest-centroid assignment against a model held on the driver.

A model is k x d numbers, bounded by the model and not by the data. Every
task assigns its rows Arrow batch by Arrow batch with one matrix product
against the k centroids (``mapInArrow``), appending the nearest centroid's
0-based index (lowest on ties) and its distance to the batch: a narrow
projection next to the scan, with no join and no shuffle. Distances are
``1 - cos`` for cosine models and squared Euclidean otherwise; a zero
centroid has no cosine distance and is never nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.models import ClusterModel


def vector_matrix(col: pa.Array, dim: int) -> np.ndarray:
    """An Arrow list<double> column of ``dim``-long vectors as an n x dim float64 matrix."""
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(len(col), dim)


def distance_matrix(x: np.ndarray, centroids: np.ndarray, metric: str) -> np.ndarray:
    """n x k distances: ``cosine`` (1 - cos) or ``sqeuclidean``; undefined entries are +inf."""
    xx = np.einsum("ij,ij->i", x, x)
    if metric == "cosine":
        cn = np.linalg.norm(centroids, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            d = 1.0 - (x @ (centroids / cn[:, None]).T) / np.sqrt(xx)[:, None]
    elif metric == "sqeuclidean":
        cc = np.einsum("ij,ij->i", centroids, centroids)
        d = np.maximum(xx[:, None] - 2.0 * (x @ centroids.T) + cc[None, :], 0.0)
    else:
        raise ValueError(f"unknown assignment metric {metric!r}")
    return np.where(np.isnan(d), np.inf, d)


#: Distances that a task holds at once.
DISTANCES = 1 << 20


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest centroid, lowest on ties, and its distance; with many centroids, few rows at a time."""
    nearest, distances = np.empty(len(x), np.int32), np.empty(len(x))
    step = max(1, DISTANCES // len(centroids))
    for first in range(0, len(x), step):
        d = distance_matrix(x[first : first + step], centroids, metric)
        own = nearest[first : first + step] = np.argmin(d, axis=1)
        distances[first : first + step] = d[np.arange(len(d)), own]
    return nearest, distances


def assign(
    df: DataFrame,
    model: ClusterModel,
    vec_col: str = "embedding",
    cluster_col: str = "cluster",
    distance_col: str | None = "distance",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the nearest centroid's 0-based index (lowest on ties) and its distance.

    ``vec_col`` holds non-null vectors of the model's dimension. Existing
    columns named ``cluster_col`` or ``distance_col`` are replaced. Only the
    columns in ``keep`` (default: all) are read and returned besides; vectors
    are returned only if named there.
    """
    cents = np.asarray(model.centroids, dtype=np.float64)
    dim, metric = cents.shape[1], model.distance
    added = [c for c in (cluster_col, distance_col) if c]
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    vectors = F.col(vec_col).cast("array<double>")
    src = df.select(vectors.alias("__vector"), *[c for c in kept if c != vec_col])
    fields = [T.StructField(c, T.ArrayType(T.DoubleType()) if c == vec_col else src.schema[c].dataType) for c in kept]
    fields.append(T.StructField(cluster_col, T.IntegerType()))
    if distance_col:
        fields.append(T.StructField(distance_col, T.DoubleType()))

    def run(batches):
        for b in batches:
            nearest, distances = nearest_centroids(vector_matrix(b.column(0), dim), cents, metric)
            arrays = [b.column("__vector" if c == vec_col else c) for c in kept] + [pa.array(nearest)]
            if distance_col:
                arrays.append(pa.array(distances))
            yield pa.RecordBatch.from_arrays(arrays, names=kept + added)

    return src.mapInArrow(run, T.StructType(fields))


def centroid_distance_table(df: DataFrame, model: ClusterModel, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """One row per (row, centroid) with the distance and its rank among the row's k distances.

    Rank 1 is the smallest distance; ties rank the lower cluster first. Each
    task ranks its own rows' k distances, so no window or shuffle is needed.
    """
    cents = np.asarray(model.centroids, dtype=np.float64)
    k, dim, metric = cents.shape[0], cents.shape[1], model.distance
    src = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("v"))
    out_schema = pa.schema([(id_col, pa.int64()), ("cluster", pa.int32()), ("distance", pa.float64()),
                            ("rank", pa.int32())])

    def run(batches):
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            d = distance_matrix(vector_matrix(b.column(1), dim), cents, metric)
            order = np.argsort(d, axis=1, kind="stable")
            rank = np.empty_like(order)
            np.put_along_axis(rank, order, np.arange(1, k + 1)[None, :].repeat(n, axis=0), axis=1)
            ids = b.column(0).to_numpy(zero_copy_only=False)
            shown = np.where(np.isinf(d), np.nan, d)
            yield pa.RecordBatch.from_pydict(
                {id_col: np.repeat(ids, k), "cluster": np.tile(np.arange(k, dtype=np.int32), n),
                 "distance": shown.reshape(-1), "rank": rank.reshape(-1).astype(np.int32)}, schema=out_schema)

    return src.mapInArrow(run, f"{id_col} bigint, cluster int, distance double, rank int")


def model_partition_summary(df: DataFrame, models: list[tuple[int, ClusterModel]], vec_col: str = "embedding") -> DataFrame:
    """Per (model, cluster): members and summed assignment distance, for many models in one pass.

    Every task assigns its rows under each model and emits only per-(model,
    cluster) partial counts and sums; a small aggregate combines them.
    """
    mats = [(mid, np.asarray(m.centroids, dtype=np.float64), m.distance) for mid, m in models]
    dim = mats[0][1].shape[1] if mats else 1
    schema = pa.schema([("model_id", pa.int64()), ("cluster", pa.int32()), ("size", pa.int64()), ("dist", pa.float64())])

    def run(batches):
        acc = {mid: (np.zeros(len(c)), np.zeros(len(c))) for mid, c, _ in mats}
        for b in batches:
            if b.num_rows == 0:
                continue
            x = vector_matrix(b.column(0), dim) if mats else None
            for mid, c, metric in mats:
                d = distance_matrix(x, c, metric)
                a = np.argmin(d, axis=1)
                np.add.at(acc[mid][0], a, 1.0)
                np.add.at(acc[mid][1], a, d[np.arange(len(a)), a])
        rows = [(mid, c, int(n[c]), float(s[c])) for mid, (n, s) in acc.items() for c in range(len(n)) if n[c] > 0]
        yield pa.RecordBatch.from_pydict(
            {"model_id": [r[0] for r in rows], "cluster": [r[1] for r in rows], "size": [r[2] for r in rows],
             "dist": [r[3] for r in rows]}, schema=schema)

    parts = df.select(F.col(vec_col).cast("array<double>")).mapInArrow(
        run, "model_id bigint, cluster int, size bigint, dist double")
    return parts.groupBy("model_id", "cluster").agg(F.sum("size").alias("size"), F.sum("dist").alias("dist"))
