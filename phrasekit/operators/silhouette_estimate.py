"""Mean Euclidean silhouette from a sample of rows, with a bound on its error.

The silhouette of each sampled row is exact: one pass adds up its distances to
all rows, group by group. Only the mean over the rows is estimated, so the work
grows with the rows, not with their pairs. The bound is the empirical Bernstein
inequality for draws without replacement (Bardenet and Maillard 2015).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .assign import distance_matrix, vector_matrix

#: Rows compared with the sample at once.
TILE = 256


def distance_sums(df: DataFrame, points: np.ndarray, group_col: str, vec_col: str) -> dict:
    """Per group: its rows, and the sum of their distances to each point. The driver gets groups x points numbers."""
    shared = df.sparkSession.sparkContext.broadcast(points)

    def run(batches):
        counts, sums = {}, {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            groups, of = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
            x, total = vector_matrix(batch.column(1), shared.value.shape[1]), np.zeros((len(groups), len(shared.value)))
            for at in range(0, len(x), TILE):
                member = np.arange(len(groups))[:, None] == of[None, at : at + TILE]
                total += member.astype(float) @ np.sqrt(distance_matrix(x[at : at + TILE], shared.value, "sqeuclidean"))
            for n, group in enumerate(groups):
                counts[group] = counts.get(group, 0) + int((of == n).sum())
                sums[group] = sums.get(group, 0.0) + total[n]
        columns = {"group": list(counts), "n": list(counts.values()), "sums": [sums[g].tolist() for g in counts]}
        yield pa.RecordBatch.from_pydict(columns, schema=schema)

    rows = df.select(F.col(group_col).cast("string"), F.col(vec_col).cast("array<double>"))
    schema = pa.schema([("group", pa.string()), ("n", pa.int64()), ("sums", pa.list_(pa.float64()))])
    parts = rows.mapInArrow(run, "group string, n long, sums array<double>").groupBy("group")
    found = parts.agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("sums")).alias("sums"))
    found = found.select("group", "n", vector_to_array("sums").alias("sums")).collect()
    return {row["group"]: (row["n"], np.array(row["sums"])) for row in found}


def silhouettes(own: list, sums: dict) -> np.ndarray:
    """Silhouette of each point from its distance sums; 0 for a group of one row."""
    groups = list(sums)
    at = np.array([groups.index(group) for group in own])
    sizes, totals = np.array([sums[g][0] for g in groups]), np.array([sums[g][1] for g in groups])
    points = np.arange(len(own))
    inside = totals[at, points] / np.maximum(sizes[at] - 1, 1)
    means = totals / sizes[:, None]
    means[at, points] = np.inf
    outside, top = means.min(axis=0), np.maximum(inside, means.min(axis=0))
    return np.where((sizes[at] > 1) & (top > 0), (outside - inside) / np.where(top > 0, top, 1), 0.0)


def estimate(df: DataFrame, sample: DataFrame, group_col: str, vec_col: str, chance: float = 0.05) -> tuple:
    """``(silhouette, error_bound, rows, scored_rows)``; the error exceeds the bound with less than the given chance.

    ``sample`` holds rows drawn from ``df`` without replacement, few enough for the driver. With all rows in it the
    value is exact and the bound 0. Both are NaN with fewer than two groups, or if every row is its own group.
    """
    scored = sample.select(F.col(group_col).cast("string").alias("group"), F.col(vec_col).alias("vector")).collect()
    if not scored:
        return math.nan, math.nan, 0, 0
    sums = distance_sums(df, np.array([row["vector"] for row in scored], dtype=float), group_col, vec_col)
    rows = sum(n for n, _ in sums.values())
    if not 2 <= len(sums) < rows:
        return math.nan, math.nan, rows, len(scored)
    values, evidence = silhouettes([row["group"] for row in scored], sums), math.log(10 / chance) / len(scored)
    bound = float(values.std()) * math.sqrt(2 * evidence) + 2 * (7 / 3 + 3 / math.sqrt(2)) * evidence
    return float(values.mean()), 0.0 if len(scored) == rows else bound, rows, len(scored)
