"""Silhouette values (Rousseeuw 1987) for a grouping of vectors.

For row i in group A: a = mean distance to the other members of A,
b = smallest mean distance to the members of another group,
s = (b - a) / max(a, b); s = 0 in a singleton group and when a = b = 0.

Cosine distance is linear in the unit vectors, so mean distances follow
from per-group sums of unit vectors: two batch-wise passes, O(n k d) in
total. Euclidean distance has no such form and uses
the tiled all-pairs sums of ``pairwise``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import MAX_CONSTANT_NUMBERS
from .assign import vector_matrix
from .pairwise import group_distance_sums


def _silhouette_from_ab(a, b, own_n):
    top = F.greatest(a, b)
    return (
        F.when(own_n <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(0.0))
        .when(top == 0, F.lit(0.0))
        .otherwise((b - a) / top)
    )


def _unit_rows(x: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(x, axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        return x / n


def cosine_silhouettes(u: np.ndarray, own: np.ndarray, counts: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """a, b and s of unit vectors in the groups ``own``, from each group's size and sum of unit vectors."""
    dots, at, own_n = u @ total.T, np.arange(len(own)), counts[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(own_n > 1, 1.0 - (dots[at, own] - 1.0) / (own_n - 1.0), np.nan)
        mean_other = np.where(counts > 0, 1.0 - dots / counts, np.inf)
    mean_other[at, own] = np.inf
    b = mean_other.min(axis=1)
    b = np.where(np.isinf(b), np.nan, b)
    top = np.maximum(a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        return a, b, np.where((own_n <= 1) | np.isnan(b) | (top == 0), 0.0, (b - a) / top)


def cosine_silhouette_values(df: DataFrame, id_col: str, group_col: str, vec_col: str, dim: int) -> DataFrame:
    """Per-row cosine silhouette: ``(id, group, a, b, s)`` by the closed form.

    With unit vectors u, the mean cosine distance from a row to a group G is
    ``1 - u . S_G / |G|`` (own group: ``1 - (u . S_G - 1) / (|G| - 1)``),
    S_G the group's sum of unit vectors. One pass sums unit vectors per
    group (each task emits one partial per group, Arrow batches); a second
    pass gives every row its k dot products with one matrix product. Work is
    linear in the rows; only k x d numbers reach the driver.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    src = df.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"),
                    F.col(vec_col).cast("array<double>").alias("v"))
    gtype = src.schema["group"].dataType
    part_schema = T.StructType([T.StructField("group", gtype), T.StructField("n", T.LongType()),
                                T.StructField("su", T.ArrayType(T.DoubleType()))])

    def sums(batches):
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            g = b.column(1).to_pylist()
            u = _unit_rows(vector_matrix(b.column(2), dim))
            codes, uniq = pd.factorize(pd.Series(g, dtype=object))
            for j, key in enumerate(uniq):
                rows = u[codes == j]
                n, tot = acc.get(key, (0, np.zeros(dim)))
                acc[key] = (n + len(rows), tot + rows.sum(axis=0))
        keys = list(acc)
        yield pa.RecordBatch.from_pydict(
            {"group": keys, "n": [acc[k][0] for k in keys], "su": [acc[k][1].tolist() for k in keys]},
            schema=_arrow_schema(part_schema))

    rows = (
        src.mapInArrow(sums, part_schema)
        .groupBy("group")
        .agg(F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("su"))).alias("su"))
        .collect()
    )
    if len(rows) * dim > MAX_CONSTANT_NUMBERS:
        raise ValueError("too many groups for the closed-form cosine silhouette")
    keys = [r["group"] for r in rows]
    counts = np.array([float(r["n"]) for r in rows])
    total = np.array([r["su"] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    pos = {k: i for i, k in enumerate(keys)}
    out_schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("group", gtype),
                               T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()),
                               T.StructField("s", T.DoubleType())])

    def values(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            own = np.array([pos[g] for g in b.column(1).to_pylist()])
            u = _unit_rows(vector_matrix(b.column(2), dim))
            a, b_out, sv = cosine_silhouettes(u, own, counts, total)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(a, from_pandas=True), pa.array(b_out, from_pandas=True),
                 pa.array(sv)], schema=_arrow_schema(out_schema))

    return src.mapInArrow(values, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def euclidean_silhouette_values(df: DataFrame, id_col: str, group_col: str, vec_col: str) -> DataFrame:
    """Per-row Euclidean silhouette: ``(id, group, a, b, s)`` from tiled pair sums."""
    sums = group_distance_sums(df, id_col, group_col, vec_col)
    mean = F.col("dist_sum") / F.col("n")
    per_row = sums.groupBy("id", "group").agg(
        F.max(F.when(F.col("group") == F.col("other_group"), mean)).alias("a"),
        F.min(F.when(F.col("group") != F.col("other_group"), mean)).alias("b"),
        F.max(F.when(F.col("group") == F.col("other_group"), F.col("n"))).alias("own_others"),
    )
    own_n = F.coalesce(F.col("own_others"), F.lit(0)) + 1
    return per_row.select(
        F.col("id"),
        F.col("group"),
        "a",
        "b",
        _silhouette_from_ab(F.col("a"), F.col("b"), own_n).alias("s"),
    )


def silhouette_values(df: DataFrame, id_col: str, group_col: str, vec_col: str, metric: str, dim: int) -> DataFrame:
    """Per-row silhouette with ``metric`` cosine (1 - cos) or euclidean."""
    if metric == "cosine":
        return cosine_silhouette_values(df, id_col, group_col, vec_col, dim)
    if metric == "euclidean":
        return euclidean_silhouette_values(df, id_col, group_col, vec_col)
    raise ValueError(f"unknown silhouette metric {metric!r}")


def mean_silhouette(values: DataFrame, single: bool = False) -> DataFrame:
    """One row: mean of s, rows and groups; NaN when fewer than 2 groups.

    So it is when every row is a group of its own, unless ``single`` asks for their mean, 0.
    """
    agg = values.agg(
        F.avg("s").alias("mean_s"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("group").alias("groups"),
    )
    ok = (F.col("groups") >= 2) & (F.lit(single) | (F.col("groups") < F.col("rows")))
    return agg.select(
        F.when(ok, F.col("mean_s")).otherwise(F.lit(float("nan"))).alias("silhouette"),
        F.col("rows"),
        F.col("groups"),
    )
