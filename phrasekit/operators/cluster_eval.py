"""Internal and external measures of a clustering.

Input is an assigned table ``(id, cluster, embedding[, label])``. Per-cluster
statistics are aggregated first (k rows), then joined back or folded in a
single k-element array, so no step holds more than one cluster summary per
cluster, and no measure needs a pair table except the Euclidean cohesion,
which uses the tiled pair sums.

* cohesion: unweighted mean over clusters of the mean distance over distinct
  member pairs (singleton 0.0); NaN with at most one cluster.
* separability: mean distance over pairs of distinct clusters' plain means.
* sse: Euclidean sum of squared distances to the member mean, or the sum of
  squared cosine distances for cosine models.
* Davies-Bouldin (1979) and Calinski-Harabasz (1974), always Euclidean.
* Rand, adjusted Rand (Hubert & Arabie 1985) and NMI with the arithmetic
  mean normaliser, all from the label x cluster contingency table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import cosine_distance, euclidean, vector_mean
from .pairwise import group_distance_sums

NAN = float("nan")


def cluster_means(assigned: DataFrame, dim: int, cluster_col: str = "cluster", vec_col: str = "embedding") -> DataFrame:
    """Per non-empty cluster: member count and plain mean vector."""
    return assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n"), vector_mean(vec_col, dim).alias("mean"))


def _fold_clusters(stats: DataFrame, fields: list[str]) -> DataFrame:
    """Collapse the k per-cluster rows into one row holding a k-element array."""
    return stats.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("cl"))


def _pair_mean(arr: Column, pair_value) -> Column:
    """Mean of pair_value(x, y) over unordered pairs of distinct elements of ``arr``."""
    k = F.size(arr)
    idx = F.sequence(F.lit(0), k - 1)
    total = F.aggregate(
        idx,
        F.lit(0.0),
        lambda acc, i: acc
        + F.aggregate(
            F.filter(idx, lambda j: j > i),
            F.lit(0.0),
            lambda acc2, j: acc2 + pair_value(F.element_at(arr, i + 1), F.element_at(arr, j + 1)),
        ),
    )
    return F.when(k >= 2, total / (k * (k - 1) / 2)).otherwise(F.lit(NAN))


def cohesion(assigned: DataFrame, metric: str, dim: int, cluster_col: str = "cluster", vec_col: str = "embedding",
             id_col: str = "vec_id") -> DataFrame:
    """One row ``cohesion``; ``metric`` is cosine (1 - cos) or euclidean."""
    if metric == "cosine":
        # Mean pair distance from the unit-vector sum S: 1 - (|S|^2 - n) / (n (n - 1)).
        st = group_spreads(assigned, dim, cluster_col, vec_col, spreads=False)
        per_cluster = [0.0 if v["n"] <= 1 else 1.0 - (float(v["su"] @ v["su"]) - v["n"]) / (v["n"] * (v["n"] - 1))
                       for v in st.values()]
        value = float(np.mean(per_cluster)) if len(per_cluster) >= 2 else NAN
        return _one(assigned, "cohesion", value)
    elif metric == "euclidean":
        sums = group_distance_sums(assigned, id_col, cluster_col, vec_col, same_group_only=True)
        sizes = assigned.groupBy(F.col(cluster_col).cast("string").alias("group")).agg(F.count(F.lit(1)).alias("n"))
        per_cluster = sums.groupBy("group").agg(F.sum("dist_sum").alias("total"))
        per = sizes.join(per_cluster, "group", "left").select(
            F.when(F.col("n") > 1, F.col("total") / (F.col("n") * (F.col("n") - 1))).otherwise(F.lit(0.0)).alias("c")
        )
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return per.agg(F.avg("c").alias("c"), F.count(F.lit(1)).alias("k")).select(
        F.when(F.col("k") >= 2, F.col("c")).otherwise(F.lit(NAN)).alias("cohesion")
    )


def _metric_fn(metric: str):
    if metric == "cosine":
        return cosine_distance
    if metric == "euclidean":
        return euclidean
    raise ValueError(f"unknown metric {metric!r}")


def separability(assigned: DataFrame, metric: str, dim: int, cluster_col: str = "cluster",
                 vec_col: str = "embedding") -> DataFrame:
    """One row ``separability``: mean distance between distinct clusters' member means."""
    means = cluster_means(assigned, dim, cluster_col, vec_col)
    folded = _fold_clusters(means, [cluster_col, "mean"])
    fn = _metric_fn(metric)
    return folded.select(_pair_mean(F.col("cl"), lambda x, y: fn(x["mean"], y["mean"])).alias("separability"))


def sse_within(assigned: DataFrame, metric: str, dim: int, cluster_col: str = "cluster",
               vec_col: str = "embedding") -> DataFrame:
    """One row ``sse`` around the members' plain means; NaN with at most one cluster."""
    if metric not in ("cosine", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    st = group_spreads(assigned, dim, cluster_col, vec_col)
    field = "scc" if metric == "cosine" else "sdd"
    value = float(sum(v[field] for v in st.values())) if len(st) >= 2 else NAN
    return _one(assigned, "sse", value)


def composite_index(cohesion_df: DataFrame, separability_df: DataFrame, alpha: float = 0.6) -> DataFrame:
    """One row: cohesion, separability and alpha*cohesion - (1 - alpha)*separability."""
    both = cohesion_df.select("cohesion", separability_df.select("separability").scalar().alias("separability"))
    return both.select(
        "cohesion",
        "separability",
        (F.lit(alpha) * F.col("cohesion") - F.lit(1.0 - alpha) * F.col("separability")).alias("composite"),
    )


def _moments_task(dim: int, means: dict | None, out_schema: pa.Schema):
    """Per task and group: count, sum of x, sum of x/|x| and, given the means,
    sums of |x - mu|, |x - mu|^2 and (1 - cos(x, mu))^2."""

    def run(batches):
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            groups = b.column(0).to_pylist()
            flat = np.asarray(b.column(1).flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            x = flat.reshape(b.num_rows, dim)
            codes, uniq = pd.factorize(pd.Series(groups, dtype=object))
            for j, g in enumerate(uniq):
                rows = x[codes == j]
                xx = np.sqrt(np.einsum("ij,ij->i", rows, rows))
                with np.errstate(divide="ignore", invalid="ignore"):
                    u = np.where(xx[:, None] > 0, rows / xx[:, None], 0.0)
                n, sx, su, sd, sdd, scc = acc.get(g, (0, np.zeros(dim), np.zeros(dim), 0.0, 0.0, 0.0))
                if means is not None:
                    mu = means[g]
                    diff = rows - mu
                    dd = np.einsum("ij,ij->i", diff, diff)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        cos_d = 1.0 - (rows @ mu) / (xx * np.linalg.norm(mu))
                    sd += float(np.sqrt(dd).sum())
                    sdd += float(dd.sum())
                    scc += float((cos_d ** 2).sum())
                acc[g] = (n + len(rows), sx + rows.sum(axis=0), su + u.sum(axis=0), sd, sdd, scc)
        keys = list(acc)
        cols = list(zip(*[acc[g] for g in keys])) if keys else [[] for _ in range(6)]
        yield pa.RecordBatch.from_pydict(
            {"g": keys, "n": list(cols[0]), "sx": [v.tolist() for v in cols[1]], "su": [v.tolist() for v in cols[2]],
             "sd": list(cols[3]), "sdd": list(cols[4]), "scc": list(cols[5])}, schema=out_schema)

    return run


def group_spreads(df: DataFrame, dim: int, group_col: str = "cluster", vec_col: str = "embedding",
                  spreads: bool = True) -> dict:
    """Per non-empty group on the driver: ``n``, ``mean``, ``su`` (sum of unit vectors) and the sums
    ``sd`` = |x - mean|, ``sdd`` = |x - mean|^2, ``scc`` = (1 - cos(x, mean))^2.

    Two passes over the rows, each emitting one partial row per group and
    task (Arrow batches, vectorised); only the per-group summaries (groups
    x d numbers, size-checked) reach the driver. With ``spreads`` False only
    the first pass runs and the three distance sums are 0.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    from ..functions.vectors import MAX_CONSTANT_NUMBERS

    src = df.select(F.col(group_col).alias("g"), F.col(vec_col).cast("array<double>").alias("v"))
    vec = T.ArrayType(T.DoubleType())
    schema = T.StructType([T.StructField("g", src.schema["g"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("sx", vec), T.StructField("su", vec), T.StructField("sd", T.DoubleType()),
                           T.StructField("sdd", T.DoubleType()), T.StructField("scc", T.DoubleType())])
    arrow_schema = to_arrow_schema(schema)

    def combine(means):
        parts = src.mapInArrow(_moments_task(dim, means, arrow_schema), schema)
        rows = parts.groupBy("g").agg(
            F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("sx"))).alias("sx"),
            vector_to_array(Summarizer.sum(array_to_vector("su"))).alias("su"),
            F.sum("sd").alias("sd"), F.sum("sdd").alias("sdd"), F.sum("scc").alias("scc")).collect()
        if len(rows) * dim > MAX_CONSTANT_NUMBERS:
            raise ValueError(f"{len(rows)} groups are too many to summarise on the driver")
        return {r["g"]: r for r in rows}

    first = combine(None)
    means = {g: np.asarray(r["sx"], dtype=np.float64) / r["n"] for g, r in first.items()}
    second = combine(means) if spreads else first
    return {g: {"n": int(r["n"]), "mean": means[g], "su": np.asarray(r["su"], dtype=np.float64),
                "sd": float(r["sd"]), "sdd": float(r["sdd"]), "scc": float(r["scc"])} for g, r in second.items()}


def cluster_spreads(assigned: DataFrame, dim: int, cluster_col: str = "cluster", vec_col: str = "embedding") -> dict:
    """``(n, mean, sum |x - mean|, sum |x - mean|^2)`` per non-empty cluster (see ``group_spreads``)."""
    st = group_spreads(assigned, dim, cluster_col, vec_col)
    return {g: (v["n"], v["mean"], v["sd"], v["sdd"]) for g, v in st.items()}


def _one(assigned: DataFrame, name: str, value: float) -> DataFrame:
    return assigned.sparkSession.createDataFrame([(value,)], f"{name} double")


def davies_bouldin(assigned: DataFrame, dim: int, cluster_col: str = "cluster", vec_col: str = "embedding") -> DataFrame:
    """One row ``davies_bouldin`` with Euclidean distances; a pair of equal means contributes 0."""
    st = cluster_spreads(assigned, dim, cluster_col, vec_col)
    k = len(st)
    if k < 2:
        return _one(assigned, "davies_bouldin", NAN)
    keys = sorted(st)
    s = np.array([st[g][2] / st[g][0] for g in keys])
    mu = np.array([st[g][1] for g in keys])
    if np.all(s == 0):
        return _one(assigned, "davies_bouldin", 0.0)
    m = np.sqrt(((mu[:, None, :] - mu[None, :, :]) ** 2).sum(-1))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(m == 0, 0.0, (s[:, None] + s[None, :]) / m)
    np.fill_diagonal(r, -np.inf)
    return _one(assigned, "davies_bouldin", float(r.max(axis=1).mean()))


def calinski_harabasz(assigned: DataFrame, dim: int, cluster_col: str = "cluster", vec_col: str = "embedding") -> DataFrame:
    """One row ``calinski_harabasz`` = (B/(k-1)) / (W/(n-k)); 1.0 when W = 0; NaN when k < 2 or k >= n."""
    st = cluster_spreads(assigned, dim, cluster_col, vec_col)
    k = len(st)
    n = sum(v[0] for v in st.values())
    if k < 2 or k >= n:
        return _one(assigned, "calinski_harabasz", NAN)
    mu = sum(v[0] * v[1] for v in st.values()) / n
    b = float(sum(v[0] * np.sum((v[1] - mu) ** 2) for v in st.values()))
    w = float(sum(v[3] for v in st.values()))
    if w == 0:
        return _one(assigned, "calinski_harabasz", 1.0)
    return _one(assigned, "calinski_harabasz", (b / (k - 1)) / (w / (n - k)))


def contingency(assigned: DataFrame, label_col: str = "label", cluster_col: str = "cluster") -> DataFrame:
    """Long contingency counts ``(label, cluster, n)`` of present pairs."""
    return assigned.groupBy(label_col, cluster_col).agg(F.count(F.lit(1)).alias("n"))


def external_scores(cont: DataFrame, label_col: str = "label", cluster_col: str = "cluster") -> DataFrame:
    """One row: rand, adjusted_rand, nmi from contingency counts.

    The contingency table has one row per present (label, cluster) pair, so
    it is bounded by labels x clusters, not by the data; it is read back once
    (size-checked) and the three closed forms are evaluated on it.
    """
    from ..functions.vectors import MAX_CONSTANT_NUMBERS

    rows = cont.select(F.col(label_col).alias("a"), F.col(cluster_col).alias("b"), "n").limit(
        MAX_CONSTANT_NUMBERS + 1).collect()
    if len(rows) > MAX_CONSTANT_NUMBERS:
        raise ValueError("contingency table too large for pair-counting scores")
    values = pair_scores([(r["a"], r["b"], int(r["n"])) for r in rows])
    return cont.sparkSession.createDataFrame([values], "rand double, adjusted_rand double, nmi double")


def pair_scores(cells: list[tuple]) -> tuple:
    """Rand, adjusted Rand (Hubert & Arabie 1985) and NMI (arithmetic mean of entropies) of ``(a, b, n)`` cells."""
    if not cells:
        return (NAN, NAN, NAN)
    a_keys = {a: i for i, a in enumerate(sorted({c[0] for c in cells}, key=repr))}
    b_keys = {b: i for i, b in enumerate(sorted({c[1] for c in cells}, key=repr))}
    m = np.zeros((len(a_keys), len(b_keys)))
    for a, b, n in cells:
        m[a_keys[a], b_keys[b]] += n
    n = m.sum()

    def comb2(x):
        return x * (x - 1) / 2

    sum_ij, sum_a, sum_b = comb2(m).sum(), comb2(m.sum(1)).sum(), comb2(m.sum(0)).sum()
    pairs = comb2(n)
    rand = 1.0 if pairs == 0 else (pairs + 2 * sum_ij - sum_a - sum_b) / pairs
    expected = 0.0 if pairs == 0 else sum_a * sum_b / pairs
    denom = (sum_a + sum_b) / 2 - expected
    ari = 1.0 if denom == 0 else (sum_ij - expected) / denom
    pa_, pb = m.sum(1) / n, m.sum(0) / n
    h_a = -float(np.sum(pa_[pa_ > 0] * np.log(pa_[pa_ > 0])))
    h_b = -float(np.sum(pb[pb > 0] * np.log(pb[pb > 0])))
    nz = m > 0
    mi = float(np.sum(m[nz] / n * np.log(n * m[nz] / np.outer(m.sum(1), m.sum(0))[nz])))
    mean_h = (h_a + h_b) / 2
    if h_a == 0 and h_b == 0:
        nmi = 1.0
    elif mean_h <= 0:
        nmi = 0.0
    else:
        nmi = max(mi, 0.0) / mean_h
    return (float(rand), float(ari), float(nmi))


def composition(cont: DataFrame, label_col: str = "label", cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: size, dominant label (ties alphabetical), purity, label count and label map."""
    per = cont.groupBy(cluster_col).agg(
        F.sum("n").alias("size"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(label_col).alias("lab"))).alias("top"),
        F.count(F.lit(1)).cast("int").alias("n_labels"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(label_col), F.col("n"))))).alias("label_counts"),
    )
    return per.select(
        F.col(cluster_col).alias("cluster"),
        "size",
        F.col("top.lab").alias("dominant_label"),
        (-F.col("top.neg_n") / F.col("size")).alias("purity"),
        "n_labels",
        "label_counts",
    )
