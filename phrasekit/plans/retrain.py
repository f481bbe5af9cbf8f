"""Retrain a saved cluster model with newly arrived phrases, its cluster numbers kept meaningful."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import PHRASE_DIM
from ..operators import kmeans as km
from ..operators.assign import assign
from ..session import materialized, new_work_path
from ..sources.models import ClusterModel, save_model_json
from .clustering import DEFAULT_MODEL, model_of
from .neighbors import candidates_of, queries_of


def best_matching(gains: np.ndarray) -> list[int]:
    """The column for each row of a square table, each used once, with the largest possible sum.

    Rows get columns one by one; a row that finds its column taken hands the change on along the cheapest chain, by
    prices of rows and columns.
    """
    size, costs = len(gains), gains.max(initial=0) - gains
    row_price, column_price = np.zeros(size), np.zeros(size + 1)
    taken = np.full(size + 1, -1)  # the row of each column; the last column is the row being placed
    for row in range(size):
        taken[size], column = row, size
        least, before, done = np.full(size, np.inf), np.full(size, size), np.zeros(size + 1, bool)
        while taken[column] >= 0:
            done[column] = True
            over = costs[taken[column]] - row_price[taken[column]] - column_price[:size]
            closer = ~done[:size] & (over < least)
            least[closer], before[closer] = over[closer], column
            nearest = int(np.where(done[:size], np.inf, least).argmin())
            step = least[nearest]
            row_price[taken[done]] += step
            column_price[done] -= step
            least[~done[:size]] -= step
            column = nearest
        while column != size:
            taken[column] = taken[before[column]]
            column = int(before[column])
    found = np.empty(size, int)
    found[taken[:size]] = np.arange(size)
    return found.tolist()


def retrain_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL, seed: int = 42,
                  out_dir: str | None = None) -> DataFrame:
    """A new model over known and new phrases, started from the old one: ``(cluster, centroid, rows_before, rows_after, stayed)``.

    New clusters take the old numbers in the way that lets most rows keep theirs. The model is saved as JSON in
    ``out_dir``, by default a new work folder.
    """
    old = model_of(spark, data_dir, model_id)
    known = candidates_of(spark, data_dir).select("vec_id", "embedding")
    new = queries_of(spark, data_dir).select((-1 - F.col("query_id")).alias("vec_id"), "embedding")
    rows = materialized(known.union(new), "all_phrases")
    fitted = km.fit(rows, old.k, old.metric, 100, 1e-4, seed, PHRASE_DIM, init=old.centroids, check=False)
    placed = assign(rows, old, cluster_col="old", distance_col="away", keep=["embedding"])
    placed = assign(placed, ClusterModel(fitted.centroids, old.metric), cluster_col="new", keep=["old"])
    cells = placed.groupBy("old", "new").agg(F.count("*").alias("n"), F.sum("distance").alias("away")).collect()
    counts = np.zeros((old.k, old.k), np.int64)
    for cell in cells:  # a row for each two clusters that share rows
        counts[cell["old"], cell["new"]] = cell["n"]
    taken = best_matching(counts)
    centroids = [list(map(float, fitted.centroids[new])) for new in taken]
    model = ClusterModel(centroids, old.metric, float(sum(cell["away"] for cell in cells)), fitted.n_iter)
    save_model_json(spark, model, out_dir or new_work_path(spark, "retrained-model"))
    table = [
        (c, centroids[c], int(counts[c].sum()), int(counts[:, new].sum()), int(counts[c, new])) for c, new in enumerate(taken)
    ]
    return spark.createDataFrame(table, "cluster int, centroid array<double>, rows_before long, rows_after long, stayed long")
