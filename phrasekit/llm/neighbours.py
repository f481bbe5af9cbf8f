"""Approximate nearest neighbours: a hierarchical navigable small-world graph for each shard of the vectors.

Every shard holds a bounded number of vectors and its own graph: layers of ever fewer nodes, each with links to near but
mutually distant neighbours, in flat arrays. A search enters at the top, walks towards the query, and goes through the
lowest layer with a beam of candidates. Each query visits every shard; the best of all shards are its neighbours.

Equal vectors are one node with their smallest ids, so copies neither crowd a node's links nor hide each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written
from phrasekit.llm.vectors import matrix, usable

#: Vectors in a shard, about; links of a node in upper layers (twice as many in the lowest); candidates for its links.
SHARD_ROWS, LINKS, CANDIDATES = 8192, 16, 64
#: Width of the search beam, and nodes of it that are followed at once.
BEAM, STEPS = 160, 4
QUERY_ROWS = 65_536

INDEX = "dims int, shard int, layers array<int>, vectors binary, links array<binary>, ids array<array<long>>"


def squared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((one * one).sum(-1)[:, None] + (other * other).sum(-1) - 2 * one @ other.T, 0)


def diverse(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` candidates for each node, nearest first, none nearer to one already taken than to the node.

    Candidates are sorted by distance; -1 stands for none. Places left over go to the nearest of those turned down.
    """
    near = vectors[np.maximum(candidates, 0)]
    own = ((near - vectors[nodes][:, None]) ** 2).sum(-1)
    norms = (near * near).sum(-1)
    between = norms[:, :, None] + norms[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    taken = np.zeros(candidates.shape, bool)
    for place in range(candidates.shape[1]):
        hidden = (taken & (between[:, place] < own[:, place, None])).any(axis=1)
        taken[:, place] = ~hidden & (candidates[:, place] >= 0) & (taken.sum(axis=1) < most)
    order = np.argsort(np.where(taken, 0, np.where(candidates >= 0, 1, 2)), axis=1, kind="stable")
    return np.take_along_axis(candidates, order, axis=1)[:, :most]


def link_layer(vectors: np.ndarray, most: int) -> np.ndarray:
    """Links of one layer as an array of nodes x ``most``, filled with -1, in both directions where there is room."""
    count, wanted = len(vectors), min(CANDIDATES, len(vectors) - 1)
    links = np.full((count, most), -1, np.int32)
    if wanted < 1:
        return links
    block = 512
    for start in range(0, count, block):
        nodes = np.arange(start, min(start + block, count))
        apart = squared(vectors[nodes], vectors)
        apart[np.arange(len(nodes)), nodes] = np.inf
        near = np.argpartition(apart, wanted - 1, axis=1)[:, :wanted]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(apart, near, 1), axis=1), 1)
        chosen = diverse(vectors, nodes, near, most // 2)
        links[nodes, : chosen.shape[1]] = chosen
    # Back links, nearest first, fill the other half.
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(-1), target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    half = most - most // 2
    links[target[rank < half], most // 2 + rank[rank < half]] = source[rank < half]
    return links


class Graph:
    """A searchable graph over the rows of a matrix; rows are shuffled already, so the first of them form the upper layers."""

    def __init__(self, vectors: np.ndarray, layers: list[int], links: list[np.ndarray]):
        self.vectors, self.layers, self.links = vectors, layers, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        layers = [len(vectors)]
        while layers[-1] > 2 * LINKS:
            layers.append(layers[-1] // LINKS)
        links = [link_layer(vectors[:count], LINKS * (1 + (layer == 0))) for layer, count in enumerate(layers)]
        return cls(vectors, layers, links)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """About the ``beam`` nearest nodes of each query, nearest first, -1 where there are fewer."""
        found = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.layers) - 1, -1, -1):
            found = self._walk(queries, layer, found, beam if layer == 0 else 8)
        return found

    def _walk(self, queries: np.ndarray, layer: int, entries: np.ndarray, beam: int) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), self.layers[layer] + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        nodes = np.full((len(queries), beam), -1)
        apart, open_ = np.full(nodes.shape, np.inf, np.float32), np.zeros(nodes.shape, bool)
        fresh = entries
        while True:
            fresh = np.where(seen[rows, fresh], -1, fresh)
            seen[rows, fresh] = True
            near = ((self.vectors[fresh] - queries[:, None]) ** 2).sum(-1)
            near[fresh < 0] = np.inf
            nodes, apart = np.hstack((nodes, fresh)), np.hstack((apart, near))
            open_ = np.hstack((open_, fresh >= 0))
            order = np.argsort(apart, axis=1, kind="stable")[:, :beam]
            nodes, apart, open_ = (np.take_along_axis(a, order, 1) for a in (nodes, apart, open_))
            if not open_.any():
                return nodes
            next_ = np.argsort(~open_, axis=1, kind="stable")[:, :STEPS]
            follow = np.where(np.take_along_axis(open_, next_, 1), np.take_along_axis(nodes, next_, 1), -1)
            np.put_along_axis(open_, next_, False, 1)
            fresh = np.where(follow[:, :, None] >= 0, self.links[layer][follow], -1).reshape(len(queries), -1)
            fresh = _once(fresh)


def _once(nodes: np.ndarray) -> np.ndarray:
    """The same nodes sorted within each row, repeated ones replaced by -1."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def build_index(vectors: DataFrame, nearest: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over vectors (id, vector), one row for each shard, as ``INDEX``; vectors without a direction are left out.

    Of equal vectors the ``nearest`` + 1 smallest ids are kept: enough to answer any query for ``nearest`` others.
    """
    vectors = vectors.where(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", "vector")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = vectors.withColumn("n", first).where(F.col("n") <= nearest + 1)
    nodes = written(nodes.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    nodes = nodes.withColumn("dims", F.size("vector"))
    shards = nodes.groupBy("dims").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.col("shards")).cast("int")
    nodes = nodes.join(F.broadcast(shards), "dims").withColumn("shard", shard)  # a row for each length of vectors

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.random.default_rng(0).permutation(rows.num_rows))
        dims = rows["dims"][0].as_py()
        vectors = matrix(rows["vector"], dims)
        graph = Graph.build(vectors.astype(np.float32))
        return pa.table(
            {
                "dims": pa.array([dims], pa.int32()),
                "shard": pa.array([rows["shard"][0].as_py()], pa.int32()),
                "layers": pa.array([graph.layers], pa.list_(pa.int32())),
                "vectors": [vectors.tobytes()],
                "links": [[links.tobytes() for links in graph.links]],
                "ids": pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    return written(nodes.select("dims", "shard", "vector", "ids").groupBy("dims", "shard").applyInArrow(build, INDEX), "index")


def search_index(index: DataFrame, queries: DataFrame, nearest: int = 10) -> DataFrame:
    """The nearest vectors of each query (id, vector): (query_id, rank, vec_id, score), by Euclidean distance.

    A query's own id is not among its neighbours. Ties go to the smaller id. Queries without a direction have none, and
    only vectors of a query's length can be near it.
    """
    queries = queries.where(usable(F.col("vector")) & F.col("id").isNotNull())
    queries = queries.select("id", "vector", F.size("vector").alias("dims"))
    parts = math.ceil(max(1, queries.count()) / QUERY_ROWS)
    spread = index.select("dims", "shard").toDF("dims", "shard")
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).join(spread, "dims")
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if graph.num_rows and asked.num_rows:
            row = {name: graph[name][0].as_py() for name in ("dims", "layers", "vectors", "links", "ids")}
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            links = [np.frombuffer(b, np.int32).reshape(n, -1) for b, n in zip(row["links"], row["layers"], strict=True)]
            shard = Graph(vectors.astype(np.float32), row["layers"], links)
            for start in range(0, asked.num_rows, 256):
                part = asked.slice(start, 256)
                exact = matrix(part["vector"], row["dims"])
                near = shard.search(exact.astype(np.float32))[:, : 2 * nearest + 2]
                for query, vector, nodes in zip(part["id"].to_pylist(), exact, near, strict=True):
                    nodes = nodes[nodes >= 0]
                    scores = np.sqrt(((vectors[nodes] - vector) ** 2).sum(-1))
                    ids = [row["ids"][node] for node in nodes]
                    hits = sorted((s, i) for s, own in zip(scores.tolist(), ids, strict=True) for i in own if i != query)
                    for score, other in hits[:nearest]:
                        found["query_id"].append(query)
                        found["vec_id"].append(other)
                        found["score"].append(score)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(found.items(), kinds, strict=True)})

    keys = ["dims", "shard", "part"]
    hits = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search_index(build_index(vectors), vectors.where("id % 100 = 0"))
