"""Rank documents for text queries by the words that they share: exact search in ball trees of sparse vectors.

A document's vector holds, for each term that any query asks for, how much it speaks for the document. A query's score
is the inner product of its term weights with that vector. Each task gathers its documents in blocks and builds a ball
tree over each: nodes with a centre and a radius, cut at the median between two distant documents. For a query no
vector of a node can score more than the centre does plus the length of the query times the radius. So nodes are
searched from the highest bound on until no bound reaches the scores already found, and the best documents of earlier
blocks help to skip those of later ones. Bounds are doubles, rounded up far enough to be safe; scores are whole numbers.

Queries are taken in groups of bounded size, and documents are read once for each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written
from phrasekit.llm.shingles import text_groups, words

BEST = 50
#: Terms of all queries in a group, about; the terms of one query stay together.
GROUP_TERMS = 1 << 20
#: Documents and terms in one ball tree, and documents in a leaf.
BLOCK_ROWS, BLOCK_TERMS, LEAF_ROWS = 1 << 14, 1 << 22, 128
#: Bounds are raised by this part of the numbers that they are made of, far more than rounding can lose.
SAFETY = 1e-9

#: Terms are runs of letters and digits; all characters outside ASCII count as letters.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term in a column of texts, A-Z lower-cased."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin, group in text_groups(texts):
        hashes, starts = words(b"\n".join(group).translate(_PLAIN))
        rows.append(begin + np.searchsorted(np.cumsum([len(text) + 1 for text in group]), starts, "right"))
        found.append(hashes)
    return np.concatenate(rows), np.concatenate(found)


def _query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms (query, term) of all queries."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = terms_of(batch["text"])
            columns = [batch["id"].take(pa.array(rows)), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "term"])

    return queries.where("id is not null").select("id", "text").mapInArrow(terms, "query long, term long").distinct()


def _counted(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, times): all terms of a document, and those of the vocabulary, by place there, with their counts."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = terms_of(batch["text"])
            at = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1)
            hit = known.value[at] == hashes
            pairs, times = np.unique(rows[hit] * len(known.value) + at[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known.value)).astype(np.int32)
            lists = [pairs % len(known.value), times]
            columns = [batch["id"], pa.array(np.bincount(rows, minlength=batch.num_rows), pa.int64())]
            columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(v, pa.int32())) for v in lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return documents.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


class Queries(NamedTuple):
    """Term places and weights of all queries, one after another; ``starts`` says where each begins."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Vectors(NamedTuple):
    """Sparse vectors with at least one number each, in one array; ``starts`` has a last entry for the end."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.ids[rows], starts, self.terms[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner products with a dense vector."""
        return np.add.reduceat(dense[self.terms] * self.values, self.starts[:-1])


class Node(NamedTuple):
    """Upper bounds of all queries' scores, and what the node consists of: two nodes, or the vectors of a leaf."""

    bounds: np.ndarray
    parts: tuple[Node, Node] | Vectors


def ball_tree(vectors: Vectors, queries: Queries, dimension: int, leaf_rows: int = LEAF_ROWS) -> Node:
    """A tree of balls around the vectors, with the bounds of the queries' scores."""
    lengths = np.sqrt(np.add.reduceat(queries.weights.astype(float) ** 2, queries.starts))

    def node(part: Vectors) -> Node:
        centre = np.bincount(part.terms, part.values, dimension) / len(part.ids)
        squares = np.add.reduceat(part.values.astype(float) ** 2, part.starts[:-1])
        own = centre @ centre
        apart = squares - 2 * part.times(centre) + own
        radius = math.sqrt(max(0.0, apart.max()) + SAFETY * (squares.max() + own))
        bounds = np.add.reduceat(queries.weights * centre[queries.terms], queries.starts) + lengths * radius
        bounds = bounds * (1 + SAFETY) + 1
        if len(part.ids) <= leaf_rows:
            return Node(bounds, part)
        one = _dense(part, int(apart.argmax()), dimension)
        other = _dense(part, int((squares - 2 * part.times(one)).argmax()), dimension)
        order = np.argsort(part.times(one - other), kind="stable")
        half = len(order) // 2
        return Node(bounds, (node(part.take(order[:half])), node(part.take(order[half:]))))

    return node(vectors)


def _dense(vectors: Vectors, row: int, dimension: int) -> np.ndarray:
    found, own = np.zeros(dimension), slice(vectors.starts[row], vectors.starts[row + 1])
    found[vectors.terms[own]] = vectors.values[own]
    return found


class Best:
    """The best vectors found so far for each query; of equal scores those with smaller ids."""

    def __init__(self, queries: Queries, dimension: int, best: int):
        self.queries, self.most = queries, best
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        self.weights = np.zeros(dimension, np.int64)

    def search(self, tree: Node) -> int:
        """Add the vectors of a tree; the number of leaves that were scored."""
        scored, ends = 0, [*self.queries.starts[1:], len(self.queries.terms)]
        for query, (start, end) in enumerate(zip(self.queries.starts, ends, strict=True)):
            terms = self.queries.terms[start:end]
            self.weights[terms] = self.queries.weights[start:end]
            scores, ids = self.found[query]
            waiting, turn = [(-tree.bounds[query], 0, tree)], 0
            while waiting:
                bound, _, node = heappop(waiting)
                least = scores[-1] if len(scores) == self.most else 1
                if -bound < least:
                    break
                if isinstance(node.parts, Vectors):
                    scored += 1
                    new = node.parts.times(self.weights)
                    good = np.flatnonzero(new >= least)
                    if len(good):
                        scores, ids = np.concatenate((scores, new[good])), np.concatenate((ids, node.parts.ids[good]))
                        order = np.lexsort((ids, -scores))[: self.most]
                        scores, ids = scores[order], ids[order]
                else:
                    for part in node.parts:
                        turn += 1
                        heappush(waiting, (-part.bounds[query], turn, part))
            self.found[query] = scores, ids
            self.weights[terms] = 0
        return scored


def _vectors(batches: list[pa.RecordBatch], count: int, total: int) -> Vectors:
    """Vectors of the documents that hold any of the terms."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, n = table["id"].to_numpy(), table["n"].to_numpy()
    sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
    terms, times = (table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
    length = np.repeat(50 + 50 * n * count // max(1, total), sizes)
    values = 1_000_000_000 * times // (1000 * times + 20 * length)
    return Vectors(ids[sizes > 0], np.concatenate(([0], np.cumsum(sizes[sizes > 0]))), terms, values)


def _group_search(documents: DataFrame, asked: DataFrame, best: int, block_rows: int, leaf_rows: int) -> DataFrame:
    """The best documents of each task for the queries of a group (query, term): (query, id, score)."""
    asked = asked.toArrow()
    query, term = (asked[name].to_numpy() for name in ("query", "term"))
    vocabulary, places = np.unique(term.astype(np.int64).view(np.uint64), return_inverse=True)
    counted = written(_counted(documents, vocabulary), "term_counts")
    count, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in frequency.tolist()])
    order = np.argsort(query, kind="stable")
    ids, starts = np.unique(query[order], return_index=True)
    queries = Queries(ids, starts, places[order], weights[places[order]])
    handed = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = handed.value
        found, waiting = Best(queries, len(weights), best), []

        def add() -> None:
            vectors = _vectors(waiting, count, total)
            if len(vectors.ids):
                found.search(ball_tree(vectors, queries, len(weights), leaf_rows))
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            terms = sum(len(b["terms"].flatten()) for b in waiting)
            if sum(b.num_rows for b in waiting) >= block_rows or terms >= BLOCK_TERMS:
                add()
        if waiting:
            add()
        for query, (scores, ids) in zip(queries.ids.tolist(), found.found, strict=True):
            columns = [pa.array([query] * len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return counted.select("id", "n", "terms", "times").mapInArrow(search, "query long, id long, score long")


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """The ``best`` documents (id, text) for each of the queries (id, text): (query, rank, id, score).

    With N documents that have terms, of which d hold a term, and L terms in all, a query's term weighs
    w = floor(1000 ln((2N + 2) / (2d + 1))). In a document of n terms, m = 50 + 50 n N div L, a term that occurs f times
    adds w (10^9 f div (1000 f + 20 m)), ``div`` rounding down. Only scores above 0 count; equal ones go by smaller id.

    Null and empty texts have no terms. Queries with the same id are one; documents with the same id are ranked apart.
    Rows without an id are left out, other columns ignored. No queries or no documents give no rows.
    """
    documents = documents.where("id is not null").select("id", "text")
    asked = written(_query_terms(queries), "query_terms")
    groups = max(1, math.ceil(asked.count() / GROUP_TERMS))
    if asked.isEmpty():
        return documents.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    group = F.pmod(F.xxhash64("query"), F.lit(groups))
    found = [_group_search(documents, asked.where(group == i), best, block_rows, leaf_rows) for i in range(groups)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("query", "rank", "id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to see where benchmark texts may have leaked."""
    documents, items = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    found = best_documents(
        documents.select(F.col("doc_id").alias("id"), "text"), items.select(F.col("item_id").alias("id"), "text")
    )
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
