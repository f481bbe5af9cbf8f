"""Find all pairs of vectors with high cosine similarity, by an epsilon grid order join.

Unit vectors are similar if they lie within a small distance. They are projected on a few principal axes, which never
moves them apart, and sorted by grid cells along these axes. The sorted sequence is cut into segments. Two segments are
joined only if their cells touch along the first axis and their bounding boxes are near enough; the join halves them
again and again and skips parts whose boxes are too far apart. Only the smallest parts are compared in full.

Equal vectors are one row with a weight. A join returns counts and group names, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasekit.llm.common import components, read, written
from phrasekit.llm.vectors import matrix, units, usable

#: Vectors that the principal axes are taken from, at most. Any axes give right results; good ones skip more.
AXES_ROWS, AXES = 10_000, 6
SEGMENT, LEAF = 2048, 128


def principal_axes(vectors: np.ndarray, count: int = AXES) -> np.ndarray:
    """Directions of largest variance, as columns."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


class Sequence:
    """Vectors of one segment in grid order, with weights and places on the axes."""

    def __init__(self, rows: pa.Table, axes: np.ndarray, reach: float):
        vectors = units(matrix(rows["vector"], len(axes)))
        places = vectors @ axes
        order = np.lexsort(np.floor(places / reach).T[::-1])
        self.ids, self.weights = rows["id"].to_numpy()[order], rows["weight"].to_numpy()[order]
        self.units, self.places = vectors[order], places[order]


def gap(one: np.ndarray, other: np.ndarray) -> float:
    """Distance between the bounding boxes of two sets of places."""
    between = np.maximum(one.min(0) - other.max(0), other.min(0) - one.max(0))
    return float(np.linalg.norm(np.maximum(between, 0)))


def connected(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (row, column) that connect all that the true cells of a matrix connect, a few for each row and column."""
    lines = np.flatnonzero(near.any(axis=1))
    names, before = np.where(near.any(axis=1), np.arange(len(near)), len(near)), None
    while before is None or (names != before).any():
        before = names
        columns = np.where(near, names[:, None], len(near)).min(axis=0)
        names = np.minimum(names, np.where(near, columns, len(near)).min(axis=1))
    first = near.argmax(axis=1)
    yield from ((row, first[row]) for row in lines)
    yield from ((near[:, column].argmax(), column) for column in np.flatnonzero(near.any(axis=0)))
    yield from ((names[row], first[row]) for row in lines if names[row] != row)


def join(one: Sequence, other: Sequence, least: float, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two sequences, or within one if they are the same: (ids, weight linked to, smallest id in reach)."""
    same = one is other
    shift = 0 if same else len(one.ids)
    ids = one.ids if same else np.concatenate((one.ids, other.ids))
    linked, parents = np.zeros(len(ids), np.int64), list(range(len(ids)))

    def root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def compare(a: slice, b: slice) -> None:
        near = one.units[a] @ other.units[b].T >= least
        if same and a == b:
            np.fill_diagonal(near, False)
        if near.any():
            linked[a] += near @ other.weights[b]
            if not same or a != b:
                linked[b.start + shift : b.stop + shift] += one.weights[a] @ near
            for row, column in connected(near):
                first, second = root(a.start + int(row)), root(b.start + int(column) + shift)
                low, high = (first, second) if ids[first] < ids[second] else (second, first)
                parents[high] = low

    def halves(part: slice) -> list[slice]:
        middle = (part.start + part.stop) // 2
        long = part.stop - part.start > LEAF
        return [slice(part.start, middle), slice(middle, part.stop)] if long else [part]

    def visit(a: slice, b: slice) -> None:
        if (same and b.start < a.start) or gap(one.places[a], other.places[b]) > reach:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            compare(a, b)
            return
        for left in halves(a):
            for right in halves(b):
                visit(left, right)

    visit(slice(0, len(one.ids)), slice(0, len(other.ids)))
    found = np.flatnonzero(linked)
    return ids[found], linked[found], ids[[root(int(node)) for node in found]]


def similar_groups(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Similarity groups of vectors (id, vector, label): (id, n_links, component_id), a row for each row.

    Vectors are linked if their labels are equal and their cosine is ``least`` or more; ``component_id`` is the
    smallest id that links lead to. Rows with a null label, and vectors that are null, zero or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths. Ids are expected to be unique; rows that repeat
    one count as copies. Other columns are ignored; no rows give no rows.
    """
    vectors = vectors.select("id", "vector", "label")
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    valid = vectors.where(takes_part)
    same = valid.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    same = written(same.withColumn("dims", F.size("vector")), "nodes")
    nodes = same.withColumnRenamed("first", "id")
    reach = math.sqrt(2 - 2 * least) + 1e-9

    joined = []
    for dims, count in nodes.groupBy("dims").agg(F.count("*")).collect():  # usually one length
        own = nodes.where(F.col("dims") == dims).drop("dims")
        picked = own.orderBy(F.xxhash64("id")).limit(AXES_ROWS).select("vector").toArrow()
        axes = principal_axes(units(matrix(picked["vector"], dims)))
        joined.append(_joined(own, axes, least, reach, math.ceil(count / SEGMENT)))
    if not joined:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = joined[0]
    for more in joined[1:]:
        links = links.union(more)
    links = written(links, "links")
    groups = components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    facts = same.join(counts.withColumnRenamed("id", "first"), "first", "left").join(
        groups.withColumnRenamed("node", "first"), "first", "left"
    )
    facts = facts.select(
        "label",
        "vector",
        (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    rest = vectors.where(~takes_part)
    return (
        valid.join(facts, ["label", "vector"])
        .select("id", "n_links", "component_id")
        .union(rest.select("id", F.lit(0).cast("long"), "id"))
    )


def _joined(nodes: DataFrame, axes: np.ndarray, least: float, reach: float, parts: int) -> DataFrame:
    """Links of nodes (id, label, vector, weight) of one length: (id, linked, reached), rows for each pair of segments."""
    spark = nodes.sparkSession
    shared = spark.sparkContext.broadcast(axes)

    @F.arrow_udf("array<double>")
    def places(vectors: pa.Array) -> pa.Array:
        return pa.array(list(units(matrix(vectors, len(shared.value))) @ shared.value), pa.list_(pa.float64()))

    cells = F.transform("place", lambda x: F.floor(x / reach))
    placed = nodes.withColumn("place", places("vector")).withColumn("cells", cells)
    # A segment is a stretch of the sorted sequence with one label.
    ranges = placed.repartitionByRange(max(1, parts), "label", "cells", "id").withColumn("part", F.spark_partition_id())
    order = F.row_number().over(Window.partitionBy("part", "label").orderBy("cells", "id"))
    segment = F.xxhash64("label", "part", F.floor((order - 1) / SEGMENT))
    rows = written(written(ranges, "sequence").withColumn("segment", segment), "segments")
    edge = lambda f, name: F.array(*[f(F.get("place", F.lit(i))) for i in range(axes.shape[1])]).alias(name)
    boxes = rows.groupBy("label", "segment").agg(edge(F.min, "low"), edge(F.max, "high"))
    cell = lambda place: F.floor(place[0] / reach)
    boxes = written(boxes.withColumn("from", cell(F.col("low"))).withColumn("to", cell(F.col("high"))), "boxes")

    box = lambda end: [F.col(c).alias(f"{c}_{end}") for c in ("segment", "low", "high")]
    one = boxes.select("label", F.explode(F.sequence("from", "to")).alias("cell"), *box("a"))
    other = boxes.select("label", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("cell"), *box("b"))
    apart = lambda low, high: F.zip_with(low, high, lambda x, y: F.greatest(x - y, F.lit(0.0)))
    gaps = F.zip_with(apart(F.col("low_a"), F.col("high_b")), apart(F.col("low_b"), F.col("high_a")), lambda x, y: x + y)
    square = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    pairs = one.join(other, ["label", "cell"]).where((F.col("segment_a") <= F.col("segment_b")) & (square <= reach * reach))
    pairs = pairs.select("segment_a", "segment_b").distinct()
    ends = pairs.select("*", F.explode(F.array_distinct(F.array("segment_a", "segment_b"))).alias("segment"))

    def compare(rows: pa.Table) -> pa.Table:
        ends = dict.fromkeys((rows["segment_a"][0].as_py(), rows["segment_b"][0].as_py()))
        sides = [Sequence(rows.filter(pc.equal(rows["segment"], end)), shared.value, reach) for end in ends]
        ids, linked, reached = join(sides[0], sides[-1], least, reach)
        return pa.table({"id": ids, "linked": linked, "reached": reached})

    return (
        rows.select("segment", "id", "vector", "weight")
        .join(ends, "segment")
        .groupBy("segment_a", "segment_b")
        .applyInArrow(compare, "id long, linked long, reached long")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label, and the one kept of each."""
    vectors = read(spark, data_dir, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return similar_groups(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
