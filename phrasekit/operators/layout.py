"""A flat map of vectors that keeps near neighbours together.

Stochastic neighbour embedding: each vector sees the others with a chance that falls with their distance, fitted so that
about ``perplexity`` of them count, and points on the map are pulled and pushed until they see each other alike. That
compares all pairs, so it is done for a seeded sample of at most ``landmarks`` vectors, on the driver. Every other row
is then placed in one pass: beside the landmark it is nearest to, closer to it than any other landmark, and off it
in the direction in which its vector differs. With no more rows than landmarks, every row is one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rand import uniform
from ..session import materialized
from .assign import distance_matrix, vector_matrix

PERPLEXITY, LANDMARKS, STEPS = 30, 2048, 350
#: In the first part of the steps neighbours pull this much harder, so that groups gather before they settle.
EARLY_PULL, EARLY_STEPS = 12, 100
#: Other rows stay within this part of the way from their landmark to the next one.
REACH = 0.4


def affinities(vectors: np.ndarray, perplexity: float) -> np.ndarray:
    """How much each two vectors count as neighbours; all of it adds up to 1."""
    apart = distance_matrix(vectors, vectors, "sqeuclidean")
    np.fill_diagonal(apart, np.inf)
    apart -= apart.min(axis=1, keepdims=True)
    np.fill_diagonal(apart, 0)
    others = ~np.eye(len(vectors), dtype=bool)
    aim = np.log(min(perplexity, (len(vectors) - 1) / 1.5))
    low, high = np.full(len(vectors), 1e-12), np.full(len(vectors), 1e12)
    for _ in range(60):
        sharpness = np.sqrt(low * high)
        chances = np.exp(-apart * sharpness[:, None]) * others
        total = chances.sum(axis=1)
        wide = np.log(total) + sharpness * (apart * chances).sum(axis=1) / total >= aim
        low, high = np.where(wide, sharpness, low), np.where(wide, high, sharpness)
    chances /= total[:, None]
    return (chances + chances.T) / (2 * len(vectors))


def leading_axes(vectors: np.ndarray) -> np.ndarray:
    """The two directions of largest variance as columns, each with its largest entry positive."""
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :2]
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def layout(vectors: np.ndarray, perplexity: float = PERPLEXITY, steps: int = STEPS) -> np.ndarray:
    """Places of the vectors on the map; the start is their projection on the two leading axes."""
    if len(vectors) < 3:
        return np.column_stack((np.arange(len(vectors), dtype=float), np.zeros(len(vectors))))
    near = affinities(vectors, perplexity).astype(np.float32)
    start = (vectors - vectors.mean(axis=0)) @ leading_axes(vectors)
    places = (start / max(start.std(), 1e-300) * 1e-2).astype(np.float32)
    speed, gain = np.zeros_like(places), np.ones_like(places)
    rate = max(len(vectors) / EARLY_PULL / 4, 50)
    for step in range(steps):
        early = step < EARLY_STEPS
        seen = 1 / (1 + distance_matrix(places, places, "sqeuclidean"))
        np.fill_diagonal(seen, 0)
        force = ((EARLY_PULL if early else 1) * near - seen / seen.sum()) * seen
        slope = 4 * (force.sum(axis=1)[:, None] * places - force @ places)
        gain = np.maximum(np.where((slope > 0) == (speed > 0), gain * 0.8, gain + 0.2), 0.01)
        speed = (0.5 if early else 0.8) * speed - rate * gain * slope
        places = places + speed
        places -= places.mean(axis=0)
    return places.astype(np.float64)


def neighbour_map(df: DataFrame, keep: Sequence[str] = ("vec_id",), id_col: str = "vec_id", vec_col: str = "embedding",
                  perplexity: float = PERPLEXITY, seed: int = 42, landmarks: int = LANDMARKS) -> DataFrame:
    """The ``keep`` columns of every row with its place ``x`` and ``y``; equal vectors share a place.

    Vectors are not null and equally long. ``seed`` draws the landmarks.
    """
    rows = materialized(df.select(*dict.fromkeys([*keep, id_col, vec_col])), "vectors")
    draws = rows.select(vec_col, uniform(seed, "landmarks", F.col(id_col)).alias("draw"), id_col)
    picked = [r[0] for r in draws.orderBy("draw", id_col).limit(landmarks).collect()]
    if not picked:
        return rows.select(*keep, F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    marks = np.unique(np.array(picked, np.float64), axis=0)
    places, axes = layout(marks, perplexity), leading_axes(marks)
    between = distance_matrix(places, places, "sqeuclidean")
    np.fill_diagonal(between, np.inf)
    reach = REACH * np.sqrt(between.min(axis=1)) if len(marks) > 1 else np.ones(1)
    handed = df.sparkSession.sparkContext.broadcast((marks, places, axes, reach))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, places, axes, reach = handed.value
        for batch in batches:
            vectors = vector_matrix(batch.column(len(keep)), marks.shape[1])
            nearest = distance_matrix(vectors, marks, "sqeuclidean").argmin(axis=1)
            off = (vectors - marks[nearest]) @ axes
            off /= np.linalg.norm(vectors - marks[nearest], axis=1, keepdims=True) + 1e-300
            found = places[nearest] + off * reach[nearest][:, None]
            columns = [*batch.columns[: len(keep)], pa.array(found[:, 0]), pa.array(found[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "x", "y"])

    source = rows.select(*keep, F.col(vec_col).cast("array<double>").alias("vector"))
    fields = [*source.schema.fields[: len(keep)], *(T.StructField(axis, T.DoubleType()) for axis in "xy")]
    return source.mapInArrow(place, T.StructType(fields))
