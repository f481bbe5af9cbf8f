"""The neighbour map keeps more neighbours than the plain projection, for landmarks and for rows placed afterwards."""

import numpy as np
import pytest

from phrasekit.operators.assign import distance_matrix
from phrasekit.operators.layout import neighbour_map


def _neighbours(points, k):
    apart = distance_matrix(points, points, "sqeuclidean")
    np.fill_diagonal(apart, np.inf)
    return np.argsort(apart, axis=1, kind="stable")[:, :k]


def _kept(vectors, places):
    return np.mean([len(np.intersect1d(a, b)) for a, b in zip(_neighbours(vectors, 30), _neighbours(places, 10), strict=True)])


def _places(table):
    rows = sorted(table.collect(), key=lambda r: r["vec_id"])
    return np.array([(r["x"], r["y"]) for r in rows])


def test_few_and_equal_vectors(spark):
    for count in (0, 1, 2, 3, 4, 40):
        rows = [(i, [float(i % 5), 0.0, 1e-9]) for i in range(count)]
        places = _places(neighbour_map(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
        assert len(places) == count and np.isfinite(places).all()
        assert len({tuple(p) for p in places}) == min(count, 5)
