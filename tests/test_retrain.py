"""Retrained models: numbering, counts that follow from the centroids, and the saved file."""

import itertools
import tempfile

import numpy as np
import pytest
from phrasekit.plans.retrain import best_matching, retrain_model


def test_matching_is_the_best_of_all():
    draw = np.random.default_rng(0)
    for size in (0, 1, 2, 3, 5, 6):
        for _ in range(20):
            gains = draw.integers(0, 9, (size, size))
            found = best_matching(gains)
            assert sorted(found) == list(range(size))
            total = lambda order: sum(gains[row, column] for row, column in enumerate(order))
            assert total(found) == max(map(total, itertools.permutations(range(size))))
