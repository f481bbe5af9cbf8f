"""The estimated class silhouette against the exact one."""

import math

import pytest

from phrasekit.operators.silhouette_estimate import estimate
from phrasekit.plans import geometry


def test_exact_value_lies_within_the_bound(spark, odd_dir):
    exact = geometry.silhouette_global(spark, odd_dir).first()["silhouette"]
    part = geometry.silhouette_estimate(spark, odd_dir, scored=500).first()
    assert part["scored_rows"] == 500 < part["rows"]
    assert 0 < part["error_bound"] < 0.2
    assert abs(part["silhouette"] - exact) <= part["error_bound"]
    whole = geometry.silhouette_estimate(spark, odd_dir).first()
    assert whole["silhouette"] == pytest.approx(exact, abs=1e-6)
    assert whole["error_bound"] == 0 and whole["scored_rows"] == whole["rows"]


def test_few_groups_and_no_rows(spark):
    def of(rows):
        df = spark.createDataFrame(rows, "label string, embedding array<double>")
        return estimate(df, df, "label", "embedding")

    assert math.isnan(of([])[0])
    assert math.isnan(of([("a", [0.0]), ("a", [1.0])])[0])
    assert math.isnan(of([("a", [0.0]), ("b", [1.0])])[0])
    # Two rows at 0 and 1 and a lone one at 4: 1 - 1/4, 1 - 1/3 and 0.
    assert of([("a", [0.0]), ("a", [1.0]), ("b", [4.0])])[0] == pytest.approx((3 / 4 + 2 / 3) / 3)
