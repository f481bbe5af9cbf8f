import math

import numpy as np
import pytest


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up labelled vectors: one class holds most rows.
    rng = np.random.default_rng(1)
    sizes = {"big": 60, "mid": 15, "small": 7}
    rows, i = [], 0
    for lab, n in sizes.items():
        for _ in range(n):
            rows.append((i, lab, rng.normal(size=4).tolist()))
            i += 1
    return spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"), sizes


def test_thresholds_do_not_depend_on_bucket_sizes(spark):
    from phrasekit.operators.sampling import mark_smallest

    # Draws with many ties, made up for the test.
    rows = [(i, "ab"[i % 3 == 0], (i * 7919 % 97) / 97 * 0.001) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, g string, u double")
    quotas = {"a": 250, "b": 299}
    want = {i for g, n in quotas.items() for _, i in sorted((u, i) for i, h, u in rows if h == g)[:n]}
    for bucket_rows in (1, 20, 10_000):
        marked = mark_smallest(df, "u", "id", quotas, group_col="g", bucket_rows=bucket_rows)
        assert {r["id"] for r in marked.where("selected").collect()} == want
