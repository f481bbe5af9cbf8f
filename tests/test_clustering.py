import math

import numpy as np
import pytest

from phrasekit.operators import cluster_eval as ce
from phrasekit.operators.silhouette import mean_silhouette, silhouette_values


def _frame(spark, x, groups=None, labels=None):
    rows = []
    for i, v in enumerate(x):
        rows.append((i, int(groups[i]) if groups is not None else None,
                     labels[i] if labels is not None else None, [float(e) for e in v]))
    return spark.createDataFrame(rows, "vec_id long, cluster int, label string, embedding array<double>")


def _brute_silhouette(x, g, metric):
    n = len(x)
    if metric == "cosine":
        u = x / np.linalg.norm(x, axis=1, keepdims=True)
        d = 1 - u @ u.T
    else:
        d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(n)
    for i in range(n):
        own = g == g[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, g == o].mean() for o in set(g) if o != g[i])
        s[i] = 0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    centres = np.array([[5, 0, 0], [0, 5, 0], [0, 0, 5]], dtype=float)
    x = np.vstack([c + rng.normal(scale=1.0, size=(15, 3)) for c in centres])
    g = np.repeat([0, 1, 2], 15)
    g[0] = 1  # one row placed in another cluster
    return x, g


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_silhouette_matches_brute_force(spark, blobs, metric):
    x, g = blobs
    df = _frame(spark, x, g)
    got = mean_silhouette(silhouette_values(df, "vec_id", "cluster", "embedding", metric, 3)).first()["silhouette"]
    assert math.isclose(got, _brute_silhouette(x, g, metric), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_cohesion_separability_sse(spark, blobs, metric):
    x, g = blobs
    df = _frame(spark, x, g)
    coh = ce.cohesion(df, metric, 3).first()["cohesion"]
    sep = ce.separability(df, metric, 3).first()["separability"]
    sse = ce.sse_within(df, metric, 3).first()["sse"]

    def dist(a, b):
        if metric == "cosine":
            return 1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))
        return np.linalg.norm(a - b)

    per = []
    means = []
    want_sse = 0.0
    for c in sorted(set(g)):
        m = x[g == c]
        pairs = [dist(m[i], m[j]) for i in range(len(m)) for j in range(i + 1, len(m))]
        per.append(np.mean(pairs) if pairs else 0.0)
        mu = m.mean(axis=0)
        means.append(mu)
        want_sse += sum((dist(r, mu) ** 2) for r in m)
    want_sep = np.mean([dist(means[i], means[j]) for i in range(3) for j in range(i + 1, 3)])
    assert math.isclose(coh, np.mean(per), rel_tol=1e-9)
    assert math.isclose(sep, want_sep, rel_tol=1e-9)
    assert math.isclose(sse, want_sse, rel_tol=1e-9)


def test_one_cluster_gives_nan(spark, blobs):
    x, _ = blobs
    df = _frame(spark, x, np.zeros(len(x), dtype=int))
    assert math.isnan(ce.cohesion(df, "euclidean", 3).first()["cohesion"])
    assert math.isnan(ce.separability(df, "euclidean", 3).first()["separability"])


def test_external_scores(spark):
    labels = ["a", "a", "b", "b", "c", "c", "c"]
    same = _frame(spark, np.ones((7, 2)), [0, 0, 1, 1, 2, 2, 2], labels)
    r = ce.external_scores(ce.contingency(same)).first()
    assert (r["rand"], r["adjusted_rand"], r["nmi"]) == (1.0, 1.0, 1.0)
    other = _frame(spark, np.ones((7, 2)), [0, 1, 0, 1, 0, 1, 1], labels)
    r = ce.external_scores(ce.contingency(other)).first()
    # Pair counting by hand: 21 pairs; agreements counted below.
    lab = np.array(labels)
    cl = np.array([0, 1, 0, 1, 0, 1, 1])
    agree = sum((lab[i] == lab[j]) == (cl[i] == cl[j]) for i in range(7) for j in range(i + 1, 7))
    assert math.isclose(r["rand"], agree / 21)
    assert -1 <= r["adjusted_rand"] <= 1 and 0 <= r["nmi"] <= 1


def test_davies_bouldin_and_calinski_harabasz(spark, blobs):
    x, g = blobs
    df = _frame(spark, x, g)
    db = ce.davies_bouldin(df, 3).first()["davies_bouldin"]
    ch = ce.calinski_harabasz(df, 3).first()["calinski_harabasz"]
    ks = sorted(set(g))
    mu = np.array([x[g == c].mean(axis=0) for c in ks])
    s = np.array([np.linalg.norm(x[g == c] - mu[i], axis=1).mean() for i, c in enumerate(ks)])
    r = [max((s[i] + s[j]) / np.linalg.norm(mu[i] - mu[j]) for j in range(3) if j != i) for i in range(3)]
    assert math.isclose(db, np.mean(r), rel_tol=1e-9)
    m = x.mean(axis=0)
    b = sum((g == c).sum() * ((mu[i] - m) ** 2).sum() for i, c in enumerate(ks))
    w = sum(((x[g == c] - mu[i]) ** 2).sum() for i, c in enumerate(ks))
    assert math.isclose(ch, (b / 2) / (w / (len(x) - 3)), rel_tol=1e-9)
