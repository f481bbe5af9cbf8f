"""Jobs without reference SQL compared with direct NumPy computations on the sf0.01 tables."""

import math
import os

import duckdb
import numpy as np
import pytest

from phrasekit.plans import clustering, geometry


def _table(data_dir, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')").df()


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    if not (t.startswith("[") and t.endswith("]")):
        return None
    parts = [p.strip() for p in t[1:-1].split(",")]
    try:
        v = [float(p) for p in parts]
    except ValueError:
        return None
    if len(v) != 50 or not all(math.isfinite(x) for x in v) or any(p.lower() in ("nan", "inf", "-inf") for p in parts):
        return None
    return v


@pytest.fixture(scope="module")
def vectors(sf_small):
    df = _table(sf_small, "phrase_embeddings")
    df["v"] = df["embedding"].map(_parse)
    return df[df["v"].notna()].reset_index(drop=True)


def _silhouette(x, g, metric):
    if metric == "cosine":
        u = x / np.linalg.norm(x, axis=1, keepdims=True)
        d = 1 - u @ u.T
    else:
        sq = (x * x).sum(1)
        d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2 * x @ x.T, 0))
    labels = sorted(set(g))
    idx = {lab: np.nonzero(g == lab)[0] for lab in labels}
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = idx[g[i]]
        if len(own) == 1:
            continue
        a = d[i, own].sum() / (len(own) - 1)
        b = min(d[i, idx[lab]].mean() for lab in labels if lab != g[i])
        s[i] = 0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s


def test_silhouette_global_and_by_class(spark, sf_small, vectors):
    lv = vectors[vectors["label"].notna()]
    x = np.array(lv["v"].tolist())
    g = lv["label"].to_numpy()
    s = _silhouette(x, g, "euclidean")
    got = geometry.silhouette_global(spark, sf_small).first()
    assert got["rows_used"] == len(x)
    assert math.isclose(got["silhouette"], s.mean(), abs_tol=1e-9)
    per = {r["label"]: r["silhouette_mean"] for r in geometry.silhouette_by_class(spark, sf_small).collect()}
    for lab in set(g):
        assert math.isclose(per[lab], s[g == lab].mean(), abs_tol=1e-9)


def test_silhouette_score_of_saved_model(spark, sf_small, vectors):
    nz = vectors[vectors["v"].map(lambda v: any(e != 0 for e in v))]
    x = np.array(nz["v"].tolist())
    pred = {r["vec_id"]: r["cluster"] for r in clustering.kmeans_predict(spark, sf_small).collect()}
    g = nz["vec_id"].map(pred).to_numpy()
    model = clustering.model_of(spark, sf_small, 1)
    s = _silhouette(x, g, model.pair_distance)
    got = clustering.silhouette_score(spark, sf_small).first()["silhouette"]
    assert math.isclose(got, s.mean(), abs_tol=1e-9)


def _comb2(n):
    return n * (n - 1) / 2


def test_external_scores_and_composition(spark, sf_small, vectors):
    nz = vectors[vectors["v"].map(lambda v: any(e != 0 for e in v)) & vectors["label"].notna()]
    pred = {r["vec_id"]: r["cluster"] for r in clustering.kmeans_predict(spark, sf_small).collect()}
    lab = nz["label"].to_numpy()
    cl = nz["vec_id"].map(pred).to_numpy()
    labels, clusters = sorted(set(lab)), sorted(set(cl))
    m = np.array([[np.sum((lab == a) & (cl == b)) for b in clusters] for a in labels], dtype=float)
    n = m.sum()
    sum_ij, sum_a, sum_b = _comb2(m).sum(), _comb2(m.sum(1)).sum(), _comb2(m.sum(0)).sum()
    pairs = _comb2(n)
    rand = (pairs + 2 * sum_ij - sum_a - sum_b) / pairs
    expected = sum_a * sum_b / pairs
    ari = (sum_ij - expected) / ((sum_a + sum_b) / 2 - expected)
    pa_, pb = m.sum(1) / n, m.sum(0) / n
    nzm = m > 0
    mi = np.sum(m[nzm] / n * np.log(n * m[nzm] / np.outer(m.sum(1), m.sum(0))[nzm]))
    def h(p):
        return -np.sum(p[p > 0] * np.log(p[p > 0]))

    nmi = mi / ((h(pa_) + h(pb)) / 2)
    got = clustering.external_scores(spark, sf_small).first()
    assert math.isclose(got["rand"], rand, rel_tol=1e-9)
    assert math.isclose(got["adjusted_rand"], ari, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(got["nmi"], nmi, rel_tol=1e-9, abs_tol=1e-12)
    comp = {r["cluster"]: r for r in clustering.cluster_composition(spark, sf_small).collect()}
    for j, c in enumerate(clusters):
        col = m[:, j]
        top = min(range(len(labels)), key=lambda i: (-col[i], labels[i]))
        assert comp[c]["size"] == col.sum()
        assert comp[c]["dominant_label"] == labels[top]
        assert math.isclose(comp[c]["purity"], col[top] / col.sum())
        assert comp[c]["label_counts"] == {labels[i]: int(col[i]) for i in range(len(labels)) if col[i] > 0}


def _py_dedup_key(frase):
    import unicodedata

    t = frase.lower()
    for token in ("<url>", "<user>", "<subreddit>"):
        t = t.replace(token, "")
    t = "".join(c if (unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace()) else " " for c in t)
    return " ".join(t.split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_key_and_near_dedup(spark, folder):
    from phrasekit.plans import vectors as vector_jobs

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pe = _table(data_dir, "phrase_embeddings")
    keys = {int(i): _py_dedup_key(f) for i, f in zip(pe["vec_id"], pe["frase"])}
    got = {r["vec_id"]: r["dedup_key"] for r in vector_jobs.dedup_key(spark, data_dir).collect()}
    assert got == keys
    first, count = {}, {}
    for i in sorted(keys):
        count[keys[i]] = count.get(keys[i], 0) + 1
        first.setdefault(keys[i], i)
    out = {r["dedup_key"]: (r["vec_id"], r["dup_count"]) for r in vector_jobs.near_dedup(spark, data_dir).collect()}
    assert out == {k: (first[k], count[k]) for k in first}


def _nonzero(vectors):
    return vectors[vectors["v"].map(lambda v: any(e != 0 for e in v))]


def _assign_np(x, cents, metric):
    c = np.asarray(cents)
    if metric == "cosine":
        d = 1 - (x @ c.T) / (np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(c, axis=1)[None, :])
    else:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return d.argmin(axis=1), d.min(axis=1)
