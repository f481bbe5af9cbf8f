"""Jobs that apply and score a saved cluster model over the phrase vectors.

A model's centroids (k x d numbers) are brought to the driver once and
embedded in the plan as a literal array, so assignment is a projection next
to the scan: no join and no shuffle. Every measure is then an aggregate over
the assigned rows; per-cluster summaries have k rows.

Rows are the valid, non-zero phrase vectors (``clusterable_vectors``);
measures that compare with the class labels also drop null labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import PHRASE_DIM
from ..operators import cluster_eval as ce
from ..operators.assign import assign, centroid_distance_table, model_partition_summary
from ..operators.silhouette import mean_silhouette, silhouette_values
from ..session import materialized
from ..sources.models import ClusterModel, centroid_rows, fetch_model, resolve_metric
from ..sources.tables import read_table
from ..sources.vectors import PARSED_VECTORS_CTE, clusterable_vectors
from .geometry import draw_sample
from .splits import random_split

DEFAULT_MODEL = 1

#: Columns that the full set of measures reads.
MEASURED = ("vec_id", "label", "embedding")


def model_of(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> ClusterModel:
    return fetch_model(read_table(spark, data_dir, "cluster_models"), model_id)


def vectors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusterable_vectors(read_table(spark, data_dir, "phrase_embeddings"))


def assigned_vectors(spark: SparkSession, data_dir: str, model: ClusterModel, keep=None) -> DataFrame:
    """Valid non-zero vectors with the model's ``cluster`` and ``distance``, and the columns in ``keep``."""
    return assign(vectors_of(spark, data_dir), model, keep=keep)


def kmeans_predict(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Nearest centroid (0-based, lowest on ties) and its distance for every valid vector."""
    model = model_of(spark, data_dir, model_id)
    return assigned_vectors(spark, data_dir, model, ["vec_id"])


def centroid_distances(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Distance from every valid vector to every centroid, with the rank among the row's k distances."""
    model = model_of(spark, data_dir, model_id)
    return centroid_distance_table(vectors_of(spark, data_dir), model)


def load_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (model, centroid) with the resolved metric."""
    return centroid_rows(read_table(spark, data_dir, "cluster_models"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: saved figures and how the model partitions the current vectors.

    All models are applied in one pass over the vectors: each task assigns
    its rows under every model and emits per-(model, cluster) partial counts
    and distance sums, so only models x clusters rows are shuffled.
    """
    models_df = read_table(spark, data_dir, "cluster_models")
    rows = models_df.select("model_id", "centroids", "distance_metric").collect()
    models = [(r["model_id"], ClusterModel([list(map(float, c)) for c in r["centroids"]],
                                           resolve_metric(r["distance_metric"]))) for r in rows]
    per_cluster = model_partition_summary(vectors_of(spark, data_dir), models)
    per = per_cluster.groupBy("model_id").agg(
        F.sum("size").alias("assigned_rows"),
        F.count(F.lit(1)).cast("int").alias("used_clusters"),
        F.max("size").alias("largest"),
        F.sum("dist").alias("current_inertia"),
    )
    saved = models_df.select(
        "model_id", "n_clusters", F.coalesce("distance_metric", F.lit("cosine")).alias("distance_metric"),
        "inertia", "n_iter",
    )
    out = saved.join(per, "model_id", "left")
    return out.select(
        "model_id", "n_clusters", "distance_metric", "inertia", "n_iter",
        F.coalesce("assigned_rows", F.lit(0)).cast("long").alias("assigned_rows"),
        F.coalesce("used_clusters", F.lit(0)).cast("int").alias("used_clusters"),
        (F.col("largest") / F.col("assigned_rows")).alias("largest_share"),
        F.coalesce("current_inertia", F.lit(0.0)).alias("current_inertia"),
    )


def _assigned(spark, data_dir, model_id, keep=("vec_id", "embedding")):
    model = model_of(spark, data_dir, model_id)
    return model, assigned_vectors(spark, data_dir, model, keep)


def cohesion(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model, a = _assigned(spark, data_dir, model_id)
    return ce.cohesion(a, model.pair_distance, PHRASE_DIM)


def separability(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model, a = _assigned(spark, data_dir, model_id)
    return ce.separability(a, model.pair_distance, PHRASE_DIM)


def sse_within(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model, a = _assigned(spark, data_dir, model_id)
    return ce.sse_within(a, model.pair_distance, PHRASE_DIM)


def composite_index(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL, alpha: float = 0.6) -> DataFrame:
    model, a = _assigned(spark, data_dir, model_id)
    return ce.composite_index(
        ce.cohesion(a, model.pair_distance, PHRASE_DIM), ce.separability(a, model.pair_distance, PHRASE_DIM), alpha
    )


def _labelled_assigned(spark, data_dir, model_id):
    model, a = _assigned(spark, data_dir, model_id, ["label"])
    return model, a.where(F.col("label").isNotNull())


def external_scores(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Rand, adjusted Rand and NMI of the model's clusters against the labels."""
    _, a = _labelled_assigned(spark, data_dir, model_id)
    return ce.external_scores(ce.contingency(a))


def silhouette_score(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Exact mean silhouette over all valid vectors with the model's metric."""
    model, a = _assigned(spark, data_dir, model_id)
    vals = silhouette_values(a, "vec_id", "cluster", "embedding", model.pair_distance, PHRASE_DIM)
    return mean_silhouette(vals).select("silhouette")


def silhouette_sampled(
    spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL, sample_size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Mean silhouette on a seeded sample of at most ``sample_size`` rows, scored within the sample."""
    model, a = _assigned(spark, data_dir, model_id)
    s = draw_sample(a, sample_size, seed, purpose="silhouette")
    vals = silhouette_values(s, "vec_id", "cluster", "embedding", model.pair_distance, PHRASE_DIM)
    return mean_silhouette(vals, single=True).select("silhouette", F.col("rows").alias("sample_rows"))


def davies_bouldin(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    _, a = _assigned(spark, data_dir, model_id)
    return ce.davies_bouldin(a, PHRASE_DIM)


def calinski_harabasz(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    _, a = _assigned(spark, data_dir, model_id)
    return ce.calinski_harabasz(a, PHRASE_DIM)


def full_contingency(assigned: DataFrame) -> DataFrame:
    """``(label, cluster, n)`` for every present label and present cluster, zero cells included."""
    counts = materialized(ce.contingency(assigned), "contingency")
    grid = counts.select("label").distinct().crossJoin(counts.select("cluster").distinct())  # as many rows as returned
    return grid.join(counts, ["label", "cluster"], "left").select(
        "label", "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def class_cluster_matrix(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    _, a = _labelled_assigned(spark, data_dir, model_id)
    return full_contingency(a)


def cluster_composition(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    _, a = _labelled_assigned(spark, data_dir, model_id)
    return ce.composition(ce.contingency(a))


BUNDLE_SCHEMA = (
    "rows bigint, clusters_used int, labels int, cohesion double, separability double, composite double, "
    "rand double, adjusted_rand double, nmi double, silhouette double, davies_bouldin double, "
    "calinski_harabasz double"
)


def metric_values(assigned: DataFrame, model: ClusterModel) -> dict:
    """The eleven measures of an assigned table (labels may be null) as numbers.

    rows, clusters_used and labels count the rows, non-empty clusters and
    distinct labels; cohesion, separability and composite (alpha 0.6) use the
    model's pair distance; rand, adjusted_rand and nmi compare with the
    labelled rows; silhouette uses the model's metric; Davies-Bouldin and
    Calinski-Harabasz are Euclidean. Each measure is one aggregate job over
    the persisted rows whose one-row result is read back, which keeps every
    plan small.
    """
    from pyspark import StorageLevel

    a = assigned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = model.pair_distance
        counts = a.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("cluster").cast("int").alias("clusters_used"),
            F.countDistinct("label").cast("int").alias("labels"),
        ).first().asDict()
        coh = ce.cohesion(a, m, PHRASE_DIM).first()["cohesion"]
        sep = ce.separability(a, m, PHRASE_DIM).first()["separability"]
        ext = ce.external_scores(ce.contingency(a.where(F.col("label").isNotNull()))).first()
        sil = mean_silhouette(silhouette_values(a, "vec_id", "cluster", "embedding", m, PHRASE_DIM)).first()
        db = ce.davies_bouldin(a, PHRASE_DIM).first()["davies_bouldin"]
        ch = ce.calinski_harabasz(a, PHRASE_DIM).first()["calinski_harabasz"]
    finally:
        a.unpersist()
    nan = float("nan")
    coh = nan if coh is None else coh
    sep = nan if sep is None else sep
    return {
        **counts,
        "cohesion": coh,
        "separability": sep,
        "composite": 0.6 * coh - 0.4 * sep,
        "rand": ext["rand"] if ext else None,
        "adjusted_rand": ext["adjusted_rand"] if ext else None,
        "nmi": ext["nmi"] if ext else None,
        "silhouette": sil["silhouette"] if sil else None,
        "davies_bouldin": db,
        "calinski_harabasz": ch,
    }


def metric_bundle(assigned: DataFrame, model: ClusterModel) -> DataFrame:
    """One row of the eleven measures (see ``metric_values``)."""
    v = metric_values(assigned, model)
    names = [f.split()[0] for f in BUNDLE_SCHEMA.split(", ")]
    return assigned.sparkSession.createDataFrame([tuple(v[n] for n in names)], BUNDLE_SCHEMA)


def cluster_metrics(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The eleven-measure bundle of one saved model over all valid vectors."""
    model, a = _assigned(spark, data_dir, model_id, MEASURED)
    return metric_bundle(a, model).select(F.lit(model_id).cast("long").alias("model_id"), "*")


def split_assigned(spark: SparkSession, data_dir: str, model: ClusterModel, seed: int = 42) -> DataFrame:
    """Assigned vectors with ``split`` train/test from the seeded 80/20 random split."""
    return random_split(assigned_vectors(spark, data_dir, model, MEASURED), 0.2, seed)


def split_bundles(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL, seed: int = 42) -> DataFrame:
    model = model_of(spark, data_dir, model_id)
    a = materialized(split_assigned(spark, data_dir, model, seed), "assigned")
    parts = [metric_bundle(a.where(F.col("split") == s), model).select(F.lit(s).alias("split"), "*")
             for s in ("train", "test")]
    return parts[0].unionByName(parts[1])


MEASURES = ["rows", "clusters_used", "labels", "cohesion", "separability", "composite", "rand", "adjusted_rand",
            "nmi", "silhouette", "davies_bouldin", "calinski_harabasz"]


def _long(bundles: DataFrame) -> DataFrame:
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES
    ]))
    return bundles.select("split", stack.alias("m")).select("split", "m.measure", "m.value")


def split_cluster_comparison(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per measure: the train value, the test value and test minus train."""
    long = _long(split_bundles(spark, data_dir, model_id))
    wide = long.groupBy("measure").agg(
        F.first(F.when(F.col("split") == "train", F.col("value")), ignorenulls=True).alias("train"),
        F.first(F.when(F.col("split") == "test", F.col("value")), ignorenulls=True).alias("test"),
    )
    order = F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("measure"))
    return wide.select("measure", "train", "test", (F.col("test") - F.col("train")).alias("difference")).orderBy(order)


def cluster_evaluation_report(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Long report ``(split, section, key, label, value)`` for the train and test parts.

    Sections: ``measure`` (the eleven-measure bundle), ``matrix`` (class x
    cluster counts, key = cluster) and ``composition`` (per cluster: size,
    purity; label = dominant label).
    """
    model = model_of(spark, data_dir, model_id)
    a = materialized(split_assigned(spark, data_dir, model), "assigned")
    out = None
    for s in ("train", "test"):
        part = a.where(F.col("split") == s)
        bundle = _long(metric_bundle(part, model).select(F.lit(s).alias("split"), "*")).select(
            "split", F.lit("measure").alias("section"), F.col("measure").alias("key"),
            F.lit(None).cast("string").alias("label"), "value",
        )
        lab = part.where(F.col("label").isNotNull())
        matrix = full_contingency(lab).select(
            F.lit(s).alias("split"), F.lit("matrix").alias("section"), F.col("cluster").cast("string").alias("key"),
            "label", F.col("n").cast("double").alias("value"),
        )
        comp = ce.composition(ce.contingency(lab))
        comp_rows = comp.select(
            F.lit(s).alias("split"), F.lit("composition").alias("section"),
            F.explode(F.array(
                F.struct(F.concat(F.col("cluster").cast("string"), F.lit(":size")).alias("key"),
                         F.col("dominant_label").alias("label"), F.col("size").cast("double").alias("value")),
                F.struct(F.concat(F.col("cluster").cast("string"), F.lit(":purity")).alias("key"),
                         F.col("dominant_label").alias("label"), F.col("purity").alias("value")),
            )).alias("r"),
        ).select("split", "section", "r.key", "r.label", "r.value")
        part_df = bundle.unionByName(matrix).unionByName(comp_rows)
        out = part_df if out is None else out.unionByName(part_df)
    return out


# DuckDB reference SQL: one row per (model, centroid) with the resolved metric.
LOAD_CLUSTER_MODEL_SQL = """
SELECT model_id, (i - 1)::INTEGER AS cluster, centroids[i] AS centroid, len(centroids[i])::INTEGER AS dims,
       n_clusters, coalesce(distance_metric, 'cosine') AS distance_metric, inertia, n_iter
FROM cluster_models, range(1, len(centroids) + 1) t(i)
"""

# DuckDB reference SQL: distance from every valid non-zero vector to each centroid of model 1.
MODEL_DISTANCES_CTE = """m AS (SELECT centroids, coalesce(distance_metric, 'cosine') AS metric FROM cluster_models
      WHERE model_id = 1),
cents AS (SELECT (i - 1)::INTEGER AS cluster, centroids[i] AS c, metric FROM m, range(1, len(centroids) + 1) t(i)),
dist AS (
    SELECT x.vec_id, cents.cluster,
           CASE WHEN metric = 'cosine'
                THEN 1 - list_dot_product(x.v, c) / (sqrt(list_dot_product(x.v, x.v)) * sqrt(list_dot_product(c, c)))
                ELSE list_sum(list_transform(list_zip(x.v, c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) END AS distance
    FROM clusterable x CROSS JOIN cents
),
ranked AS (
    SELECT vec_id, cluster, distance,
           (row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster))::INTEGER AS rank
    FROM dist
)"""

# DuckDB reference SQL: nearest centroid of model 1 for every valid non-zero vector.
KMEANS_PREDICT_SQL = "WITH " + PARSED_VECTORS_CTE + ",\n" + MODEL_DISTANCES_CTE + """
SELECT vec_id, cluster, distance FROM ranked WHERE rank = 1
"""

# DuckDB reference SQL: every (vector, centroid) distance of model 1 with its rank.
CENTROID_DISTANCES_SQL = "WITH " + PARSED_VECTORS_CTE + ",\n" + MODEL_DISTANCES_CTE + """
SELECT vec_id, cluster, distance, rank FROM ranked
"""

# DuckDB reference SQL: label x cluster counts of model 1, zero cells included.
CLASS_CLUSTER_MATRIX_SQL = "WITH " + PARSED_VECTORS_CTE + ",\n" + MODEL_DISTANCES_CTE + """,
a AS (SELECT r.cluster, x.label FROM ranked r JOIN clusterable x USING (vec_id)
      WHERE r.rank = 1 AND x.label IS NOT NULL),
labels AS (SELECT DISTINCT label FROM a),
clusters AS (SELECT DISTINCT cluster FROM a)
SELECT l.label, c.cluster, (SELECT count(*) FROM a WHERE a.label = l.label AND a.cluster = c.cluster) AS n
FROM labels l CROSS JOIN clusters c
"""
