"""Class geometry of the labelled phrase vectors.

Rows are the phrase vectors with a label and a well-formed embedding
(all-zero vectors included). Distances are Euclidean. Per-class summaries
have one row per label; the Euclidean silhouette needs every pair's
distance and uses the tiled pair sums, never a pair table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rand import uniform
from ..functions.vectors import PHRASE_DIM
from ..operators import geometry as geo
from ..operators.sampling import mark_smallest
from ..operators.silhouette import euclidean_silhouette_values, mean_silhouette
from ..operators.silhouette_estimate import estimate
from ..session import materialized, new_work_path
from ..sources.tables import read_table
from ..sources.vectors import PARSED_VECTORS_CTE, labelled_vectors, valid_phrase_vectors


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, label, embedding)`` of valid, labelled phrase vectors."""
    return labelled_vectors(read_table(spark, data_dir, "phrase_embeddings"))


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.class_centroids(labelled(spark, data_dir), PHRASE_DIM)


def class_intra_distance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean distance of each label's vectors to their mean; also written as a CSV table."""
    return write_spreads(geo.class_intra_distance(labelled(spark, data_dir), PHRASE_DIM), _folder(spark, out_dir))


def class_centroid_distances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distance between every two label means; also written as a square CSV table."""
    return write_mean_distances(geo.class_centroid_distances(labelled(spark, data_dir), PHRASE_DIM), _folder(spark, out_dir))


def component_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = valid_phrase_vectors(read_table(spark, data_dir, "phrase_embeddings"))
    return geo.component_variance(vectors, PHRASE_DIM)


def class_silhouette_values(lv: DataFrame) -> DataFrame:
    """Per-row Euclidean silhouette of the true labels: ``(id, group, a, b, s)``."""
    return euclidean_silhouette_values(lv, "vec_id", "label", "embedding")


def silhouette_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the labels over all labelled rows, and the rows used."""
    vals = class_silhouette_values(labelled(spark, data_dir))
    return mean_silhouette(vals).select("silhouette", F.col("rows").alias("rows_used"))


def silhouette_estimate(spark: SparkSession, data_dir: str, scored: int = 5000, seed: int = 42) -> DataFrame:
    """Mean Euclidean silhouette of the labels from ``scored`` rows at most, each compared with all rows.

    The exact mean lies within ``error_bound`` of it in at least 95 of 100 cases.
    """
    rows = materialized(labelled(spark, data_dir), "labelled")
    found = estimate(rows, draw_sample(rows, scored, seed, purpose="estimate"), "label", "embedding")
    return spark.createDataFrame([found], "silhouette double, error_bound double, rows long, scored_rows long")


def per_class_silhouette(values: DataFrame) -> DataFrame:
    per = values.groupBy(F.col("group").alias("label")).agg(
        F.avg("s").alias("silhouette_mean"), F.count(F.lit(1)).alias("n")
    )
    # One row per label: ranking the class list is a small, global step.
    w = Window.orderBy(F.desc("silhouette_mean"), F.asc("label"))
    return per.withColumn("position", F.row_number().over(w).cast("int"))


def silhouette_by_class(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean Euclidean silhouette per label, position 1 for the best separated label; also written as a CSV table."""
    return write_silhouettes(per_class_silhouette(class_silhouette_values(labelled(spark, data_dir))), _folder(spark, out_dir))


def class_geometry_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per label: rows, mean silhouette, spread and nearest other label by mean vector.

    The three tables behind it are written to ``out_dir``, a new work folder by default.
    """
    lv = materialized(labelled(spark, data_dir), "labelled")
    sil, intra, _ = write_class_geometry_tables(lv, _folder(spark, out_dir))
    sil = sil.select("label", "n", "silhouette_mean")
    near = geo.nearest_other_class(lv, PHRASE_DIM)
    out = sil.join(intra, "label").join(near, "label", "left")
    return out.select("label", "n", "silhouette_mean", "intra_mean_distance", "nearest_label", "nearest_distance")


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_path(spark, "class-geometry")


def _write_csv(df: DataFrame, path: str) -> None:
    """A small table, a row for each label, as one CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_silhouettes(found: DataFrame, out_dir: str) -> DataFrame:
    """Write the silhouettes per label, best first, and return them."""
    found = materialized(found, "silhouettes")
    _write_csv(found.orderBy(F.desc("silhouette_mean"), "label").select("label", "silhouette_mean"), f"{out_dir}/silhouette_by_class")
    return found


def write_spreads(found: DataFrame, out_dir: str) -> DataFrame:
    """Write the spread of each label, and return it."""
    _write_csv(found.orderBy("label"), f"{out_dir}/intra_class_distance")
    return found


def write_mean_distances(found: DataFrame, out_dir: str) -> DataFrame:
    """Write the distances between label means with labels as rows and columns, and return them in long form."""
    found = materialized(found, "mean_distances")
    labels = sorted(r[0] for r in found.select("label_b").distinct().collect())
    square = found.groupBy("label_a").pivot("label_b", labels).agg(F.first("distance")) if labels else found.select("label_a")
    _write_csv(square.orderBy("label_a"), f"{out_dir}/class_centroid_distances")
    return found


def write_class_geometry_tables(lv: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the silhouettes, spreads and distances of the labels as CSV tables, and return them."""
    return (
        write_silhouettes(per_class_silhouette(class_silhouette_values(lv)), out_dir),
        write_spreads(geo.class_intra_distance(lv, PHRASE_DIM), out_dir),
        write_mean_distances(geo.class_centroid_distances(lv, PHRASE_DIM), out_dir),
    )


def draw_sample(df: DataFrame, size: int, seed: int, id_col: str = "vec_id", purpose: str = "sample") -> DataFrame:
    """Exactly ``min(size, rows)`` distinct rows, uniform without replacement, seeded."""
    d = df.withColumn("__u", uniform(seed, purpose, F.col(id_col)))
    n = d.count()
    marked = mark_smallest(d, "__u", id_col, {None: min(size, n)}, sizes={None: n})
    return marked.where("selected").drop("__u", "selected")


def display_sample(spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded sample of at most ``size`` labelled phrase vectors."""
    return draw_sample(labelled(spark, data_dir), size, seed, purpose="display")


# DuckDB reference SQL: sample variance of each coordinate and its share.
COMPONENT_VARIANCE_SQL = "WITH " + PARSED_VECTORS_CTE + """,
coords AS (SELECT i AS component, v[i] AS x FROM vectors, range(1, 51) t(i)),
var AS (SELECT component::INTEGER AS component, var_samp(x) AS variance FROM coords GROUP BY component)
SELECT component, variance, variance / sum(variance) OVER () AS share FROM var
"""

# DuckDB reference SQL: per label, mean Euclidean distance to the label's mean vector.
CLASS_INTRA_DISTANCE_SQL = "WITH " + PARSED_VECTORS_CTE + """,
coords AS (SELECT label, i, avg(v[i]) AS m FROM labelled, range(1, 51) t(i) GROUP BY label, i),
means AS (SELECT label, list(m ORDER BY i) AS mu FROM coords GROUP BY label)
SELECT l.label, avg(list_distance(l.v, m.mu)) AS intra_mean_distance
FROM labelled l JOIN means m USING (label) GROUP BY l.label
"""

# DuckDB reference SQL: Euclidean distance between every ordered pair of class means.
CLASS_CENTROID_DISTANCES_SQL = "WITH " + PARSED_VECTORS_CTE + """,
coords AS (SELECT label, i, avg(v[i]) AS m FROM labelled, range(1, 51) t(i) GROUP BY label, i),
means AS (SELECT label, list(m ORDER BY i) AS mu FROM coords GROUP BY label)
SELECT a.label AS label_a, b.label AS label_b, list_distance(a.mu, b.mu) AS distance
FROM means a CROSS JOIN means b
"""
