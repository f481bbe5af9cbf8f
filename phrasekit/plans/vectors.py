"""Jobs over the phrase vector table: typed load, quarantine, scaling, columns, dedup.

Every job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a DataFrame; writing is left to the caller or to the
``write_*`` helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import dedup_key_column
from ..functions.vectors import PHRASE_DIM, l2_normalize as l2_normalize_column, norm
from ..session import new_work_path
from ..sources.tables import read_table
from ..sources.vectors import load_phrase_vectors, rejected_phrase_vectors, write_vector_tables


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrase_embeddings")


def load_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed phrase vectors as ``array<double>``; other columns unchanged.

    They are written to ``typed`` in ``out_dir``, a new work folder by default, and read back; the other rows go to
    ``quarantine`` beside it, with the reason.
    """
    out_dir = out_dir or new_work_path(spark, "phrase-vectors")
    write_loaded_vectors(spark, data_dir, f"{out_dir}/typed", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/typed")


def vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase vector rows whose embedding text is unusable, with the reason."""
    return rejected_phrase_vectors(phrases(spark, data_dir))


def write_loaded_vectors(spark: SparkSession, data_dir: str, typed_path: str, quarantine_path: str) -> None:
    """Write the typed vector table and its quarantine side by side."""
    write_vector_tables(phrases(spark, data_dir), typed_path, quarantine_path)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid vector scaled to unit length (zero vectors stay zero), with its norm before."""
    v = load_phrase_vectors(spark, data_dir)
    return v.select(
        "vec_id",
        l2_normalize_column(F.col("embedding"), dim=PHRASE_DIM).alias("embedding"),
        norm(F.col("embedding"), PHRASE_DIM).alias("norm"),
    )


def expand_vector(spark: SparkSession, data_dir: str, dim: int = PHRASE_DIM) -> DataFrame:
    """Each valid vector spread into columns ``e_1 .. e_dim``."""
    v = load_phrase_vectors(spark, data_dir)
    return v.select("vec_id", "label", *[F.col("embedding")[i].alias(f"e_{i + 1}") for i in range(dim)])


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate key of every phrase row."""
    return phrases(spark, data_dir).select("vec_id", dedup_key_column(F.col("frase")).alias("dedup_key"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row (smallest vec_id) per near-duplicate key, with the count of rows it stands for.

    ``min(struct(vec_id, ...))`` is an ordinary aggregate, so Spark combines it
    map-side: a key shared by a third of all rows costs one partial row per
    task, not a hot reducer.
    """
    p = phrases(spark, data_dir).withColumn("dedup_key", dedup_key_column(F.col("frase")))
    first = p.groupBy("dedup_key").agg(
        F.min(F.struct("vec_id", "user", "frase", "label", "embedding")).alias("r"),
        F.count(F.lit(1)).alias("dup_count"),
    )
    return first.select("r.vec_id", "r.user", "r.frase", "r.label", "r.embedding", "dedup_key", "dup_count")


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, distinct keys after, rows removed and the removed share."""
    k = dedup_key(spark, data_dir)
    per_key = k.groupBy("dedup_key").agg(F.count(F.lit(1)).alias("n"))
    tot = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("before"), F.count(F.lit(1)).alias("after"))
    return tot.select(
        "before",
        "after",
        (F.col("before") - F.col("after")).alias("removed"),
        F.when(F.col("before") == 0, F.lit(0.0))
        .otherwise((F.col("before") - F.col("after")) / F.col("before"))
        .alias("removed_ratio"),
    )


# DuckDB reference SQL: the near-duplicate report over phrase_embeddings.
DEDUP_REPORT_SQL = r"""
WITH keys AS (
    SELECT trim(regexp_replace(
               regexp_replace(replace(replace(replace(lower(frase), '<url>', ''), '<user>', ''), '<subreddit>', ''),
                              '[^\p{L}\p{N}_\s]', ' ', 'g'),
               '\s+', ' ', 'g')) AS k
    FROM phrase_embeddings
),
t AS (SELECT count(*) AS before, count(DISTINCT k) AS after FROM keys)
SELECT before, after, before - after AS removed,
       CASE WHEN before = 0 THEN 0.0 ELSE (before - after) / before END AS removed_ratio
FROM t
"""
