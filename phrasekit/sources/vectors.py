"""Phrase vector tables: parse, validate, quarantine, write.

Phrase vectors arrive as list text (``[f, f, ...]``). ``valid_phrase_vectors``
keeps well-formed rows as ``array<double>``; ``rejected_phrase_vectors``
returns the rest with the reason. Both come from one parse expression, so
valid plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import PHRASE_DIM, is_all_zero, vector_text_reason, with_parsed_vector
from .tables import read_table, require_columns

PHRASE_VECTOR_COLUMNS = ["vec_id", "user", "frase", "label", "embedding"]


def parse_phrase_vectors(df: DataFrame, dim: int = PHRASE_DIM) -> DataFrame:
    """Check the required columns and parse ``embedding`` text; invalid rows get null."""
    require_columns(df, PHRASE_VECTOR_COLUMNS, "phrase vector table")
    parsed = with_parsed_vector(df.select(*PHRASE_VECTOR_COLUMNS), "embedding", "__vec", dim)
    return parsed.select("vec_id", "user", "frase", "label", F.col("__vec").alias("embedding"))


def valid_phrase_vectors(df: DataFrame, dim: int = PHRASE_DIM, nonzero: bool = False) -> DataFrame:
    """Rows whose embedding is exactly ``dim`` finite numbers; ``nonzero`` also drops all-zero vectors."""
    out = parse_phrase_vectors(df, dim).where(F.col("embedding").isNotNull())
    if nonzero:
        out = out.where(~is_all_zero(F.col("embedding"), dim))
    return out


def labelled_vectors(df: DataFrame, dim: int = PHRASE_DIM) -> DataFrame:
    """Valid vectors with a non-null label: (vec_id, label, embedding)."""
    return valid_phrase_vectors(df, dim).where(F.col("label").isNotNull()).select("vec_id", "label", "embedding")


def clusterable_vectors(df: DataFrame, dim: int = PHRASE_DIM) -> DataFrame:
    """Valid, non-zero vectors (any label): the rows every clustering job uses."""
    return valid_phrase_vectors(df, dim, nonzero=True)


def load_labelled_vectors(df: DataFrame, dim: int = PHRASE_DIM, null_label: str | None = None) -> DataFrame:
    """Strict loader for training: every vector must parse, or the job fails.

    Checks the required columns, parses each vector and raises
    ``ValueError`` naming the first bad row instead of dropping it; labels
    are cast to text, and ``null_label`` (for example ``'nan'``) replaces
    missing labels when given.
    """
    parsed = parse_phrase_vectors(df, dim)
    bad = parsed.where(F.col("embedding").isNull()).select("vec_id").limit(1).collect()
    if bad:
        raise ValueError(f"vector of row vec_id={bad[0]['vec_id']} is not {dim} finite numbers")
    label = F.col("label").cast("string")
    if null_label is not None:
        label = F.coalesce(label, F.lit(null_label))
    return parsed.withColumn("label", label)


def rejected_phrase_vectors(df: DataFrame, dim: int = PHRASE_DIM) -> DataFrame:
    """Rows whose embedding text cannot be used, with ``reason`` null/length/parse."""
    require_columns(df, PHRASE_VECTOR_COLUMNS, "phrase vector table")
    df = with_parsed_vector(df.select("vec_id", "embedding"), "embedding", "vector", dim)
    reason = vector_text_reason(F.col("embedding"), dim, F.col("vector"))
    return df.select("vec_id", reason.alias("reason"), F.col("embedding").alias("embedding_text")).where(
        F.col("reason").isNotNull()
    )


def load_phrase_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``phrase_embeddings`` and keep its well-formed vectors as typed arrays."""
    return valid_phrase_vectors(read_table(spark, data_dir, "phrase_embeddings"))


def write_vector_tables(df: DataFrame, typed_path: str, quarantine_path: str, dim: int = PHRASE_DIM) -> None:
    """Write the typed vector table and the quarantine of rejected rows as Parquet."""
    valid_phrase_vectors(df, dim).write.mode("overwrite").parquet(typed_path)
    rejected_phrase_vectors(df, dim).write.mode("overwrite").parquet(quarantine_path)


# DuckDB reference SQL: phrase vector rows with the parsed vector ``v``
# (null unless the text is a bracketed list of 50 finite decimal numbers).
PARSED_VECTORS_CTE = r"""parsed AS (
    SELECT vec_id, "user", frase, label, embedding AS embedding_text,
           CASE WHEN regexp_full_match(embedding,
                '\s*\[\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(\s*,\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)*\s*\]\s*')
                THEN list_transform(string_split(regexp_extract(embedding, '\[(.*)\]', 1), ','),
                                    lambda x: TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)) END AS parsed_v
    FROM phrase_embeddings
),
vectors AS (
    SELECT vec_id, "user", frase, label, embedding_text, parsed_v AS v
    FROM parsed
    WHERE parsed_v IS NOT NULL AND len(parsed_v) = 50
      AND list_bool_and(list_transform(parsed_v, lambda x: x IS NOT NULL AND isfinite(x)))
),
labelled AS (SELECT vec_id, label, v FROM vectors WHERE label IS NOT NULL),
clusterable AS (
    SELECT * FROM vectors WHERE NOT list_bool_and(list_transform(v, lambda x: x = 0))
)"""

# Rows of phrase_embeddings whose vector text is unusable, with the reason.
VECTOR_QUARANTINE_SQL = "WITH " + PARSED_VECTORS_CTE + r"""
SELECT p.vec_id,
       CASE WHEN p.embedding_text IS NULL THEN 'null'
            WHEN regexp_full_match(p.embedding_text, '\s*\[\s*\]\s*') THEN 'length'
            WHEN p.parsed_v IS NOT NULL
                 AND list_bool_and(list_transform(p.parsed_v, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'length'
            ELSE 'parse' END AS reason,
       p.embedding_text
FROM parsed p LEFT JOIN vectors v ON p.vec_id = v.vec_id
WHERE v.vec_id IS NULL
"""
