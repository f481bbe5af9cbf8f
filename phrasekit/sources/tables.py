"""Declared schemas of the project tables and their readers.

Tables are read with an explicit schema (no inference job). ``read_table``
takes the folder that holds ``<name>.parquet`` files; callers pass paths, the
library names no data folder of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("post", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PHRASE_EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("frase", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("embedding", T.StringType()),
    ]
)

ENCODER_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("phrase_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

QUERY_PHRASES_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("frase", T.StringType()),
        T.StructField("embedding", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

FORUM_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("forum", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

CLUSTER_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("n_clusters", T.IntegerType()),
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("inertia", T.DoubleType()),
        T.StructField("n_iter", T.IntegerType()),
        T.StructField("distance_metric", T.StringType()),
    ]
)

SCHEMAS = {
    "user_posts": USER_POSTS_SCHEMA,
    "phrase_embeddings": PHRASE_EMBEDDINGS_SCHEMA,
    "encoder_vectors": ENCODER_VECTORS_SCHEMA,
    "query_phrases": QUERY_PHRASES_SCHEMA,
    "forum_posts": FORUM_POSTS_SCHEMA,
    "cluster_models": CLUSTER_MODELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``data_dir`` with its declared schema.

    A declared column that the files lack would read as nulls, so the files'
    own columns are checked first: ``ValueError`` names those missing.
    """
    schema, path = SCHEMAS[name], table_path(data_dir, name)
    require_columns(spark.read.parquet(path), schema.names, f"table {name}")
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(
            f"{what} lacks required column(s) {', '.join(missing)}; available: {', '.join(df.columns)}"
        )


# CSV dialect of exported tables: header, doubled quotes, white space kept,
# timestamps with microseconds and offset, empty text quoted (unquoted empty = null).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "emptyValue": '""',
}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a project table exported as CSV, with its declared schema.

    Text fields may hold quotes and newlines: quoted fields with doubled
    quotes are read with ``multiLine``. Such files cannot be split, so
    convert them once to Parquet (``write_parquet``) before heavy work.
    Array columns are expected as JSON text and parsed.
    """
    schema = SCHEMAS[name]
    as_text = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
        for f in schema.fields
    ])
    df = spark.read.schema(as_text).options(**CSV_OPTIONS).option("multiLine", True).csv(path)
    from pyspark.sql import functions as F

    return df.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in schema.fields
    ])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; array columns become JSON text.

    Quotes inside text are doubled, so text with quotes and newlines reads
    back unchanged with ``read_csv_table``. An empty table still writes its
    header.
    """
    from pyspark.sql import functions as F

    out = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table as Parquet (the schema is written even when the table is empty)."""
    df.write.mode("overwrite").parquet(path)
