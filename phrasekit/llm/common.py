"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.session import new_work_path


#: Rows that Spark hands to Python at once. Its default, ten times as many, takes hundreds of MB where texts are long.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session hand over texts in small batches from now on; a smaller setting stays."""
    name, rows = BATCH_ROWS
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the corpus tables of a folder."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to the session's shared work folder and read back.

    Cuts the lineage: a lost executor costs no recomputation, and what a task drew or wrote stays as it was.
    """
    spark = df.sparkSession
    path = new_work_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """Smallest node reachable from each node of an undirected graph: (node, component).

    ``edges`` holds long columns (a, b). Nodes without an edge do not appear. Each round points the neighbours of a
    node at the smallest of them, first the larger ones and then the smaller ones, so that trees flatten into stars in
    a logarithmic number of rounds. Minima are combined within each task first and written before the join, which can then
    split a hub's edges over tasks. Null ends are ignored; no edges give no rows.
    """
    edges = written(
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        purpose,
    )
    while not _stars(edges):
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), purpose)
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = written(larger.where("u <> v").distinct(), purpose)
        low = written(larger.groupBy("u").agg(F.min("v").alias("m")), purpose)
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.where("u <> v").union(low.select("u", F.col("m").alias("v"))).distinct(), purpose)
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _stars(edges: DataFrame) -> bool:
    """Whether every larger end ``u`` has one edge, to a ``v`` that is no larger end itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
