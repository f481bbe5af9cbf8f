"""Continuous placement of arriving phrases into a saved model's clusters.

The message feed is read as a Structured Streaming file source. Delivery is
at least once, so a message may arrive again, however late; the stream
keeps one row per ``query_id`` with Spark's stateful ``dropDuplicates``
(state partitioned by ``query_id`` across the shuffle partitions, kept in
the checkpoint). Assignments go to a Parquet file sink, whose commit log
together with the checkpoint makes every row land exactly once across
stops and restarts. Messages whose vector is unusable are set aside by a
second query into a quarantine table with the reason.

The model's centroids (k x d numbers) are a folded literal in the plan, so
assignment is a projection with no join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import PHRASE_DIM, is_all_zero, vector_text_reason, with_parsed_vector
from ..operators.assign import assign
from ..session import new_work_path
from ..sources.models import ClusterModel, load_model
from ..sources.tables import QUERY_PHRASES_SCHEMA, table_path

ASSIGN_SCHEMA = "query_id bigint, cluster int, distance double, arrived_at timestamp"


#: Size of the files that one micro-batch takes: each costs a fixed time, so many small files share one.
BATCH_BYTES = 128 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream, with the declared schema.

    The table is one Parquet file or a folder of them, whatever their names; files that appear in the folder later are
    picked up as they arrive. A micro-batch takes ``files_per_trigger`` files, by default as many as make up ``BATCH_BYTES``.
    """
    path = table_path(data_dir, name)
    # A stream's plain path must be a folder; as a pattern that only this name fits, it may be a file as well.
    pattern = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)


def message_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """``query_phrases`` read as a stream of new files, with its declared schema."""
    return table_stream(spark, data_dir, "query_phrases", QUERY_PHRASES_SCHEMA, files_per_trigger)


def assignments(messages: DataFrame, model: ClusterModel) -> DataFrame:
    """Distinct usable messages with their nearest cluster and distance."""
    parsed = with_parsed_vector(messages.select("query_id", "embedding", "arrived_at"), "embedding", "vector", PHRASE_DIM)
    usable = parsed.where(F.col("vector").isNotNull() & ~is_all_zero(F.col("vector"), PHRASE_DIM))
    first = usable.dropDuplicates(["query_id"])
    return assign(first, model, "vector").select("query_id", "cluster", "distance", "arrived_at")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose vector cannot be used, with ``reason`` null/length/parse/zero."""
    messages = with_parsed_vector(messages, "embedding", "vector", PHRASE_DIM)
    reason = vector_text_reason(F.col("embedding"), PHRASE_DIM, F.col("vector"))
    why = F.coalesce(reason, F.when(is_all_zero(F.col("vector"), PHRASE_DIM), F.lit("zero")))
    return messages.select("query_id", why.alias("reason"), F.col("embedding").alias("embedding_text"),
                           "arrived_at").where(F.col("reason").isNotNull())


def run_assign_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                      model_id: int = 1, available_now: bool = True):
    """Start (or resume) the assignment and quarantine streams; returns the two queries.

    With ``available_now`` the streams process every file present and stop;
    otherwise they keep running. Restarting with the same folders resumes
    where the checkpoint left off.
    """
    model = load_model(spark, data_dir, model_id)
    msgs = message_stream(spark, data_dir)
    started = []
    for name, df in (("assignments", assignments(msgs, model)), ("quarantine", rejected_messages(msgs))):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(checkpoint_dir, name))
             .option("path", os.path.join(out_dir, name)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        started.append(w.start())
    return started


def assign_stream(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Run the assignment stream over all delivered messages and return the assignment table."""
    base = new_work_path(spark, "assign-stream")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    for q in run_assign_stream(spark, data_dir, out, ckpt, model_id):
        q.awaitTermination()
    return spark.read.schema(ASSIGN_SCHEMA).parquet(os.path.join(out, "assignments"))
