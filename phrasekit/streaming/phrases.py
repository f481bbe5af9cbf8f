"""Incremental clean-phrase table built as raw post records arrive.

Each micro-batch of new ``user_posts`` files is cleaned and split into
phrases exactly as the batch job does. The first arrival of every
near-duplicate key wins: inside a micro-batch the phrase that arrived first
(``ingested_at``, then record, post and sentence order) is kept, and a key
seen in an earlier micro-batch is not written again. So re-delivered records
add nothing, however late they come.

The keys seen are the stream's own state, spread over the shuffle partitions
and kept on disk by RocksDB: a micro-batch looks up its own keys and never
reads the table. The table is written by the Parquet file sink, whose commit
log together with the checkpoint makes every row land exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions import text as tx
from ..plans.text import phrases_of_records
from ..session import new_work_path
from ..sources.tables import USER_POSTS_SCHEMA
from .assign import table_stream

PHRASE_SCHEMA = (
    "ingested_at timestamp, rec_id bigint, post_pos int, sent_pos int, user string, frase string, "
    "label string, dedup_key string"
)
#: Columns that tell which of two phrases arrived first.
ARRIVAL = ["ingested_at", "rec_id", "post_pos", "sent_pos"]
#: Rows of a task that are gathered before those of the same key are merged.
MERGED_ROWS = 100_000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first arrival of each key within each batch of rows, so that a frequent key is not shuffled row by row."""
    for batch in batches:
        order = pc.sort_indices(batch, sort_keys=[(name, "ascending") for name in ARRIVAL])
        keys = batch["dedup_key"].take(order).dictionary_encode().indices
        _, first = np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)
        yield batch.take(order.take(pa.array(first)))


def first_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first arrival of each key among all rows of a task, which holds at most twice as many rows as it returns."""
    found, rows, most = [], 0, MERGED_ROWS
    for batch in batches:
        found.append(batch)
        rows += batch.num_rows
        if rows > most:
            found = _merged(found)
            rows = sum(part.num_rows for part in found)
            most = max(MERGED_ROWS, 2 * rows)
    yield from _merged(found)


def _merged(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return list(first_of_batch(pa.Table.from_batches(batches).combine_chunks().to_batches())) if batches else []


def first_phrases(records: DataFrame, min_chars: int = tx.MIN_CHARS) -> DataFrame:
    """Phrases of a stream of raw records, each near-duplicate key once."""
    columns = [field.split()[0] for field in PHRASE_SCHEMA.split(", ")]
    phrases = phrases_of_records(records, min_chars, carry=["ingested_at"]).select(columns)
    firsts = phrases.mapInArrow(first_of_batch, PHRASE_SCHEMA).repartition("dedup_key")
    # One row is left of each key in a micro-batch, so it is the first arrival that the state lets through.
    return firsts.mapInArrow(first_of_task, PHRASE_SCHEMA).dropDuplicates(["dedup_key"])


def run_phrase_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the phrase stream over ``user_posts`` files; returns the query."""
    posts = table_stream(spark, data_dir, "user_posts", USER_POSTS_SCHEMA, files_per_trigger)
    w = first_phrases(posts).writeStream.format("parquet").outputMode("append")
    w = w.option("checkpointLocation", checkpoint_dir).option("path", os.path.join(out_dir, "phrases"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
    try:
        return w.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def phrase_dataset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the phrase stream over all delivered records and return the phrase table."""
    base = new_work_path(spark, "phrase-stream")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    run_phrase_stream(spark, data_dir, out, ckpt).awaitTermination()
    return spark.read.schema(PHRASE_SCHEMA).parquet(os.path.join(out, "phrases"))
