"""Drop lines that many documents share, such as menus, notices and licence lines.

Lines are exploded and hashed by their key: the line without ASCII white space around it, A-Z lower-cased. Keys that
enough documents hold are dropped by position, and what is left of each document is put together again. Counting
combines within each task first, so a line that a third of all documents hold is no task's burden.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written

#: Shorter keys are never dropped, and keys of fewer documents neither.
MIN_CHARS, MIN_DOCUMENTS = 20, 3
WHITE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by."""
    return F.translate(F.btrim(line, F.lit(WHITE)), ascii_uppercase, ascii_lowercase)


def without_common_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The documents (id, text, ...) without common lines, with ``n_lines`` before and ``n_dropped``.

    Lines whose keys have ``min_chars`` code points and are found in ``min_documents`` documents stay only in the
    document with the largest id that holds them, there as often as they occur. Null texts become empty ones. Rows with
    the same id count as one document; rows without an id count as none, but lose common lines like others. Other
    columns stay; own columns named n_lines or n_dropped are replaced. No documents give no rows.
    """
    others = [c for c in documents.columns if c not in ("id", "text", "n_lines", "n_dropped")]
    numbered = [f"own_{i}" for i in range(len(others))]  # so that no name of theirs clashes
    documents = documents.select("id", "text", *others).toDF("id", "text", *numbered)
    rows = documents.select("id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))))
    rows = rows.select("id", "version", F.col("pos").alias("at"), line_key(F.col("col")).alias("key"))
    # Two independent hashes: keys are told apart by 128 bits.
    hashes = [F.xxhash64("key").alias("one"), F.xxhash64(F.lit("two"), F.col("key")).alias("two")]
    lines = written(rows.where(F.length("key") >= min_chars).select("id", "version", "at", *hashes), "lines")

    common = lines.groupBy("one", "two").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
    # Written, so that the join can split a line that many documents hold.
    common = written(common.where(F.col("n") >= min_documents).select("one", "two", "last"), "common_lines")
    dropped = lines.join(common, ["one", "two"]).where("id is null or id <> last").select("id", "version", "at")
    dropped = written(dropped, "dropped_lines").groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))
    dropped = dropped.select(F.col("id").alias("dropped_id"), "version", "dropped")

    same = F.col("id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64("text") == F.col("version"))
    lines, last = lines_of(F.col("text")), F.size(lines_of(F.col("text"))) - 1
    kept = F.transform(F.array_except(F.sequence(F.lit(0), last), "dropped"), lambda at: F.get("lines", at))
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    found = documents.join(dropped, same, "left").withColumn("lines", lines)
    found = found.withColumns(
        {
            "text": text,
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
        }
    )
    return found.select(*documents.columns, "n_lines", "n_dropped").toDF("id", "text", *others, "n_lines", "n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as common, and the digest of the text that is left."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return without_common_lines(documents).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


# DuckDB reference SQL: the same result with plain lines instead of hashes.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
marked AS (SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.last AS gone FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
