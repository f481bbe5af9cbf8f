"""Detect the language of texts by their character sequences, learned from texts whose language is known.

Sequences of one to four characters are counted for each language, in a fixed number of hashed places, and a text gets
the language under which its own sequences are most likely (naive Bayes). What a text itself, or an equal one, gave to
the counts is taken off again before it is judged, so that no text is ever judged by its own label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized

LONGEST, PLACES = 4, 1 << 16
#: Added to every count, so that unseen sequences rule nothing out.
SMOOTHING = 0.1


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's character sequences, each once, and how often they occur."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes, found = np.zeros(len(codes), np.uint64), []
    for size in range(LONGEST):
        hashes = (hashes[: len(codes) - size] * np.uint64(0x100000001B3)) ^ codes[size:]
        mixed = (hashes + np.uint64(size + 1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed >> np.uint64(48))
    return np.unique(np.concatenate(found).astype(np.int64), return_counts=True)


def _learned(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Counts (language, place) over all texts (text, known), added up within each task first."""
    at = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(at), PLACES), np.int64)
        for batch in batches:
            for text, known in zip(batch["text"].to_pylist(), batch["known"].to_pylist(), strict=True):
                places, times = sequence_counts(text)
                for lang, posts in map(dict.values, known):
                    total[at[lang], places] += posts * times
        lang, place = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": lang.astype(np.int32), "place": place.astype(np.int32), "n": total[lang, place]})

    counted = texts.where(F.size("known") > 0).select("text", "known").mapInArrow(count, "lang int, place int, n long")
    table = counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((len(languages), PLACES), np.int64)
    total[table["lang"].to_numpy(), table["place"].to_numpy()] = table["n"].to_numpy()
    return total


def detect_languages(posts: DataFrame) -> DataFrame:
    """The posts (id, text, lang) with ``detected``: one of the languages given for other texts.

    Null if the text is null or has no letter, or if no other text with a language is left to learn from. Equal texts
    get the same language; of equally likely ones the alphabetically first. Languages are exact strings.
    """
    spark = posts.sparkSession
    versions = posts.where(F.col("text").rlike(r"\p{L}")).groupBy("text", "lang").agg(F.count("*").alias("posts"))
    known = F.filter(F.collect_list(F.struct("lang", "posts")), lambda k: k["lang"].isNotNull())
    texts = materialized(versions.groupBy("text").agg(known.alias("known")), "texts")
    sizes = texts.select(F.inline("known")).groupBy("lang").agg(F.sum("posts").alias("n")).orderBy("lang").collect()
    languages, totals = [r["lang"] for r in sizes], np.array([r["n"] for r in sizes], np.int64)
    if not languages:
        return posts.withColumn("detected", F.lit(None).cast("string"))
    counts = _learned(texts, languages)
    handed = spark.sparkContext.broadcast((counts, counts.sum(axis=1)))
    at = {lang: i for i, lang in enumerate(languages)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = handed.value
        for batch in batches:
            found = []
            for text, known in zip(batch["text"].to_pylist(), batch["known"].to_pylist(), strict=True):
                own = np.zeros(len(languages), np.int64)
                for lang, posts in map(dict.values, known):
                    own[at[lang]] = posts
                places, times = sequence_counts(text)
                seen = counts[:, places] - own[:, None] * times
                left = sums - own * times.sum()
                chances = np.log((seen + SMOOTHING) / (left + SMOOTHING * PLACES)[:, None]) @ times
                others = totals - own
                chances = np.where(others > 0, chances + np.log(np.maximum(others, 1)), -np.inf)
                found.append(languages[int(chances.argmax())] if others.any() else None)
            yield pa.RecordBatch.from_arrays([batch["text"], pa.array(found, pa.string())], ["text", "detected"])

    judged = materialized(texts.mapInArrow(judge, "text string, detected string"), "judged")
    return posts.join(judged, "text", "left")
