"""A text encoder that knows which words belong together, learned from plain texts.

Words are alike if they occur in the same texts. The table of texts x words, rare words weighing more, is factorised by
a randomised range finder: a few passes over the texts turn random directions into the leading ones. Each pass is two
matrix products within every task; only sums of ``words`` x directions leave it. The strongest directions tell general
wording, such as the language, and are left out. A text's vector is the sum of those of its words, at length 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import PHRASE_DIM
from ..session import materialized

#: The encoder knows this many words at most, those in most texts.
WORDS = 20_000
#: Directions of general wording that are left out, and spare ones that make the others exact.
COMMON, SPARE, PASSES = 5, 10, 4
WORD = re.compile(r"[^\W\d_]+")


class WordVectors:
    """Encoder for ``encode_phrases``: texts to vectors of length 1, zero for texts without a known word."""

    def __init__(self, words: list[str], vectors: np.ndarray):
        self.at, self.vectors = {word: i for i, word in enumerate(words)}, vectors

    def encode(self, texts: list[str]) -> np.ndarray:
        found = np.zeros((len(texts), self.vectors.shape[1]))
        for row, text in enumerate(texts):
            known = Counter(word for word in WORD.findall(text.lower()) if word in self.at)
            if known:
                times = np.array([known[word] for word in sorted(known)], float)
                found[row] = (1 + np.log(times)) @ self.vectors[[self.at[word] for word in sorted(known)]]
        lengths = np.linalg.norm(found, axis=1, keepdims=True)
        return found / np.where(lengths > 0, lengths, 1)


def _numbered(texts: DataFrame, words: list[str]) -> DataFrame:
    """(places, times) of the known words of every text that has any."""
    handed = texts.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(words)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = handed.value
        for batch in batches:
            found = [Counter(at[w] for w in WORD.findall(text) if w in at) for text in batch["text"].to_pylist()]
            found = [sorted(counts.items()) for counts in found if counts]
            lists = [[[pair[i] for pair in counts] for counts in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.list_(pa.int32())) for v in lists], ["places", "times"])

    return texts.select("text").mapInArrow(number, "places array<int>, times array<int>")


def _passed(numbered: DataFrame, weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The directions (words x some) taken to the texts and back to the words."""
    handed = numbered.sparkSession.sparkContext.broadcast((weights, directions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, directions = handed.value
        total, touched = np.zeros_like(directions), np.zeros(len(weights), bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            places, times = (batch[name].flatten().to_numpy() for name in ("places", "times"))
            sizes = batch["places"].value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            entries = (1 + np.log(times)) * weights[places]
            entries /= np.repeat(np.sqrt(np.add.reduceat(entries**2, starts)) + 1e-300, sizes)
            of_texts = np.add.reduceat(entries[:, None] * directions[places], starts)
            back = entries[:, None] * np.repeat(of_texts, sizes, axis=0)
            order = np.argsort(places, kind="stable")
            words, first = np.unique(places[order], return_index=True)
            total[words] += np.add.reduceat(back[order], first)
            touched[words] = True
        words = np.flatnonzero(touched)
        columns = [pa.array(words.astype(np.int32)), pa.array(list(total[words]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "part"])

    parts = numbered.mapInArrow(run, "word int, part array<double>").groupBy("word")
    sums = parts.agg(Summarizer.sum(array_to_vector("part")).alias("total")).select("word", vector_to_array("total").alias("total"))
    found, table = np.zeros_like(directions), sums.toArrow()
    found[table["word"].to_numpy()] = np.array(table["total"].to_pylist(), float).reshape(-1, directions.shape[1])
    return found


def learn_word_vectors(texts: DataFrame, dims: int = PHRASE_DIM, words: int = WORDS, common: int = COMMON,
                       passes: int = PASSES, seed: int = 42) -> DataFrame:
    """The encoder as a table (word, vector), learned from texts (text) of lower-case words with spaces between them.

    Null texts are ignored. With fewer words than directions, the last numbers of each vector are 0.
    """
    spark = texts.sparkSession
    texts = texts.where("text is not null").select("text")
    held = texts.select(F.explode(F.array_distinct(F.split("text", " "))).alias("word")).where("word <> ''")
    held = held.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words).collect()
    if not held:
        return spark.createDataFrame([], "word string, vector array<double>")
    known, counts = [r["word"] for r in held], np.array([r["n"] for r in held], float)
    weights = np.log1p(texts.count() / counts)
    numbered = materialized(_numbered(texts, known), "numbered_texts")
    count = min(dims + common + SPARE, len(known))
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(known), count)))[0]
    for _ in range(passes):
        taken = _passed(numbered, weights, directions)
        strengths, turn = np.linalg.eigh(directions.T @ taken)
        leading = directions @ turn[:, ::-1]
        directions = np.linalg.qr(taken)[0]
    common = min(common, max(0, count - 1))
    vectors = np.zeros((len(known), dims))
    used = (leading * np.maximum(strengths[::-1], 0))[:, common : common + dims]
    vectors[:, : used.shape[1]] = used * weights[:, None]
    return spark.createDataFrame(list(zip(known, vectors.tolist(), strict=True)), "word string, vector array<double>")


def saved_encoder(spark: SparkSession, path: str) -> Callable[[], WordVectors]:
    """The factory that ``encode_phrases`` asks for, from an encoder table written to ``path``."""
    rows = spark.read.parquet(path).select("word", "vector").orderBy("word").collect()
    vectors = np.array([r["vector"] for r in rows], float).reshape(len(rows), -1 if rows else PHRASE_DIM)
    handed = spark.sparkContext.broadcast(WordVectors([r["word"] for r in rows], vectors))
    return lambda: handed.value
