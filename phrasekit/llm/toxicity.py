"""Score documents for toxicity after undoing disguises such as ``1d10t``, ``t.r.a.s.h`` or ``looooser``.

A disguised stretch is read as a noisy channel's output: every character may stand for itself, for the letters it looks
like, for a repeated letter or for nothing. A Viterbi search picks the likeliest letters under a character language
model of the whole corpus. The restored text is then scored by words and word beginnings that mark toxic documents.
"""

from __future__ import annotations

import heapq
import re
import warnings
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read

#: Labelled documents that the marks and the scale of scores are learned from, at most.
TRAINING_ROWS = 20_000
#: A document with this score or more is taken as toxic.
THRESHOLD = 0.3

# Characters of the language model: 0 for all but letters, then a-z, the letters ß to ÿ, and one code for other letters.
CODES = 64
_CODE = np.zeros(0x110000, np.uint8)
_CODE[[c for c in range(0x100, 0x3000) if chr(c).isalpha()]] = 60
_CODE[97:123] = np.arange(1, 27)
_CODE[0xDF:0x100] = np.arange(27, 60)
_CODE[0xF7] = 0  # the division sign

#: Letters that a character may stand for, by their looks.
LOOKS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
#: Natural logarithms of the channel's chances: a look-alike, the same put in for nothing, any other sign put in, a
#: repeated letter, a sign that means itself.
LOOK, LOOK_DROPPED, DROPPED, REPEATED, KEPT = -1.0, -6.0, -1.0, -0.7, -4.0

SIGNS = re.escape("".join(LOOKS))
DISGUISED = re.compile(
    rf"[^\W\d_][{SIGNS}]+[^\W\d_]"  # signs among letters
    rf"|(?<!\S)[{SIGNS}]+[^\W\d_]{{2}}"  # or before them
    r"|([^\W\d_])\1\1"  # a letter three times
    r"|(?<![^\W_])[^\W_](?:[ .\-_*][^\W_]){3,}(?![^\W_])"  # single letters apart
)
#: Spellings that may be plain or disguised. Every hit begins with a sign, which keeps the search fast.
APART = r" .\-_*"
DOUBTFUL = re.compile(
    rf"[{SIGNS}{APART}~^/\\,:;=#%&·•](?:"
    rf"(?<=[{SIGNS}])(?:(?<=[^\W\d_].)|(?=[^\W\d_]))"  # a look-alike beside a letter
    r"|(?<=[^\W\d_]\S)(?=[^\W\d_])"  # one sign inside a word
    rf"|(?<=[{APART}])(?<=(?<![^\W_])[^\W\d_].)[^\W\d_][{APART}][^\W\d_](?![^\W_])"  # three letters apart
    r")"
)
TOKEN_END = re.compile(r"(?=\s)|\Z")
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 7)


def codes(text: str) -> np.ndarray:
    """Language-model codes of a lower-case text."""
    return _CODE[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def count_characters(documents: DataFrame) -> np.ndarray:
    """How often each three characters follow each other in all texts, as an array of codes cubed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = codes(f"  {(text.as_py() or '').lower()} ").astype(np.int32)
                total += np.bincount(found[:-2] * CODES**2 + found[1:-1] * CODES + found[2:], minlength=CODES**3)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), "n": pa.array(total[cells])})

    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found, table = cells.toPandas(), np.zeros(CODES**3)
    table[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return table.reshape(CODES, CODES, CODES)


def chances(counts: np.ndarray, weight: float = 20.0) -> np.ndarray:
    """Log probability of a character after two others, backed off to one and none where counts are thin."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + CODES)
    pair = (counts.sum(0) + weight * single) / (counts.sum((0, 2))[:, None] + weight)
    return np.log((counts + weight * pair) / (counts.sum(2, keepdims=True) + weight))


class Restorer:
    """Undoes disguises with the language model's log probabilities."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances
        self.restored = lru_cache(20_000)(self.read)

    def read(self, stretch: str, disguised: bool = False) -> str:
        """The likeliest letters behind a stretch in lower case; if ``disguised``, no look-alike means itself."""
        chances = self.chances
        paths = {(0, 0): (0.0, None)}  # last two codes -> (score, letters as a chain)
        before = ""
        for sign in stretch:
            letter = sign.isalpha()
            readings = [(c, LOOK) for c in LOOKS.get(sign, "")]
            if not (disguised and readings):
                readings.insert(0, (sign, 0.0 if letter else KEPT))
            readings = [(c, int(_CODE[ord(c)]), cost) for c, cost in readings]
            if letter:
                skip = REPEATED if sign == before else None
            else:
                skip = LOOK_DROPPED if sign in LOOKS else DROPPED
            following: dict = {}
            for (first, second), (score, letters) in paths.items():
                if skip is not None and letters is not None:
                    self._keep(following, (first, second), score + skip, letters)
                for c, code, cost in readings:
                    total = score + cost + chances[first, second, code]
                    self._keep(following, (second, code), total, (letters, c))
            paths, before = following, sign
        ends = ((score + chances[a, b, 0], letters) for (a, b), (score, letters) in paths.items())
        letters, found = max(ends, key=lambda end: end[0])[1], []
        while letters is not None:
            letters, c = letters
            found.append(c)
        return "".join(reversed(found))

    @staticmethod
    def _keep(paths: dict, state: tuple[int, int], score: float, letters: tuple | None) -> None:
        if state not in paths or score > paths[state][0]:
            paths[state] = (score, letters)

    def restore(self, text: str) -> str:
        """The text in lower case, with every disguised stretch read anew.

        Where the spelling may as well be plain, it stays, and the likeliest disguised reading follows it.
        """
        return self._reread(text.lower(), DISGUISED, self._plain)

    def _plain(self, text: str) -> str:
        return self._reread(text, DOUBTFUL, str, doubtful=True)

    def _reread(self, text: str, pattern: re.Pattern, between: Callable[[str], str], doubtful: bool = False) -> str:
        parts, at = [], 0
        while hit := pattern.search(text, at):
            start = hit.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            end = TOKEN_END.search(text, hit.end()).start()
            stretch = text[start:end]
            reading = (self.restored if len(stretch) < 64 else self.read)(stretch, doubtful)
            parts += [between(text[at:start]), f"{stretch} {reading}" if doubtful and reading != stretch else reading]
            at = end
        return "".join([*parts, between(text[at:])])


def marks(text: str) -> set[str]:
    """The words of a text, each with a blank behind it, and their beginnings."""
    words = set(WORD.findall(text))
    return {word + " " for word in words} | {word[:n] for word in words for n in BEGINNINGS if len(word) > n}


def evidence(toxic: float, total: float, share: float) -> float:
    """How much a mark found in ``total`` documents, ``toxic`` of them toxic, speaks for toxicity; never below 0.

    The log odds of the share's lower confidence limit (four standard errors), against those of all documents.
    """
    if toxic <= 0 or not 0 < share < 1:
        return 0.0
    z = 16.0
    rate = toxic / total
    low = (rate + z / (2 * total) - np.sqrt(z * rate * (1 - rate) / total + z * z / (4 * total * total))) / (1 + z / total)
    low = min(max(low, 1e-9), 1 - 1e-9)
    return max(0.0, float(np.log(low / (1 - low)) - np.log(share / (1 - share))))


def strongest(values: Iterator[float]) -> tuple[float, float]:
    """The largest value, and the sum of the two after it."""
    top = [*heapq.nlargest(3, values), 0.0, 0.0, 0.0]
    return top[0], top[1] + top[2]


class Scorer:
    """Turns a text into a toxicity score between 0 and 1."""

    def __init__(self, restorer: Restorer, known: dict[str, float], weights: np.ndarray):
        self.restorer, self.known, self.weights = restorer, known, weights
        self.word = lru_cache(100_000)(self._word)

    def __reduce__(self):
        return _scorer, (self.restorer.chances, self.known, self.weights)

    def _word(self, word: str) -> float:
        found = [self.known.get(word[:n], 0.0) for n in BEGINNINGS if len(word) > n]
        return max(self.known.get(word + " ", 0.0), *found, 0.0)

    def score(self, text: str | None) -> float:
        words = set(WORD.findall(self.restorer.restore(text or "")))
        top, more = strongest(filter(None, map(self.word, words)))
        return float(1 / (1 + np.exp(-(self.weights @ (1.0, top, more)))))


def _scorer(chances: np.ndarray, known: dict[str, float], weights: np.ndarray) -> Scorer:
    return Scorer(Restorer(chances), known, weights)


def fitted(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, by Newton's method; the first belongs to the constant."""
    inputs = np.column_stack([np.ones(len(rows)), rows])
    weights, penalty = np.zeros(inputs.shape[1]), np.diag([1e-3, *[1e-2] * rows.shape[1]])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - toxic) + penalty @ weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Scorer:
    """A scorer from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Characters are counted in all texts; marks are learned from ``most`` labelled documents at most, picked by a hash.
    Rows with nulls are not learned from. Without labels of both kinds nothing tells texts apart: a warning says
    so, and every score is 0.
    """
    spark = documents.sparkSession
    restorer = Restorer(chances(count_characters(documents)))
    shared = spark.sparkContext.broadcast(restorer.chances)
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, toxic, total = Restorer(shared.value), Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = marks(own.restore(text.as_py() or ""))
                total.update(found)
                toxic.update(found if label else ())
                if len(total) > 100_000:
                    yield _counted(toxic, total)
                    toxic, total = Counter(), Counter()
        yield _counted(toxic, total)

    counted = sample.mapInArrow(count, "mark string, toxic long, total long")
    counted = counted.groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    size = sample.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    share = ((size[1] or 0) + 0.5) / (size[0] + 1)
    frequent = counted.where((F.col("toxic") >= 4) & (F.col("toxic") > 2 * share * F.col("total"))).toPandas()
    counts = {mark: (a, b) for mark, a, b in frequent.itertuples(index=False)}
    seen = spark.sparkContext.broadcast(counts)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Restorer(shared.value)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                # A document's own label must not speak for it, so it is taken out of the counts.
                found = (seen.value.get(mark) for mark in marks(own.restore(text.as_py() or "")))
                rest = {(a - (label > 0), b - 1) for a, b in filter(None, found)}
                rows.append((*strongest(evidence(a, b, share) for a, b in rest if b), float(label > 0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["top", "more", "toxic"])

    weighed = sample.mapInArrow(weigh, "top double, more double, toxic double").toPandas().to_numpy()
    if 0 < (size[1] or 0) < size[0]:
        weights = fitted(weighed[:, :2], weighed[:, 2])
    else:
        warnings.warn("no documents with labels of both kinds: every toxicity score is 0", stacklevel=2)
        weights = np.array([-np.inf, 0.0, 0.0])
    known = {mark: value for mark, (a, b) in counts.items() if (value := evidence(a, b, share)) > 0}
    return Scorer(restorer, known, weights)


def _counted(toxic: Counter, total: Counter) -> pa.RecordBatch:
    counts = [pa.array([toxic[mark] for mark in total], pa.int64()), pa.array(total.values(), pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), *counts], ["mark", "toxic", "total"])


def toxicity(text: Column, scorer: Scorer, spark: SparkSession) -> Column:
    """Score of each text, between 0 and 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learned from the labels of three quarters of them."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scorer = train(documents, labels.where(~held_out(F.col("doc_id"))))
    score = toxicity(F.col("text"), scorer, spark).alias("score")
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
