"""Mine phrases whose words occur together more often than their parts do apart.

Words that are frequent enough get numbers by frequency, in each language from its most frequent word on. A pair of
words is then a place in a grid of number x number, cut into square tiles. Tiles that many pairs fall into, those of
frequent words, are counted by address in a dense array; the few pairs of any other tile are sorted by their
coordinates and counted in runs. Frequent pairs are numbered by frequency in turn and form the rows of the next grid,
whose columns are the words that follow, and so on up to the longest phrases.

Each task counts its own texts in this way, so the shuffle carries a phrase once for each task and not once for each
occurrence, however frequent it is. The numbers that tasks are given are bounded (``NUMBERED``); phrases beyond are
counted by their hashes, with the same result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written
from phrasekit.llm.shingles import mix, words

LONGEST, MIN_COUNT, CONTAINED_PERCENT, BEST = 4, 30, 80, 2000
#: Most phrases that are numbered for the tasks, 16 bytes each.
NUMBERED = 1 << 20
#: Side of a tile, and the pairs that make it worth a dense array of side x side counts.
SIDE, DENSE = 512, 1 << 14
#: Bytes of text counted at once. A longer stretch without any separator is counted whole.
CHUNK = 1 << 23

#: Separators of pieces become line feeds, tabs become spaces and A-Z lower case.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    _ENDS + b"\t" + ascii_uppercase.encode(), b"\n" * len(_ENDS) + b" " + ascii_lowercase.encode()
)
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class Numbers(NamedTuple):
    """Numbers of frequent phrases of one length, found by their hashes; ``whole`` if no frequent phrase lacks one."""

    hashes: np.ndarray
    numbers: np.ndarray
    whole: bool

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each phrase, -1 for those without."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)


def word_hashes(hashes: np.ndarray, langs: list[str]) -> np.ndarray:
    """Hashes of words of the given languages, which differ from those of the same words in other ones."""
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    return mix(hashes ^ np.array([seeds[lang] for lang in langs], np.uint64))


def phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that start at each word."""
    if size == 1:
        return hashes
    count = max(0, len(hashes) - size + 1)
    return mix(sum(hashes[i : i + count] * _FACTORS[i] for i in range(size)))


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, a place where it stands and how often it occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    return order[first], np.diff(first, append=len(keys))


def tile_counts(
    rows: np.ndarray, columns: np.ndarray, hashes: np.ndarray, side: int = SIDE, dense: int = DENSE
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct pair (row, column), a place where it stands and how often it occurs.

    Pairs with an unknown number, -1, are told apart by ``hashes``.
    """
    known = np.flatnonzero((rows >= 0) & (columns >= 0))
    across = int(columns.max(initial=0)) // side + 1
    tiles = rows[known] // side * across + columns[known] // side
    full = np.bincount(tiles) >= dense
    in_full = full[tiles]
    at, tiles = known[in_full], (np.cumsum(full) - 1)[tiles[in_full]]
    addresses = (tiles * side + rows[at] % side) * side + columns[at] % side
    counts = np.bincount(addresses)
    places = np.zeros(len(counts), np.int64)
    places[addresses] = at
    found = np.flatnonzero(counts)

    keys = hashes | np.uint64(1 << 63)
    keys[known] = (rows[known] << 31 | columns[known]).astype(np.uint64)
    rest = np.ones(len(rows), bool)
    rest[at] = False
    rest = np.flatnonzero(rest)
    others, times = runs(keys[rest])
    return np.concatenate((places[found], rest[others])), np.concatenate((counts[found], times))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts (lang, text) of one language joined, in plain form, about ``CHUNK`` bytes at a time."""
    waiting, size = defaultdict(list), 0

    def joined() -> Iterator[tuple[str, bytes]]:
        for lang, texts in waiting.items():
            data, at = b"\n".join(texts).translate(_PLAIN), 0
            while b"  " in data:
                data = data.replace(b"  ", b" ")
            while at < len(data):
                end = data.find(b"\n", at + CHUNK) + 1 or len(data)
                yield lang, data[at:end]
                at = end
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            waiting[lang].append(text.as_buffer().to_pybytes())
            size += len(waiting[lang][-1])
            if size >= CHUNK:
                yield from joined()
                size = 0
    yield from joined()


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of UTF-8 as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _counter(size: int, known_words: Numbers | None, known_starts: Numbers | None) -> Callable:
    """A function that counts the phrases of ``size`` words in batches of texts: (lang, phrase, n).

    A phrase is left out if its first or last ``size`` - 1 words are known to be too rare. Among single words, the
    empty phrase stands for all words together.
    """

    def count(lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(text, np.uint8)
        hashes, starts = words(text)
        if not len(starts):
            return
        white = np.concatenate(((data == 32) | (data == 10), [True]))
        ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        hashes = word_hashes(hashes, [lang])
        if size == 1:
            places, counts = runs(hashes)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [len(starts)]})
        else:
            piece = np.searchsorted(np.flatnonzero(data == 10), starts)
            at = np.flatnonzero(piece[size - 1 :] == piece[: len(piece) - size + 1])
            shorter = known_starts.of(phrase_hashes(hashes, size - 1))
            if known_starts.whole:
                at = at[(shorter[at] >= 0) & (shorter[at + 1] >= 0)]
            joined = phrase_hashes(hashes, size)[at]
            places, counts = tile_counts(shorter[at], known_words.of(hashes[at + size - 1]), joined)
            places = at[places]
        for i in range(0, len(places), 1 << 16):
            part = places[i : i + (1 << 16)]
            columns = [
                pa.repeat(lang, len(part)),
                _texts(data, starts[part], ends[part + size - 1]),
                pa.array(counts[i : i + len(part)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in chunks(batches):
            yield from count(lang, text)

    return counted


def numbered(phrases: DataFrame, size: int, most: int = NUMBERED) -> Numbers:
    """Numbers for the most frequent of the phrases (lang, phrase, n) of ``size`` words, ``most`` at most.

    They go by language, then by frequency.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _ = words("\n".join(batch["phrase"].to_pylist()).encode())
            langs = [lang for lang in batch["lang"].to_pylist() for _ in range(size)]
            found = phrase_hashes(word_hashes(hashes, langs), size)[::size]
            columns = [batch["group"], batch["n"], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "n", "hash"])

    level = F.floor(4 * F.log2("n")).cast("int")
    sizes = sorted(phrases.groupBy(level.alias("level")).count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in sizes])
    levels = [row["level"] for row, total in zip(sizes, totals, strict=True) if total <= most]
    kept = phrases.where(level >= levels[-1]) if levels else phrases.limit(0)
    kept = kept.select("lang", "phrase", "n", F.xxhash64("lang").alias("group"))
    table = kept.mapInArrow(hashed, "`group` long, n long, hash long").toArrow()
    group, n, hashes = (table[name].to_numpy() for name in ("group", "n", "hash"))
    hashes = hashes.astype(np.int64).view(np.uint64)
    ranks = np.empty(len(hashes), np.int64)
    ranks[np.lexsort((hashes, -n, group))] = np.arange(len(hashes))
    order = np.argsort(hashes)
    return Numbers(hashes[order], ranks[order], len(levels) == len(sizes))


def frequent_phrases(texts: DataFrame, longest: int, min_count: int, most: int = NUMBERED) -> list[DataFrame]:
    """Phrases (lang, phrase, n) of 1, 2, ... ``longest`` words that occur ``min_count`` times or more in ``texts``.

    Among the single words, the empty phrase counts all words of a language.
    """
    context, found, known_words, known_starts = texts.sparkSession.sparkContext, [], None, None
    for size in range(1, longest + 1):
        handed = context.broadcast((known_words, known_starts))

        def counted(batches: Iterator[pa.RecordBatch], size: int = size, handed=handed) -> Iterator[pa.RecordBatch]:
            return _counter(size, *handed.value)(batches)

        counts = texts.mapInArrow(counted, "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found.append(written(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases"))
        if size < longest:
            known_starts = numbered(found[-1].where("phrase <> ''"), size, most)
            known_words = known_words or known_starts
    return found


def _parts(first: int, last: int) -> F.Column:
    """Words ``first`` to ``last`` of the column ``words``, counted from 1."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def collocations(
    documents: DataFrame,
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT,
    best: int = BEST,
    most: int = NUMBERED,
) -> DataFrame:
    """The ``best`` phrases of each language of documents (lang, text): (lang, rank, phrase, a, l, r, n, score).

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs; A-Z are lower-cased.
    A phrase of 2 to ``longest`` words occurs ``a`` times, ``min_count`` at least, overlaps included. Cut in two, its
    parts occur ``l`` and ``r`` times; the score is 2,000,000 a / (l + r), rounded down, at the cut where it is lowest,
    of equal ones the first. ``n`` counts all words of the language. A phrase is left out if a longer one that contains
    it occurs ``contained_percent`` as often. Ranks go by score, then ``a``, then the phrase's bytes.

    A null language counts as ``und``. Null and empty texts have no words, repeated rows count again, other columns are
    ignored, and no documents give no rows.
    """
    texts = documents.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single, *longer = frequent_phrases(texts, longest, min_count, most)
    split = lambda table: table.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words"))
    candidates = reduce(DataFrame.union, map(split, longer))

    inner = [
        split(table).select("lang", "a", F.explode(F.array(*[
            _parts(first, first + length - 1) for length in range(2, size) for first in range(1, size - length + 2)
        ])).alias("phrase"))
        for size, table in enumerate(longer[1:], start=3)
    ]
    if inner:
        within = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
        candidates = candidates.join(within, ["lang", "phrase"], "left")
        candidates = candidates.where(F.col("around").isNull() | (100 * F.col("around") < contained_percent * F.col("a")))
    candidates = written(candidates.select("lang", "phrase", "a", "words"), "candidates")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    sides = F.array(
        F.struct(F.lit("l").alias("side"), F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("part")),
        F.struct(F.lit("r").alias("side"), F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("part")),
    )
    sides = candidates.select("*", cut).select("lang", "phrase", "a", "cut", F.inline(sides))
    counts = reduce(DataFrame.union, [single, *longer[:-1]]).select("lang", F.col("phrase").alias("part"), "n")
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("n"))).alias(name)
    scored = sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(side("l"), side("r"))
    scored = scored.withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (l + r)"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    scored = written(scored.select("lang", "phrase", "a", "lowest.*", F.expr("lowest.score div 1000 as level")), "scores")

    # Only the score levels that the best phrases reach are ranked.
    above = Window.partitionBy("lang").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.groupBy("lang", "level").agg(F.count("*").alias("size")).withColumn("before", F.sum("size").over(above))
    levels = levels.where(F.coalesce("before", F.lit(0)) < best).select("lang", "level")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(levels, ["lang", "level"]).withColumn("rank", F.row_number().over(order))
    totals = single.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read(spark, data_dir, "documents").select("lang", "text"))
