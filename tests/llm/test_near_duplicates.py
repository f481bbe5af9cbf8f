"""Near-duplicate groups against comparing all pairs of made-up documents."""

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phrasekit.llm.common import components
from phrasekit.llm.near_duplicates import _across_groups, near_duplicates
from phrasekit.llm.shingles import BLOCK, shingles, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _sets(texts, size):
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        yield {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _groups(documents, size, percent):
    ids, sets = [i for i, _ in documents], list(_sets([t for _, t in documents], size))
    names = dict(zip(ids, ids, strict=True))
    links = [
        (ids[a], ids[b])
        for a in range(len(ids))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in ids:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    return {i: (len(s), names[i]) for i, s in zip(ids, sets, strict=True)}


def _corpus():
    """Documents of invented words: copies, chains of small changes, a large group of near copies, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(4))
    texts = []
    for _ in range(25):
        text = [word() for _ in range(draw.randint(30, 200))]
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(text))
            text[draw.randrange(len(text))] = word()
    base = [word() for _ in range(120)]
    for _ in range(120):
        copy = list(base)
        for _ in range(draw.randint(0, 7)):
            copy[draw.randrange(120)] = word()
        texts.append(" ".join(copy))
    odd = [None, "", " \n\t", "one", "One", "two words", "two  words ", "x " * 5000, "\x0bA\x0cb\rc", "é\xa0é a b c"]
    return list(enumerate(texts + odd, start=100))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups(spark, size, percent):
    documents = _corpus()
    table = spark.createDataFrame(documents, "id long, text string").withColumn("keys", F.lit("clash")).repartition(5)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table, size, percent).collect()}
    assert found == _groups(documents, size, percent)


def test_no_documents_and_no_id(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "id long, text string")
    assert {tuple(r) for r in near_duplicates(table).collect()} == {(None, 2, None), (1, 2, 1)}
    assert near_duplicates(table.limit(0)).count() == 0


def test_hashes_do_not_depend_on_blocks():
    text = ("Wort mit Überlänge " + "x" * (BLOCK + 50) + " ") * 2 + "ende a b"
    hashes, starts = words(text.encode())
    alone = [words(word.encode())[0][0] for word in text.lower().replace("Ü", "ü").split(" ") if word.isascii()]
    assert len(starts) == 11
    assert [h for h, w in zip(hashes, text.split(" "), strict=False) if w.isascii()] == alone
    batch = pa.array(["a b c", None, "", "a b c", "A  B\nc"])
    found = [(row, list(hashes)) for row, hashes in shingles(batch, 3)]
    assert found[0][1] == found[3][1] == found[4][1] and found[1][1] == found[2][1] == []


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (95, 100), (7, 7), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_stranger_among_many_copies(spark):
    """A bucket's largest group meets its other rows only: 60,000 rows and one stranger, and each is copied once."""
    count = 60_000
    members = spark.range(count + 1).select(
        F.lit(1).alias("key"), "id", F.when(F.col("id") == count, count).otherwise(0).cast("long").alias("group")
    )
    sets = spark.range(count + 1).select(
        "id", F.lit(100).cast("long").alias("n"), F.when(F.col("id") > count - 3, F.array(F.lit(7))).otherwise(F.array(F.lit(-1))).cast("array<long>").alias("bits")
    )
    started = time.monotonic()
    found = _across_groups(members, sets, 85).collect()
    assert {tuple(r) for r in found} == {(count - 2, count), (count - 1, count)}
    assert time.monotonic() - started < 60
