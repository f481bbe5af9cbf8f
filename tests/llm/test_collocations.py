"""Phrases and their scores against counting every phrase of made-up documents in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasekit.llm import collocations as module
from phrasekit.llm.collocations import collocations, runs, tile_counts

LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(documents, longest, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = Counter()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inside[lang, words[i : i + size]] = max(inside[lang, words[i : i + size]], a)
    rows = []
    for (lang, words), a in found.items():
        if not inside[lang, words] or 100 * inside[lang, words] < 80 * a:
            cuts = ((counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words)))
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    for lang in totals:
        for rank, row in enumerate(sorted(r for r in rows if r[0] == lang)[:best], start=1):
            yield lang, rank, row[3].decode(), -row[2], row[4], row[5], totals[lang], -row[1]


def _documents():
    draw = random.Random(3)
    vocabulary = ["a", "b", "New", "York", "é", "Über", "x-1", " z", "\x1f", "of"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ;"]) for _ in range(n))
    documents = [(draw.choice(["en", "de", None, "und"]), text(draw.randint(0, 60))) for _ in range(150)]
    odd = [("en", None), (None, ""), ("fr", " \t.\n"), ("en", "new york " * 20_000), ("en", "w" * 100_000), ("de", "a b c d")]
    return documents + odd + documents[:20]


@pytest.mark.parametrize("most", [1 << 20, 25, 0])
def test_phrases(spark, most):
    """With all, some and none of the frequent phrases numbered."""
    documents = _documents()
    table = spark.createDataFrame(documents, "lang string, text string").withColumn("words", F.lit("clash"))
    found = [tuple(r) for r in collocations(table.repartition(3), 4, 10, best=40, most=most).collect()]
    assert sorted(found) == sorted(_expected(documents, 4, 10, 40))


def test_small_chunks_and_no_documents(spark, monkeypatch):
    monkeypatch.setattr(module, "CHUNK", 50)
    texts = [("en", text) for text in ("one two. three\nfour " * 10, "five six", "seven")]
    table = spark.createDataFrame(texts, "lang string, text string")
    batches = table.toArrow().to_batches()
    parts = [part for lang, part in module.chunks(iter(batches))]
    assert len(parts) > 3 and b"".join(parts).split() == " ".join(t for _, t in texts).replace(".", " ").encode().split()
    assert collocations(table.limit(0)).count() == 0


def test_dense_and_sorted_tiles_count_alike():
    draw = np.random.default_rng(1)
    rows, columns = (draw.zipf(1.3, 20_000) % 40 - 1 for _ in range(2))
    hashes = (rows * 1000 + columns + 5000).astype(np.uint64)
    expected = Counter(zip(rows.tolist(), columns.tolist(), strict=True))
    for dense in (1, 50, 10**9):
        places, counts = tile_counts(rows, columns, hashes, side=8, dense=dense)
        found = {(rows[p], columns[p]): n for p, n in zip(places, counts.tolist(), strict=True)}
        assert found == expected and len(places) == len(expected)
    assert [len(part) for part in runs(np.zeros(0, np.int64))] == [0, 0]
