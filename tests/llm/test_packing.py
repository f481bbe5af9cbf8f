"""Packed sequences hold every id of every document once, with next to no padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasekit.llm.packing import END_ID, WINDOW, Packer, pack


def test_sequences_and_ids(spark):
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(4)
    # Made-up texts of many lengths, and odd ones.
    texts = [" ".join(draw.choice(["data", "Ünder", "42", "run-time", "\n", "…"]) for _ in range(draw.randint(1, 900))) for _ in range(150)]
    texts += [None, "", " ", "<|endoftext|> first", "a<|endoftext|>b <|endoftext|>", "word " * 20_000, texts[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("clash"))
    rows = pack(table.repartition(3), folder).collect()
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for doc, text in enumerate(texts):
        pieces = sorted(documents[doc], key=lambda r: r["start"])
        ids = [i for r in pieces for i in r["ids"]]
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert [r["start"] for r in pieces] == [sum(r["length"] for r in pieces[:n]) for n in range(len(pieces))]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == [sum(r["length"] for r in pieces[:n]) for n in range(len(pieces))]
        size = sum(r["length"] for r in pieces)
        assert size == WINDOW or size & (size - 1) == 0 and size < WINDOW
    assert pack(table.limit(0), folder).count() == 0


def test_level_choice():
    packer = Packer(window=10, max_open=100)
    packer.counts[:] = [0, 0, 0, 3, 0, 0, 1, 0, 0, 0, 0]

    def cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= level > 0
        counts[level + size] += level + size < 10
        return int((counts[1:10] ** 2).sum())

    for size in range(1, 10):
        levels = [h for h in range(11 - size) if h == 0 or packer.counts[h]]
        assert cost(packer.level_for(size), size) == min(cost(h, size) for h in levels)


@pytest.mark.parametrize("max_open", [1, 3, 1000])
def test_bounded_open_windows(max_open):
    packer, total, draw = Packer(window=16, max_open=max_open), 0, random.Random(2)
    sizes = []
    for doc in range(300):
        ids = np.arange(draw.randint(1, 40), dtype=np.uint32)
        total += len(ids)
        sizes += [sum(len(p[2]) for p in window) for window in packer.add(doc, ids)]
        assert packer.counts.sum() <= max_open
    sizes += [sum(len(p[2]) for p in window) for window in packer.refill()]
    assert sum(sizes) == total and all(s & (s - 1) == 0 for s in sizes)
