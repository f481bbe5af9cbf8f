"""A blocked Bloom filter of fixed size: cheap first test of membership before an exact join.

Each key touches one block of eight 64-bit words and sets one bit in each, so a test reads one cache line. Bits are
collected per word by a partial ``bit_or``, never per key.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
#: Largest filter: 2^17 blocks of 64 bytes, 8 MB. More keys than ``MAX_KEYS`` only raise the share of false hits.
MAX_BLOCKS = 1 << 17
BITS_PER_KEY = 16
MAX_KEYS = MAX_BLOCKS * 64 * WORDS // BITS_PER_KEY


def build(keys: DataFrame, key_hash: Column) -> np.ndarray:
    """The filter of a table's keys as an array of blocks x 8 words; null keys are left out, no keys give zeros.

    ``key_hash`` is a 64-bit hash column, such as ``xxhash64``.
    """
    hashes = keys.select(key_hash.alias("h")).where("h is not null")
    wanted = max(1, hashes.count() * BITS_PER_KEY // (64 * WORDS))
    blocks = min(MAX_BLOCKS, 1 << math.ceil(math.log2(wanted)))
    bits = [
        F.struct(
            (F.pmod("h", F.lit(blocks)) * WORDS + j).cast("int").alias("word"),
            F.shiftright("h", 16 + 6 * j).bitwiseAND(F.lit(63)).cast("int").alias("bit"),
        )
        for j in range(WORDS)
    ]
    words = (
        hashes.select(F.explode(F.array(*bits)).alias("b"))
        .groupBy("b.word")
        .agg(F.bit_or(F.expr("shiftleft(1L, b.bit)")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(blocks * WORDS, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.reshape(blocks, WORDS).view(np.uint64)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the filter; false is certain."""
    hashes = hashes.astype(np.int64, copy=False)
    found = np.ones(len(hashes), bool)
    blocks = table[hashes % len(table)]
    for j in range(WORDS):
        bit = ((hashes >> (16 + 6 * j)) & 63).astype(np.uint64)
        found &= (blocks[:, j] >> bit) & np.uint64(1) == 1
    return found
