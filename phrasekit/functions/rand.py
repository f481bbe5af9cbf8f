"""Seeded pseudo-random numbers derived from row keys.

A draw is ``md5(seed|purpose|key...)`` read as a 52-bit fraction in [0, 1).
It depends only on the seed and the row's key, never on partitioning,
task order or retries, so a lost task recomputes exactly the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from the seed, a purpose tag and key columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return bits / F.lit(_SCALE)


def index_below(n: Column, seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform integer in [0, n) from the seed and keys."""
    return F.floor(uniform(seed, purpose, *keys) * n).cast("long")
