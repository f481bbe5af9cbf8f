"""Hashes of words and word shingles, for whole blocks of text at a time.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A polynomial hash of every word falls out
of one running sum over the block; a shingle's hash combines those of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a block ends at white space, so only a longer word makes a longer block.
BLOCK = 1 << 18
GAP = re.compile(rb"[\x20\x09-\x0D]")
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20_240_229)
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        powers = np.full(length, np.uint64(base))
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        gap = GAP.search(data, at + BLOCK) if at + BLOCK < len(data) else None
        end = gap.end() if gap else len(data)
        block = np.frombuffer(data, np.uint8, end - at, at)
        white = np.concatenate(([True], _WHITE[block], [True])).view(np.int8)
        change = np.diff(white)
        first, last = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
        powers, inverses = _powers(1 << (max(len(block), BLOCK) - 1).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[block] * powers[: len(block)])))
        hashes.append(mix((sums[last] - sums[first]) * inverses[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(starts or [np.zeros(0, np.int64)])


def shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Position and distinct shingle hashes, sorted, of each text; a shorter text is one shingle, an empty one has none."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for begin, group in text_groups(texts):
        hashes, starts = words(b"\n".join(group))
        ends = np.cumsum([len(text) + 1 for text in group])
        bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
        joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for place, factor in enumerate(factors):
            joined += hashes[place : place + len(joined)] * factor
        joined = mix(joined)
        for row, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if last - first >= size:
                found = np.unique(joined[first : last - size + 1])
            else:
                short = (hashes[first:last] * factors[: last - first]).sum(dtype=np.uint64, keepdims=True)
                found = mix(short + np.uint64(last - first)) if last > first else short[:0]
            yield begin + row, found


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts as UTF-8, about a block at a time."""
    begin, group, size = 0, [], 0
    for row, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else None
        group.append(data.to_pybytes() if data is not None else b"")
        size += len(group[-1])
        if size >= BLOCK:
            yield begin, group
            begin, group, size = row + 1, [], 0
    if group:
        yield begin, group
