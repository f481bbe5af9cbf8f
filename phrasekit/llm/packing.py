"""Pack tokenised documents into fixed windows for training.

Every task packs the documents it reads, so no row is shuffled. A document fills as many whole windows as it can; what
is left goes into the open window whose new fill level keeps the sum of squared level counts smallest (sum-of-squares
bin packing). An array holds the number of open windows at each level, so a choice looks at levels, not at windows.
Windows still open at the end are refilled by cutting documents; their last rest is split into windows whose sizes are
powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from phrasekit.llm.common import read

WINDOW = 2048
END_ID = 1
#: Open windows a task may hold; beyond it they are refilled early. Bounds its memory to 32 MB of ids.
MAX_OPEN = 4096
#: Texts that hold these strings get their ids, as the tokenizer's own file says.
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)

#: (document, its ids before this piece, ids, ids of the whole document)
Piece = tuple[int, int, np.ndarray, int]


@lru_cache(maxsize=1)
def encoding(folder: str):
    """The byte-level vocabulary of 50,257 entries, with the end-of-text token among them."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Packer:
    """Places documents into windows one by one; every method returns the windows that it has filled."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def level_for(self, size: int) -> int:
        """The fill level, 0 for a new window, at which an item of this size adds least to the squared counts."""
        levels = self.window - size + 1
        left = 1 - 2 * self.counts[:levels]
        reached = 2 * self.counts[size:] + 1
        left[0] = reached[-1] = 0  # new windows leave no level, full ones reach none
        usable = self.counts[:levels] > 0
        usable[0] = True
        cost = np.where(usable, left + reached, np.iinfo(np.int64).max)
        return levels - 1 - int(np.argmin(cost[::-1]))  # of equal levels the fullest

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        total, whole = len(ids), len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[start : start + self.window], total)]
        if whole == total:
            return
        size = total - whole
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc, whole, ids[whole:], total))
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > self.max_open:
                yield from self.refill()

    def refill(self) -> Iterator[list[Piece]]:
        """Close all open windows, cutting documents to fill them up."""
        rest = [piece for level in self.open[::-1] for pieces in level for piece in pieces]
        self.open, self.counts[:] = [[] for _ in range(self.window)], 0
        tokens = sum(len(ids) for _, _, ids, _ in rest)
        sizes = [self.window] * (tokens // self.window)
        sizes += [1 << bit for bit in range(self.window.bit_length())[::-1] if tokens % self.window >> bit & 1]
        rest.reverse()
        for size in sizes:
            pieces = []
            while size:
                doc, start, ids, total = rest.pop()
                pieces.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    rest.append((doc, start + size, ids[size:], total))
                size -= len(pieces[-1][2])
            yield pieces


def pack(documents: DataFrame, tokenizer_dir: str, with_ids: bool = True) -> DataFrame:
    """Pieces of the packed sequences of documents (doc_id, text): ``PIECES`` and, if wanted, the ids themselves.

    Each document ends with ``END_ID``, so null and empty texts give one id. Repeated rows are packed each. Sequence
    ids are unique, with gaps between tasks. No rows give no rows; other columns are ignored.
    """
    schema = PIECES.append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else PIECES

    def table(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        rows, arrays = [], []
        for sequence, pieces in sequences:
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
                arrays.append(ids)
                offset += len(ids)
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
        if with_ids:
            ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(arrays).astype(np.int32)))
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = encoding(tokenizer_dir), Packer()

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = tokens.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    yield from packer.add(doc.as_py(), np.append(ids, np.uint32(END_ID)))
            yield from packer.refill()

        ready, sequence = [], TaskContext.get().partitionId() << 40
        for pieces in windows():
            ready.append((sequence, pieces))
            sequence += 1
            if len(ready) == 512:
                yield table(ready)
                ready = []
        if ready:
            yield table(ready)

    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(run, fields + (", ids array<int>" if with_ids else ""))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False)
