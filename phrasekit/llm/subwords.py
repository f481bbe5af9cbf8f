"""Encode texts into the subword pieces of a merge-trained SentencePiece model, and decode them.

Instead of merging pairs from single characters upwards, the encoder walks the text once. It takes the longest piece
that an Aho-Corasick automaton finds at a place and keeps it if it may follow the piece before it: two pieces fit if
merging their joined text from scratch gives back the same two. If none fits, it steps back a piece and marks the
place as failed in a bit field, so that no place is tried twice. The result is exactly that of merging.

Pieces never reach across the start of a word, so words are encoded apart and frequent ones are remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words remembered by each Python process, and the longest that are.
REMEMBERED, LONGEST = 1_000_000, 32


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class Subwords:
    """Encoder and decoder of one model file."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if i not in special and not model.is_byte(i)]
        self.ids = {model.id_to_piece(i): i for i in usual}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in usual}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece reaches across the start of a word; words can't be encoded apart")
        self.bytes = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)
        self.remembered = lru_cache(REMEMBERED)(self._word_ids)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: always the pair whose joined piece scores highest, of equals the first."""
        parts = list(text)
        while True:
            pairs = ((self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            best = max((pair for pair in pairs if pair[0] is not None), default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def _fits(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def _shorter(self, piece: str) -> str | None:
        """The longest piece, or single character, that a piece starts with."""
        starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
        return next((start for start in starts if start in self.ids or len(start) == 1), None)

    def pieces(self, word: str) -> list[str]:
        """Pieces of a text, exactly as merging it would give them. Characters without a piece stand alone."""
        size, fits = len(word), self.fits
        longest = [1] * size
        for last, length in self.automaton.iter(word):  # in the order of their ends: the longest from a place comes last
            longest[last + 1 - length] = length
        found: list[str] = []
        failed, at = bytearray(size // 8 + 1), 0
        piece = word[: longest[0]] if word else None
        while piece is not None:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not found or fits(found[-1], piece)):
                found.append(piece)
                at = end
                piece = word[at : at + longest[at]] if at < size else None
            elif (shorter := self.shorter(piece)) is not None:
                piece = shorter
            else:  # nothing fits here: go back to the piece before, which must end elsewhere
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def _word_ids(self, word: str) -> tuple[int, ...]:
        found = []
        for piece in self.pieces(SPACE + word):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[value] for value in piece.encode()]
        return tuple(found)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for null and empty ones."""
        if not text:
            return []
        text = text.replace(" ", SPACE)
        if SPACE * 2 in text or text[0] == SPACE or text[-1] == SPACE:
            words = [word[1:] for word in WORD.findall(SPACE + text)]
        else:
            words = text.split(SPACE)
        if max(map(len, words)) <= LONGEST:
            return list(chain.from_iterable(map(self.remembered, words)))
        ids = (self.remembered(word) if len(word) <= LONGEST else self._word_ids(word) for word in words)
        return list(chain.from_iterable(ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; each byte that belongs to no character becomes one replacement mark."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "one_mark_per_byte")
        worded = ids and ids[0] != self.byte_ids[32] and self.bytes[ids[0]].startswith(b" ")
        return text[1:] if worded else text  # the space before the first word was put there by the encoder


@lru_cache(maxsize=1)
def subwords(model_file: str) -> Subwords:
    """The encoder of a model file, loaded once by each process."""
    return Subwords(model_file)


def encode_texts(texts, model_file: str):
    """Subword ids of each text as an integer array; empty for null and empty texts."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array([subwords(model_file).encode(text.as_py()) for text in column], pa.list_(pa.int32()))

    return ids(texts)


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        model, rows = subwords(model_file), []
        for text in texts:
            ids = model.encode(text.as_py())
            rows.append(
                {
                    "n_tokens": len(ids),
                    "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                    "decoded_sha256": hashlib.sha256(model.decode(ids).encode()).hexdigest(),
                }
            )
        kinds = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
        return pa.array(rows, pa.struct(kinds))

    return read(spark, data_dir, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
