"""Find credentials in texts: keyword automaton first, anchored patterns only at its hits, checksums last.

One pass of an Aho-Corasick automaton over the lower-cased text finds every place where a credential could start; the
pattern of that kind is then matched at exactly this place. Service tokens carry a checksum in their last six
characters, which must be right. Runs of hexadecimal digits have no keyword and are searched for directly.

Kinds: ``assign`` (a named credential with its value), ``access`` (access key ids), ``hex`` (long lower-case hexadecimal
strings) and ``service`` (tokens with a valid embedded checksum).
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read

KINDS = ("assign", "access", "hex", "service")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: What starts a credential, in lower case, with the kind of pattern to try there.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "service",
    "gho_": "service",
    "ghu_": "service",
    "ghs_": "service",
    "ghr_": "service",
    "npm_": "service",
}
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SERVICE = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def checksum(body: str) -> str:
    """The six base-62 digits that end a service token: CRC-32 of the characters before them."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential of a text, by start, then kind; null and empty texts have none."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased, which would shift what follows
        lower = text.translate(ASCII_LOWER)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    patterns, done = {"assign": ASSIGN, "access": ACCESS, "service": SERVICE}, dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _automaton().iter(lower):
        start = last + 1 - length
        if start >= done[kind] and (match := patterns[kind].match(text, start)):
            done[kind] = match.end()  # a match that is turned down still uses up its text
            if _accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """Credentials of each text as an array of (kind, start, end), in code points, end exclusive."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in texts]
        return pa.array(found, SPANS_ARROW)

    return spans(text)


def redact(text: str | None) -> str | None:
    """The text with every credential replaced by ``[kind]``; of overlapping ones the first names the gap."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: Column) -> Column:
    """Each text with its credentials replaced; texts without one, empty and null texts stay as they are."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the three plain kinds and the list of all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["kind"] != "service")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
