"""Credentials in made-up texts: positions, look-alikes and checksums. All credentials are invented for the test."""

import random
import re

from pyspark.sql import functions as F

from phrasekit.llm import secret_scan as scan

BODY = "aB3" * 10
TOKEN = "ghp_" + BODY + scan.checksum(BODY)


def _plain(text):
    """The three plain kinds, by searching the whole text with each pattern."""
    found = []
    for m in scan.ASSIGN.finditer(text):
        found += [("assign", m.start(), m.end())] if len(m[2]) >= 8 else []
    for m in scan.ACCESS.finditer(text):
        found += [("access", m.start(), m.end())] if len(m[0]) >= 16 else []
    for m in re.finditer("[0-9a-f]+", text):
        found += [("hex", m.start(), m.end())] if len(m[0]) >= 32 else []
    return sorted(found, key=lambda s: (s[1], scan.KINDS.index(s[0])))


def test_spans_equal_a_search_of_the_whole_text():
    draw = random.Random(1)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "\n", "AKIA", "AKIAABCDEFGH1234",
             "abcdefgh12", "short", "0123456789abcdef" * 2, "İ", "ſecret", "é", "漢", ".", "-", "toKen"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert [s for s in scan.find_spans(text) if s[0] != "service"] == _plain(text), text


def test_checksums():
    assert scan.find_spans(f"see {TOKEN}.") == [("service", 4, 44)]
    assert scan.find_spans(f"see {TOKEN[:-1]}{'0' if TOKEN[-1] != '0' else '1'}.") == []
    assert scan.find_spans(TOKEN + "x") == []


def test_columns(spark):
    rows = [(1, f"a password = hunter2hunter2, {TOKEN}"), (2, None), (3, ""), (4, "x" * 300_000 + " secret:abcdefgh")]
    table = spark.createDataFrame(rows, "id int, text string").withColumn("spans", F.lit("clash"))
    found = {r["id"]: r for r in table.select("id", scan.secret_spans(F.col("text")).alias("s"), scan.redacted(F.col("text")).alias("t")).collect()}
    assert [tuple(s) for s in found[1]["s"]] == [("assign", 2, 27), ("service", 29, 69)]
    assert found[1]["t"] == "a [assign], [service]"
    assert (found[2]["s"], found[2]["t"], found[3]["s"], found[3]["t"]) == ([], None, [], "")
    assert found[4]["t"].endswith("x [assign]")
    assert table.limit(0).select(scan.secret_spans(F.col("text"))).count() == 0
