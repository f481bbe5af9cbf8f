"""Common lines against a plain search over made-up documents, and the job against its reference SQL."""

import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from phrasekit.llm.line_dedup import DOCUMENT_LINES_SQL, WHITE, document_lines, without_common_lines

LOWER = {c: c + 32 for c in range(65, 91)}
NOTICE = "All rights reserved by nobody."


def _kept(documents, chars=20, least=3):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    held = defaultdict(set)
    for i, text in documents:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda i, k: len(k) >= chars and len(held[k] - {None}) >= least and i != max(held[k] - {None})
    for i, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, key(line))]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_common_lines(spark):
    documents = [
        (1, f"first\n{NOTICE}\nlast"),
        (2, f"\t{NOTICE.upper()} \r\nown line\n\n{NOTICE}"),
        (3, f"{NOTICE}\n{NOTICE}\nÜ stays in capitals, whatever\n"),
        (4, "ü stays in capitals, whatever\nonly nineteen chars\nexactly twenty chars"),
        (5, "Ü stays in capitals, whatever\nonly nineteen chars\nexactly twenty chars"),
        (6, "exactly twenty chars\nonly nineteen chars"),
        (7, None),
        (8, ""),
        (9, "\n"),
        (10, "\n".join(f"line {i} of a very long text" for i in range(30_000))),
        (11, "line 7 of a very long text\nline 8 of a very long text"),
        (12, "line 7 of a very long text"),
        (None, f"no id\n{NOTICE}"),
        (6, "exactly twenty chars\nonly nineteen chars"),
    ]
    table = spark.createDataFrame(documents, "id long, text string").withColumn("lines", F.lit("clash")).repartition(4)
    found = without_common_lines(table.withColumns({"n_lines": F.lit(0), "dropped": F.lit(0)}))
    assert found.columns == ["id", "text", "lines", "dropped", "n_lines", "n_dropped"]
    rows = [(r["id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(rows, key=repr) == sorted(_kept(documents), key=repr)
    assert {r["lines"] for r in found.collect()} == {"clash"}
    assert without_common_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert sorted(map(tuple, document_lines(spark, folder).collect())) == sorted(duck.execute(DOCUMENT_LINES_SQL).fetchall())
