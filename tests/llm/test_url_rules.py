"""URL verdicts against a plain search through all rules."""

import numpy as np
from pyspark.sql import functions as F

from phrasekit.llm import bloom, url_rules

# Made-up URLs.
URLS = [
    "http://www.Example.org/es/1?x=/en/1",
    "https://example.org/en/12#top",
    "https://example.org/de/",
    "https://notexample.org/es/",
    "http://org/",
    "http://org",
    "http://a.b.com/fr/x",
    "http://a.b.com/de/x",
    "http://a.b.com/FR/x",
    "ftp://com?/fr/",
    "no scheme.org/es/",
    "://example.org/es/",
    "",
    None,
    "http://" + "a." * 3000 + "org/x",
    "http://example.org/es/\n" + "y" * 50_000,
]


def _expected(url):
    url = url or ""
    rest = url.partition("://")[2] if "://" in url else ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host, tail = rest[: min(ends, default=len(rest))], rest[min(ends, default=len(rest)) :]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = tail[: min([i for i in map(tail.find, "?#") if i >= 0], default=len(tail))]
    fits = [r for r in url_rules.RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts(spark):
    urls = spark.createDataFrame(list(enumerate(URLS)), "key int, url string").withColumn("host", F.lit("clash"))
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r["key"]: tuple(r)[1:] for r in url_rules.judge_urls(urls.union(urls), rules).collect()}
    assert found == {i: _expected(url) for i, url in enumerate(URLS)}


def test_equal_rows_keep_their_verdicts(spark):
    rows = [(1, "http://example.org/es/1"), (1, "http://example.org/es/1"), (None, "http://a/x?1"), (None, "http://a/x?2"), (None, None)]
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(spark.createDataFrame(rows, "key int, url string"), rules).collect()
    assert sorted((r["host"], r["verdict"]) for r in found) == [("", "allow"), *[("a", "allow")] * 2, *[("example.org", "block")] * 2]


def test_without_rules_or_urls(spark):
    urls = spark.createDataFrame([(1, "http://a/")], "key int, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_rules.judge_urls(urls, rules, "block").first()["verdict"] == "block"
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0


def test_filter_holds_all_keys_and_few_others(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("h"))
    table = bloom.build(keys, F.col("h"))
    known = np.array([r["h"] for r in keys.collect()])
    other = np.array([r["h"] for r in spark.range(5000, 25_000).select(F.xxhash64("id").alias("h")).collect()])
    assert bloom.may_contain(table, known).all()
    assert bloom.may_contain(table, other).mean() < 0.01
