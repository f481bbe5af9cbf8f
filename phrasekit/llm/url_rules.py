"""Judge URLs by allow and block rules on host and path.

A rule names a host, which covers its subdomains, and the start of a path. Every (parent domain, path start) of a URL
that could be a rule is looked up: a blocked Bloom filter of the rules turns away nearly all of them, an exact join
confirms the rest. A URL thus costs a few hash tests, however long the rule list.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm import bloom
from phrasekit.llm.common import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict) of the rules applied to the crawl.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, without port or query handling; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(urls: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Verdict of each URL: (key, host, path, rule, verdict) from columns (key, url) and rules (host, path, verdict).

    The longest fitting rule wins: the longest host, then the longest path; of equal rules with different verdicts,
    block wins. URLs that no rule fits get ``unlisted`` and a null rule, null and malformed URLs among them. Every row
    gets its verdict, equal rows too; other columns are ignored. Without rules every URL is unlisted.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"),
        F.struct(F.length("host").alias("h"), F.length("path").alias("p")).alias("size"),
        "verdict",
    )
    rules = rules.groupBy("rule", "size").agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(
        F.collect_set(F.size(F.split(F.substring("rule", F.lit(1), F.col("size.h")), r"\."))).alias("labels"),
        F.collect_set("size.p").alias("lengths"),
    ).first()  # distinct label counts and path lengths: no more than a URL has characters
    table = urls.sparkSession.sparkContext.broadcast(bloom.build(rules, F.xxhash64("rule")))

    @F.arrow_udf("array<boolean>")
    def possible(hashes: pa.Array) -> pa.Array:
        flags = bloom.may_contain(table.value, hashes.flatten().to_numpy(zero_copy_only=False))
        offsets = pa.array([0, *pa.compute.cumulative_sum(pa.compute.list_value_length(hashes)).to_pylist()], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(flags))

    host, path = host_and_path(F.col("url"))
    parts = urls.select("key", host.alias("host"), path.alias("path"))
    keys = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels in shapes["labels"]
        for length in shapes["lengths"]
    ]
    keys = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    looked = parts.withColumn("keys", keys).withColumn("hits", possible(F.transform("keys", lambda k: F.xxhash64(k))))
    hits = looked.select(
        "key", "host", "path", F.posexplode_outer(F.filter("keys", lambda k, i: F.get("hits", i))).alias("hit", "rule")
    )
    # One verdict for each text of a rule, so that the join repeats no row and first hits count the equal rows.
    rules = rules.groupBy("rule").agg(F.max(F.struct("size", "verdict")).alias("r")).select("rule", "r.*")
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct("size", "rule", "verdict")))
    return (
        hits.join(rules, "rule", "left")
        .groupBy("key", "host", "path")
        .agg(best.alias("best"), F.count_if(F.coalesce("hit", F.lit(0)) == 0).cast("int").alias("rows"))
        .withColumn("row", F.explode(F.array_repeat(F.lit(True), F.col("rows"))))
        .select("key", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the crawl's rules."""
    urls = read(spark, data_dir, "pages").select(F.col("page_id").alias("key"), "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(urls, rules).withColumnRenamed("key", "page_id")
