"""Even shards that keep linked documents together."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from phrasekit.llm.sharding import balanced_shards


def _placed(documents, links, shards):
    rows = balanced_shards(documents, links, shards).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) <= set(range(shards))
    if rows:
        assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_groups_stay_whole_where_they_fit(spark):
    # Groups of 2 to 60 documents, and 400 without links.
    hubs = [group for group, size in enumerate([60, 40, *[5] * 30, *[2] * 50]) for _ in range(size)]
    documents = spark.range(len(hubs) + 400).withColumn("shard", F.lit("clash"))
    links = spark.createDataFrame(list(enumerate(hubs)), "id long, hub long")
    rows = _placed(documents, links, 8)
    shards = defaultdict(set)
    for r in rows:
        if r["id"] < len(hubs):
            shards[hubs[r["id"]]].add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 2


def test_a_group_of_a_third_is_split(spark):
    links = spark.range(300).select("id", F.lit(1).cast("long").alias("hub"))
    rows = _placed(spark.range(900), links, 16)
    assert len({r["shard"] for r in rows if r["id"] < 300}) < 16


def test_small_groups_stay_whole_beside_large_ones(spark):
    # A third of the rows in one group, six groups of some 3%, then small ones; the last 10% have no links.
    sizes = [1000, *[90] * 6, *[6] * 193]
    hubs = [group for group, size in enumerate(sizes) for _ in range(size)]
    links = spark.createDataFrame(list(enumerate(hubs)), "id long, hub long")
    shards = defaultdict(Counter)
    for r in _placed(spark.range(3000), links, 16):
        if r["id"] < len(hubs):
            shards[hubs[r["id"]]][r["shard"]] += 1
    # A hash deals out the large group, so a few of its rows lie outside the six shards that it needs.
    assert sum(n for _, n in shards.pop(0).most_common(6)) > 950
    assert all(len(s) == 1 for s in shards.values())


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_documents(spark, count):
    links = spark.createDataFrame([(0, 5), (1, 5), (1, 5), (None, 5), (2, None)], "id long, hub long")
    assert len(_placed(spark.range(count), links, 16)) == count


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id long")
    links = rows.withColumn("hub", F.lit(3).cast("long"))
    assert len(_placed(rows, links, 2)) == 5
