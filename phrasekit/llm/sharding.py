"""Spread documents evenly over shards while documents that belong together stay in one shard.

Balanced label propagation: documents are linked through hubs, such as the text that copies share. In each round every
hub names the shard where most of its documents are. All documents follow, the largest hubs first; those that no longer
fit there go to another shard that holds them whole, and only what fits nowhere is split. Documents without links then
fill the shards up, so that their row counts differ by one at most.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written

SHARDS = 16
#: Small hubs are placed together, by buckets of this many for each shard they name.
MOVE_BUCKETS = 1024
#: Hubs with at least this part of a shard's documents are placed one by one.
LARGE = 64
#: Documents of a split group are dealt out by a hash below this number.
DRAWS = 1 << 30
MAX_ROUNDS = 8


def places(groups: list[tuple[int, int, int]], capacities: list[int]) -> list[dict[str, int]]:
    """Where groups (size, shard they name, bucket) go that do not fit whole into the shard they name.

    Each place is a shard for the draws from ``since`` to below ``until`` of a group. The largest group chooses first.
    A group that does not fit where it wants goes to the fullest shard that holds it, or is split over the emptiest.
    """
    room, found = list(capacities), []
    for size, to, bucket in sorted(groups, reverse=True):
        fitting = [to] if room[to] >= size else [s for s, free in enumerate(room) if free >= size]
        parts, left = [], size
        while left:
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            part = min(left, room[shard]) if room[shard] > 0 else left
            parts.append((shard, size - left, size - left + part))
            room[shard] -= part
            left -= part
        if parts != [(to, 0, size)]:
            for shard, since, until in parts:
                ends = {"since": since * DRAWS // size, "until": until * DRAWS // size}
                found.append({"aim": to, "group": bucket, "place": shard, **ends})
    return found


def propagate(links: DataFrame, capacities: list[int]) -> DataFrame:
    """Shards for linked documents: (id, shard, loose) from links (id, hub), with about ``capacities`` rows in each.

    Links with nulls, repeated links and hubs with one document are ignored. Of shards with equally many documents of
    a hub, a hash picks one. Documents of a hub that no shard could hold whole are ``loose``.
    """
    spark, shards = links.sparkSession, len(capacities)
    links = links.where("id is not null and hub is not null").select("id", F.xxhash64("hub").alias("hub")).distinct()
    sizes = links.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1")
    links = written(links.join(sizes, "hub").select("id", "hub", (F.col("n") * LARGE >= min(capacities)).alias("large")), "links")
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    labels = written(links.select("id").distinct().withColumn("shard", start).withColumn("loose", F.lit(False)), "labels")
    for _ in range(MAX_ROUNDS):
        votes = links.join(labels, "id").groupBy("hub", "shard").agg(F.count("*").alias("n"))
        leading = F.max(F.struct("n", F.xxhash64("hub", "shard").alias("tie"), "shard"))
        wishes = (
            links.join(votes.groupBy("hub").agg(leading.alias("to")), "hub")
            .groupBy("id")
            .agg(F.max(F.struct("to.n", "hub", "to.shard", "large")).alias("wish"))
        )
        small = F.pmod(F.xxhash64("wish.hub", F.lit("move")), F.lit(MOVE_BUCKETS))
        draw = F.xxhash64(F.when(F.col("wish.large"), F.xxhash64("id")).otherwise(F.col("wish.hub")), F.lit("draw"))
        wanted = labels.join(wishes, "id").select(
            "id",
            "shard",
            F.col("wish.shard").alias("to"),
            F.when(F.col("wish.large"), F.col("wish.hub")).otherwise(small).alias("bucket"),
            F.pmod(draw, F.lit(DRAWS)).alias("draw"),
            "wish.large",
        )
        wanted = written(wanted, "moves")
        groups = wanted.groupBy("to", "bucket").agg(F.count("*").alias("n")).select("n", "to", "bucket")
        moves = json.dumps(places([tuple(r) for r in groups.collect()], capacities))
        fields = "array<struct<aim int, `group` long, place int, since long, until long>>"
        moves = spark.range(1).select(F.inline(F.from_json(F.lit(moves), fields)))
        here = "to = aim and bucket = `group` and draw >= since and draw < until"
        shard = F.coalesce("place", "to")
        labels = written(
            wanted.join(F.broadcast(moves), F.expr(here), "left").select(
                "id",
                shard.alias("shard"),
                F.coalesce(F.col("large") & (F.col("until") - F.col("since") < DRAWS), F.lit(False)).alias("loose"),
                (shard != F.col("shard")).alias("moved"),
            ),
            "labels",
        )
        if labels.where("moved").isEmpty():
            break
    return labels.select("id", "shard", "loose")


def ranked(rows: DataFrame, group: str, key: str, last: str) -> DataFrame:
    """The same rows with ``rank``, gapless from 0 within each group, however large the group.

    Rows where the column ``last`` is true come after all others of their group. Rows are ranked within hashed buckets; a small table of bucket sizes says where each bucket begins.
    """
    count = rows.count()
    buckets = max(1024, count // 100_000)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)) + F.when(F.col(last), buckets).otherwise(0))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    begins = sizes.select(group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begins"))
    within = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(key))
    return (
        rows.withColumn("within", within)
        .join(begins, [group, "bucket"])
        .withColumn("rank", F.col("begins") + F.col("within") - 1)
        .drop("bucket", "within", "begins")
    )


def balanced_shards(documents: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents, keyed by ``id``, with ``shard`` and ``slot``, gapless from 0; shard sizes differ by one at most.

    Rows with the same id go to the same shard as far as it has room. No documents give no rows. Documents' own
    columns named shard, slot, label, loose or rank are replaced.
    """
    documents = documents.drop("shard", "slot", "label", "loose", "rank")
    count = documents.count()
    capacities = [count // shards + (s < count % shards) for s in range(shards)]
    labels = propagate(links, capacities).withColumnRenamed("shard", "label")
    placed = documents.join(labels, "id", "left").fillna(-1, "label")
    loads = {r["label"]: r["n"] for r in placed.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # Documents without a label, then those beyond their shard's capacity, fill the free places from the first shard on.
    kept = [min(c, loads.get(s, 0)) for s, c in enumerate(capacities)]
    waiting, free = [loads.get(-1, 0)], [0]
    for s, capacity in enumerate(capacities):
        waiting.append(waiting[-1] + loads.get(s, 0) - kept[s])
        free.append(free[-1] + capacity - kept[s])
    at = lambda values, index: F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)
    label, rank = F.col("label"), F.col("rank")
    stays = (label >= 0) & (rank < at(kept, label))
    turn = F.when(label < 0, rank).otherwise(rank - at(kept, label) + at(waiting, label))
    into = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in free[1:]]), lambda end: end <= F.col("turn")))
    return (
        ranked(placed, "label", "id", last="loose")
        .withColumn("turn", turn)
        .withColumn("into", into)
        .withColumn("shard", F.when(stays, label).otherwise(F.col("into")).cast("int"))
        .withColumn("slot", F.when(stays, rank).otherwise(F.col("turn") - at(free, "into") + at(kept, "into")))
        .drop("label", "loose", "rank", "turn", "into")
    )


def _text_facts(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("hub"),
    ]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; copies of a text share a shard."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), *_text_facts(F.col("text")))
    documents = written(documents, "documents")
    return balanced_shards(documents, documents.select("id", "hub")).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
