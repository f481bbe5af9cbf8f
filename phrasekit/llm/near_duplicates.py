"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes a set of shingle hashes. Texts with equal sets are one node from here on.
2. MinHash samples, cut into bands, put similar nodes into common buckets. Nodes alone in their buckets are done.
3. Each node is compared with the first of its buckets. Odd sketches, parity bitmaps of the MinHash samples, estimate
   the similarity from the population count of their XOR; likely pairs are confirmed on the full sets.
4. What is left are pairs whose nodes are still in different groups. They are compared in small tiles by parity bitmaps
   of the full sets: as many bits differ as the sets differ in elements, at most, so the others are proven apart.
   Pairs that pass are confirmed on the full sets as well.

No bucket is ever expanded into all its pairs, and no task holds more than two tiles of a bucket. Rows of a bucket's
largest group are compared with the other rows only, so a stranger among many copies costs one pass over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm import bloom
from phrasekit.llm.common import components, read, written
from phrasekit.llm.shingles import mix, shingles

#: 32 bands of 5 samples miss a pair of similarity 0.8 once in 300,000 times, one of 0.85 once in 100 million.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
#: Estimates may be this much too low: five standard deviations of 160 samples.
SLACK = 0.15
TILE = 512

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1_001, SAMPLES + 1_001, dtype=np.uint64))


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of the sample functions; ``found`` is not empty."""
    parts = (found[i : i + 4096, None] for i in range(0, len(found), 4096))
    return np.minimum.reduce([((part + _SHIFTS) * _FACTORS).min(axis=0) for part in parts])


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key for each band."""
    bands = mix(samples.reshape(BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return mix(bands * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64))


def parity(hashes: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of 64 x ``words`` bits in which each hash flips one."""
    odd = np.bincount((hashes % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """MinHash samples folded into a parity bitmap."""
    return parity(mix(samples ^ _SHIFTS), SKETCH_WORDS)


def _estimate(one: Column, other: Column) -> Column:
    """Similarity by odd sketches: half the differing samples' flips meet in a bit now and then, which is made up for."""
    differing = F.aggregate(
        F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    bits = 64 * SKETCH_WORDS
    flips = -bits / 2 * F.log(F.greatest(1 - 2 * differing / bits, F.lit(1e-6)))
    return 1 - flips / (2 * SAMPLES)


def _facts(documents: DataFrame, size: int) -> DataFrame:
    """(id, n, one, two, keys): number of shingles, a digest of the set in two parts, and the bucket keys."""
    schema = pa.schema(
        [("id", pa.int64()), ("n", pa.int64()), ("one", pa.int64()), ("two", pa.int64()), ("keys", pa.list_(pa.int64()))]
    )

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, found in shingles(batch["text"], size):
                signed = lambda value: int(np.uint64(value).view(np.int64))
                one, two = found.sum(dtype=np.uint64), mix(found ^ np.uint64(size)).sum(dtype=np.uint64)
                keys = band_keys(minhash(found)).view(np.int64) if len(found) else None
                rows.append((batch["id"][row].as_py(), len(found), signed(one), signed(two), keys))
            if rows:
                columns = zip(*rows, strict=True)
                arrays = [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return documents.mapInArrow(facts, "id long, n long, one long, two long, keys array<long>")


def _likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the ids, and few others."""
    if ids.count() > bloom.MAX_KEYS:
        return documents.join(ids, "id", "left_semi")
    wanted = documents.sparkSession.sparkContext.broadcast(bloom.build(ids, F.xxhash64("id")))

    @F.arrow_udf("boolean")
    def may_be_wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_contain(wanted.value, hashes.to_numpy(zero_copy_only=False)))

    return documents.where(may_be_wanted(F.xxhash64("id")))


def _sets(documents: DataFrame, size: int) -> DataFrame:
    """(id, n, sketch, bits, found) of the documents: both bitmaps and the full set."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("sketch", longs), ("bits", longs), ("found", longs)])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 512) for batch in batches for i in range(0, batch.num_rows, 512)):
            rows = []
            for row, found in shingles(batch["text"], size):
                if len(found):
                    sketch = odd_sketch(minhash(found))
                    bits = parity(found, 1 << max(0, (len(found) // 16).bit_length()))
                    arrays = [values.view(np.int64) for values in (sketch, bits, found)]
                    rows.append((batch["id"][row].as_py(), len(found), *arrays))
            if rows:
                columns = zip(*rows, strict=True)
                arrays = [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return documents.mapInArrow(sets, "id long, n long, sketch array<long>, bits array<long>, found array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose full sets are similar enough."""
    full = lambda end: sets.select(F.col("id").alias(end), F.col("found").alias(f"found_{end}"))
    shared = F.size(F.array_intersect("found_a", "found_b"))
    union = F.size("found_a") + F.size("found_b") - F.col("shared")
    both = pairs.select("a", "b").join(full("a"), "a").join(full("b"), "b").withColumn("shared", shared)
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """A parity bitmap at a smaller size: its parts XORed."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def possible_pairs(sizes: np.ndarray, bits: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Pairs (i, j), i < j, of different groups that aren't proven less similar than ``percent``.

    Similar sets differ in at most (1 - s) / (1 + s) of their joint size, and bitmaps never differ in more bits.
    """
    found, lengths = [], np.array([len(b) for b in bits])
    for words in set(lengths.tolist()):
        own, others = np.flatnonzero(lengths == words), np.flatnonzero(lengths >= words)
        small, large = np.array([bits[i] for i in own]), np.array([folded(bits[i], words) for i in others])
        for row, i in enumerate(own):
            most = (100 - percent) * (sizes[i] + sizes[others])
            near = (groups[others] != groups[i]) & (np.abs(sizes[others] - sizes[i]) * (100 + percent) <= most)
            near &= (others > i) | (lengths[others] > words)  # each pair once
            near = np.flatnonzero(near)
            differ = np.bitwise_count(large[near] ^ small[row]).sum(axis=1, dtype=np.int64)
            near = near[differ * (100 + percent) <= most[near]]
            found += [(min(i, j), max(i, j)) for j in others[near]]
    return np.array(found, np.int64).reshape(-1, 2)


def _across_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) within a bucket, of different groups, that may be similar; from (key, id, group).

    The largest group of a bucket and its other rows are dealt into tiles apart, numbered below 0 and from 0 on. Tiles
    of other rows meet each other and those of the largest group; the latter don't meet among themselves.
    """
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("size"))
    mixed = mixed.where("size > largest.size").select(
        "key",
        F.col("largest.group").alias("largest"),
        F.ceil(F.col("largest.size") / TILE).cast("int").alias("large"),
        F.ceil((F.col("size") - F.col("largest.size")) / TILE).cast("int").alias("small"),
    )
    mixed = written(mixed, "mixed_buckets")  # so that the join can split a large bucket
    within = lambda tiles: F.pmod(F.xxhash64("id"), F.col(tiles)).cast("int")
    in_largest = F.col("group") == F.col("largest")
    others = F.sequence(F.when(in_largest, F.lit(0)).otherwise(-F.col("large")), F.col("small") - 1)
    rows = members.join(mixed, "key").select(
        "key", "id", "group", F.when(in_largest, -1 - within("large")).otherwise(within("small")).alias("tile"), others.alias("others")
    )
    rows = rows.join(sets.select("id", "n", "bits"), "id").withColumn("other", F.explode("others"))
    rows = rows.select("key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "group", "n", "bits")

    def compare(rows: pa.Table) -> pa.Table:
        ids, tiles = rows["id"].to_numpy(), rows["tile"].to_numpy()
        bits = [np.array(b, np.int64).view(np.uint64) for b in rows["bits"].to_pylist()]
        pairs = possible_pairs(rows["n"].to_numpy(), bits, rows["group"].to_numpy(), percent)
        if rows["low"][0] != rows["high"][0]:  # pairs within a tile are found where it meets itself
            pairs = pairs[tiles[pairs[:, 0]] != tiles[pairs[:, 1]]]
        pairs = ids[pairs]
        return pa.table({"a": pairs.min(axis=1, initial=2**62), "b": pairs.max(axis=1, initial=-(2**62))})

    return rows.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among documents (id, text): (id, n_shingles, component_id).

    Documents are linked if ``percent`` of the union of their shingles of ``size`` words is shared; ``component_id`` is
    the smallest id that links lead to. Documents without words, and rows without an id, link with nothing. Rows with
    the same id are one node. Other columns are ignored; no documents give no rows.
    """
    documents = documents.select("id", "text")
    facts = written(_facts(documents, size), "shingles")
    digest = ["one", "two", "n"]
    usable = facts.where("n > 0 and id is not null")
    # Written, so that the joins below can split what many copies share.
    first = written(usable.groupBy(*digest).agg(F.min("id").alias("first")), "first")
    copies = facts.join(first, digest, "left")
    node = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("first")).otherwise(F.col("id"))

    keys = copies.where("id = first").select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = written(keys.join(shared, "key").select("key", "id", "leader"), "buckets")
    sets = written(_sets(_likely(documents, members.select("id").distinct()), size), "sets")

    sketches = lambda end: sets.select(F.col("id").alias(end), F.col("sketch").alias(f"sketch_{end}"))
    stars = members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    likely = stars.join(sketches("a"), "a").join(sketches("b"), "b")
    likely = likely.where(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= percent / 100 - SLACK)
    links = written(_confirmed(likely, sets, percent), "links")
    groups = components(links)

    known = members.select("key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = written(known.select("key", "id", F.coalesce("component", "id").alias("group")), "members")
    more = written(_confirmed(_across_groups(known, sets, percent), sets, percent), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    found = copies.select("id", F.col("n").alias("n_shingles"), node.alias("node")).join(groups, "node", "left")
    return found.select("id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85% of shared three-word shingles, and the one kept of each."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(documents, size=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
