"""Exact-size seeded sampling and per-group ranks without a per-group sort.

``mark_smallest`` flags, in each group, the ``m_g`` rows with the smallest
random draw: an exact uniform sample without replacement. A per-group
``row_number`` would sort every group inside one task, which fails when one
group holds a third of the rows. Instead the draw range is cut into buckets,
bucket counts are aggregated (map-side combined), and the bucket that holds
each group's m-th draw is cut again until it has at most ``bucket_rows``
rows. Only these are ranked to find the exact threshold.

``group_ranks`` gives each row a dense 0-based position inside its group in
a fixed order: rows are spread over tiles by a hash, tile sizes are
counted, and a row's position is its tile's offset plus its rank inside the
tile. Draws "with replacement" then become equi-joins on (group, position).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 50_000
# A draw is read as a whole number of 48 bits, 12 more in each pass over the rows near the threshold.
DRAW_BITS, STEP_BITS = 48, 12


def _lit_map(d: dict) -> Column:
    if not d:
        return F.create_map()
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def group_sizes(df: DataFrame, group_col: str | None) -> dict:
    """Row count per group on the driver (one entry when ``group_col`` is None)."""
    if group_col is None:
        return {None: df.count()}
    return {r[0]: int(r[1]) for r in df.groupBy(group_col).count().collect()}


def first_rows(df: DataFrame, order: list[str], most: int) -> list:
    """The ``most`` first rows by ``order`` and then all other columns.

    One task gathers them, so that the driver gets these rows alone and not as many from every task.
    """
    columns = [*order, *[c for c in df.columns if c not in order]]
    return df.orderBy(*order).limit(most).agg(F.sort_array(F.collect_list(F.struct(*columns)))).first()[0]


def mark_smallest(
    df: DataFrame,
    draw_col: str,
    id_col: str,
    quotas: dict,
    group_col: str | None = None,
    out: str = "selected",
    sizes: dict | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add boolean ``out``: the row is among the ``quotas[g]`` smallest ``(draw, id)`` of its group.

    ``draw_col`` holds doubles in [0, 1). ``quotas`` maps a group value (or
    None without ``group_col``) to its sample size.
    """
    if sizes is None:
        sizes = group_sizes(df, group_col)
    gkey = F.col(group_col) if group_col else F.lit(None).cast("string")
    take_all = {g for g in sizes if quotas.get(g, 0) >= sizes[g]}
    # Per group still open: leading bits of the draw that holds the threshold, its rank among those rows, their number.
    edges = {g: (0, quotas[g], sizes[g]) for g in sizes if 0 < quotas.get(g, 0) < sizes[g]}
    bits = F.floor(F.col(draw_col) * (1 << DRAW_BITS)).cast("long")
    known = 0

    def on_edge():
        lead = F.shiftright(bits, DRAW_BITS - known)
        cond = F.lit(False)
        for g, (prefix, _, _) in edges.items():
            cond = cond | (((gkey == F.lit(g)) if group_col else F.lit(True)) & (lead == prefix))
        return df.where(cond)

    while known < DRAW_BITS and any(n > bucket_rows for _, _, n in edges.values()):
        rows = on_edge()
        known += STEP_BITS
        bucket = F.shiftright(bits, DRAW_BITS - known).alias("b")
        counts: dict = {}
        for r in rows.groupBy(gkey.alias("g"), bucket).count().collect():  # at most 2^STEP_BITS rows a group
            counts.setdefault(r["g"], []).append((r["b"], int(r["count"])))
        for g, (_, rank, _) in edges.items():
            for b, n in sorted(counts[g]):
                if n >= rank:
                    edges[g] = (b, rank, n)
                    break
                rank -= n

    thresholds: dict = {}
    if edges:
        w = Window.partitionBy("g").orderBy("d", "i")
        ranked = on_edge().select(gkey.alias("g"), F.col(draw_col).alias("d"), F.col(id_col).alias("i"))
        ranked = ranked.withColumn("rn", F.row_number().over(w))
        ranks = {g: rank for g, (_, rank, _) in edges.items()}
        want = F.element_at(_lit_map(ranks), F.col("g")) if group_col else F.lit(ranks[None])
        for r in ranked.where(F.col("rn") == want).collect():
            thresholds[r["g"]] = (float(r["d"]), r["i"])
    pos = F.struct(F.col(draw_col).alias("d"), F.col(id_col).alias("i"))
    sel = F.lit(False)
    if take_all:
        sel = gkey.isin(*take_all) if group_col else F.lit(True)
    for g, (d, i) in thresholds.items():
        in_g = (gkey == F.lit(g)) if group_col else F.lit(True)
        sel = sel | (in_g & (pos <= F.struct(F.lit(d).alias("d"), F.lit(i).alias("i"))))
    return df.withColumn(out, sel)


def group_ranks(
    df: DataFrame, group_col: str, id_col: str, out: str = "position", tile_rows: int = DEFAULT_BUCKET_ROWS,
    sizes: dict | None = None,
) -> DataFrame:
    """Add ``out``: a dense 0-based position of the row inside its group.

    The order is (tile, id) with tile = hash(id) mod T_g, which is fixed by
    the data alone; each tile holds about ``tile_rows`` rows, so no task
    ranks more than a tile.
    """
    if sizes is None:
        sizes = group_sizes(df, group_col)
    tiles = {g: max(1, math.ceil(n / tile_rows)) for g, n in sizes.items()}
    t_expr = F.element_at(_lit_map({g: t for g, t in tiles.items() if g is not None}), F.col(group_col))
    with_t = df.withColumn("__tile", F.pmod(F.xxhash64(F.col(id_col)), t_expr).cast("int"))
    before = Window.partitionBy(group_col).orderBy("__tile").rowsBetween(Window.unboundedPreceding, -1)
    counts = with_t.groupBy(group_col, "__tile").agg(F.count("*").alias("__n"))
    offsets = counts.select(group_col, "__tile", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    w = Window.partitionBy(group_col, "__tile").orderBy(id_col)
    joined = with_t.withColumn("__rn", F.row_number().over(w)).join(offsets, [group_col, "__tile"])
    return joined.withColumn(out, (F.col("__offset") + F.col("__rn") - 1).cast("long")).drop("__tile", "__rn", "__offset")


def largest_remainder(sizes: dict, fraction: float) -> dict:
    """Per-group quotas summing to ceil(fraction * n), each within 1 of fraction * n_g.

    Exact rational arithmetic; extra units go to the largest remainders,
    ties to the larger group, then to the smaller group value.
    """
    f = Fraction(str(fraction))
    n = sum(sizes.values())
    total = math.ceil(f * n)
    base = {g: math.floor(f * c) for g, c in sizes.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda g: (-(f * sizes[g] - base[g]), -sizes[g], str(g)))
    for g in order[:left]:
        base[g] += 1
    return base
