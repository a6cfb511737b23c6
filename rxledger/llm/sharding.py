"""Dealing rows into shards of equal size by histogram sort.

Every row gets a 63-bit key that puts rows of one group (equal texts) side by
side. The key range is cut into cells, and all partitions count the exact bytes
in each. Where the wanted share of bytes ends inside a cell too heavy for the
tolerance, that cell is cut and counted again, until every splitter is good
enough. Only then are the rows exchanged, once. The driver sees sums of cells,
never rows.

A group is split between neighbouring shards only where balance needs it, and then
however many rows it has. Rows that agree in both group and row value share a key and
stay together.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.frames import free_name, saved

KEY_BITS = 63
GROUP_SHIFT = 31  # the bits below tell the rows of a group apart
FIRST_BITS = 15
NEXT_BITS = 8  # the rest of the key is a whole number of such steps
PART_BYTES = 32 << 20
MOST_PARTS = 1 << 15
TOLERANCE = 1e-3


def sort_key(group: Column, row: Column) -> Column:
    """32 bits of the group's hash, then 31 bits of the row's."""
    upper = F.shiftleft(F.xxhash64(group).bitwiseAND(F.lit(0xFFFFFFFF)), GROUP_SHIFT)
    return upper.bitwiseOR(F.xxhash64(row).bitwiseAND(F.lit(0x7FFFFFFF)))


def find_splitters(sized: DataFrame, n: int, parts: int = 1, tolerance: float = TOLERANCE) -> list[int]:
    """n - 1 keys that cut the rows (columns ``key`` and ``size``) into n runs of like
    bytes. Every ``parts``-th key is the border of a shard of ``parts`` runs.

    Borders of shards miss the wanted share by at most ``tolerance`` of it or the bytes
    of the largest row; within that, no group is split. The other keys only deal a
    shard's rows to tasks and may miss by the bytes of a run.
    """
    total, largest = sized.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return [0] * (n - 1)
    splitters, shift = {}, KEY_BITS - FIRST_BITS
    # for each cell to be cut: the bytes below it and the splitters wanted inside
    wanted: dict[int | None, tuple[int, list[int]]] = {None: (0, list(range(1, n)))}
    while any(inside for _, inside in wanted.values()):
        rows = sized if None in wanted else sized.where(F.shiftright("key", shift + NEXT_BITS).isin(list(wanted)))
        counted = rows.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        cells: dict[int | None, list[tuple[int, int]]] = {}
        for cell, size in sorted(counted):
            cells.setdefault(None if None in wanted else cell >> NEXT_BITS, []).append((cell, size))
        border = max(tolerance * total / n * parts, 2 * largest if shift >= GROUP_SHIFT else 0)
        heavy: dict[int | None, tuple[int, list[int]]] = {}
        for parent, (below, inside) in wanted.items():
            ends = list(accumulate((size for _, size in cells[parent]), initial=below))
            for k in inside:
                target = total * k / n
                at = min(bisect_right(ends, target), len(ends) - 1) - 1
                cell, size = cells[parent][at]
                if shift == 0 or size <= (2 * total / n if k % parts else border):
                    splitters[k] = cell + (target - ends[at] > size / 2) << shift
                else:
                    heavy.setdefault(cell, (ends[at], []))[1].append(k)
        wanted, shift = heavy, shift - NEXT_BITS
    # a border found inside a cell may have passed other keys that lie at its end
    borders = [0, *(splitters[k] for k in range(parts, n, parts)), 2**KEY_BITS - 1]
    return [min(max(splitters[k], borders[k // parts]), borders[k // parts + 1]) for k in range(1, n)]


def count_at_most(sorted_values: list[int], key: Column) -> Column:
    """How many of the sorted values are at most ``key``, by binary search."""
    if not sorted_values:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(sorted_values).bit_length()))]
    padded = F.lit(sorted_values + [2**63 - 1] * (2 * steps[0] - len(sorted_values)))
    return F.aggregate(F.lit(steps), F.lit(0), lambda n, step: n + F.when(F.get(padded, n + step - 1) <= key, step).otherwise(0))


def with_shards(
    docs: DataFrame, n_shards: int, size: Column, group: Column, row: Column, shard: str, slot: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """``docs`` with the number of each row's shard (from 0) and its slot in it
    (gapless from 0), as columns ``shard`` and ``slot``, names free in ``docs``.

    ``size`` is a row's bytes, at least 1. Rows of one ``group`` lie side by side,
    and ``row`` tells them apart. Nulls in any column are values like others.
    """
    return with_ordered_shards(docs, n_shards, size, sort_key(group, row), shard, slot, part_bytes)


def with_ordered_shards(docs: DataFrame, n_shards: int, size: Column, order: Column, shard: str, slot: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` dealt into shards as by :func:`with_shards`, but in the order of
    ``order``, a number of 63 bits that isn't negative.

    Shards differ in their bytes by no more
    than the tolerance or about the largest row. Shards over ``part_bytes`` are sorted in several
    parts, each in a task of its own, so no task holds a whole shard.
    """
    key, part = free_name(docs, "_key"), free_name(docs, "_part")
    sized = saved(docs.select(order.alias("key"), size.cast("long").alias("size")))
    total = sized.agg(F.sum("size")).first()[0] or 0
    parts = max(1, min(-(-total // n_shards // part_bytes), MOST_PARTS // n_shards))
    splitters = find_splitters(sized, n_shards * parts, parts)
    counts = dict(sized.groupBy(count_at_most(splitters, F.col("key")).alias("part")).count().collect())
    before = [0] * (n_shards * parts)
    for k in range(1, n_shards * parts):
        before[k] = before[k - 1] + counts.get(k - 1, 0) if k % parts else 0
    keyed = docs.withColumn(key, order).withColumn(part, count_at_most(splitters, F.col(key)))
    keyed = keyed.repartitionById(n_shards * parts, F.col(part))
    place = F.row_number().over(Window.partitionBy(part).orderBy(key)) - 1 + F.get(F.lit(before), F.col(part))
    return keyed.withColumns({shard: (F.col(part) / parts).cast("int"), slot: place.cast("long")}).drop(key, part)
