"""Shards of nearly equal size whose groups of equal texts stay together.

Groups are packed by best-fit-decreasing: from the largest to the smallest,
each enters the bin whose remaining capacity is the tightest that still
suffices. A balanced tree over the remaining capacities finds that bin.

One packing of all groups would be a single task, so it is done twice. Blocks
of groups are first packed, side by side, into cells: bins of a small part of a
shard. The cells of all blocks, a few thousand however large the table is, are
then packed into the shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import stored

#: Least number of cells in a shard: shards differ by about one cell.
CELLS = 256
#: Groups that one task packs into cells.
BLOCK_GROUPS = 500_000


class Capacities:
    """Bins by remaining capacity: a complete binary tree over all capacities, of which only used nodes are stored."""

    def __init__(self, largest: int):
        self.leaves = 1 << max(1, largest.bit_length())
        self.below: dict[int, int] = defaultdict(int)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def __len__(self) -> int:
        return self.below[1]

    def add(self, capacity: int, number: int) -> None:
        self.bins[capacity].append(number)
        self._count(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least capacity of at least ``size``; its capacity and number."""
        below, node = self.below, size + self.leaves
        if size >= self.leaves:
            return None
        while not below.get(node):
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not below.get(2 * node))
        return self._take(node - self.leaves)

    def take_widest(self) -> tuple[int, int]:
        """Remove the bin with the greatest capacity; its capacity and number."""
        node = 1
        while node < self.leaves:
            node = 2 * node + bool(self.below.get(2 * node + 1))
        return self._take(node - self.leaves)

    def _take(self, capacity: int) -> tuple[int, int]:
        self._count(capacity, -1)
        return capacity, self.bins[capacity].pop()

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.below[node] += by
            node >>= 1


def into_fixed_bins(sizes: Iterable[int], capacity: int) -> list[int]:
    """Bin of each size when bins of ``capacity`` are opened as needed; a larger size gets a bin of its own."""
    sizes = [int(s) for s in sizes]
    open_, bins, placed = Capacities(capacity), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = open_.take_tightest(sizes[i]) if sizes[i] <= capacity else None
        if found is None:
            found, bins = (max(capacity, sizes[i]), bins), bins + 1
        left, placed[i] = found[0] - sizes[i], found[1]
        if left:
            open_.add(left, placed[i])
    return placed


def into_equal_bins(sizes: Iterable[int], bins: int) -> list[int]:
    """Bin of each size when exactly ``bins`` bins shall be about equally full.

    A size above an equal share gets a bin of its own and the others share the
    rest. What fits nowhere enters the bin with the greatest remaining capacity.
    """
    sizes = [int(s) for s in sizes]
    order, placed = sorted(range(len(sizes)), key=lambda i: -sizes[i]), [0] * len(sizes)
    left, alone = sum(sizes), 0
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > left:
        placed[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    share = -(-left // (bins - alone))
    # Capacities count from the size that overfull bins may reach, so that none is negative.
    spare = left
    room = Capacities(share + spare)
    for number in range(alone, bins):
        room.add(share + spare, number)
    for i in order[alone:]:
        capacity, number = room.take_tightest(sizes[i] + spare) or room.take_widest()
        placed[i] = number
        room.add(capacity - sizes[i], number)
    return placed


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``documents(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 8, and rows of one text share a
    shard. Shards hold nearly equal sums of sizes, as far as single groups
    allow: one above an equal share has a shard of its own. ``slot`` numbers a
    shard's rows from 0 without gaps, in the table's order. Null and empty texts
    are one group; repeated rows and rows without an id are placed like others.
    An empty table gives an empty result, and a small one may leave shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    # Two texts whose hashes are equal would share a shard too, which does no harm.
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("same"),
            F.monotonically_increasing_id().alias("at"),
        ),
        "sized-texts",
    )
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).first()
    capacity = max(1, (total["bytes"] or 0) // (shards * CELLS))
    blocks = max(1, -(-total["n"] // BLOCK_GROUPS))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("same")
        return block.assign(cell=np.array(into_fixed_bins(block["bytes"], capacity), np.int64))

    celled = stored(
        groups.withColumn("block", F.pmod(F.hash("same"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(pack, "same long, bytes long, block int, cell long"),
        "cells",
    )
    # At most 2 * shards * CELLS cells and one more for each block, whatever the table's size.
    cells = celled.groupBy("block", "cell").agg(F.sum("bytes").alias("bytes")).orderBy("block", "cell").toPandas()
    cells["shard"] = np.array(into_equal_bins(cells["bytes"], shards), np.int32)
    shard_of = documents.sparkSession.createDataFrame(cells[["block", "cell", "shard"]], "block int, cell long, shard int")
    grouped = celled.join(F.broadcast(shard_of), ["block", "cell"]).select("same", "shard")

    # The upper bits of ``at`` tell the part of the table a row was read from.
    placed = stored(rows.join(grouped, "same").withColumn("part", F.shiftright("at", 33)).drop("same"), "placed-texts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return placed.withColumn("nth", nth).join(first, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot")
    )
