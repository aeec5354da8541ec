"""Balanced shards by consistent hashing with bounded loads.

Shards stand at many places (virtual nodes) of a ring of cells, and a document's id decides
its cell.  It belongs to the next shard clockwise.  A full shard takes no more, and the
documents beyond its bound go on clockwise to the next shard with room.  How many documents of
a cell each shard takes follows from the counts of the cells alone, so only those counts, one
per cell of the ring, pass through the driver.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carefabric.llm.columns import pack, unpack

CELLS = 1 << 14


def ring_owners(shards: int, places: int) -> np.ndarray:
    """For each cell the shards clockwise from it start at this index of the ring's places."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for place in range(places):
            digest = hashlib.blake2b(f"{shard}/{place}".encode(), digest_size=8).digest()
            taken.setdefault(int.from_bytes(digest, "big") % CELLS, shard)
    return np.array(sorted(taken.items()), dtype=np.int64)


def share_out(counts: dict[int, int], shards: int, slack: float, places: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, slot of the first) for the documents of all cells.

    First every shard takes from its own cells until it is full, then the rest goes clockwise.
    """
    total = sum(counts.values())
    room = [math.ceil(total * (1 + slack) / shards) if slack else total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    ring = ring_owners(shards, places)
    parts, left = [], []

    def take(cell: int, rank: int, shard: int) -> int:
        n = min(counts[cell] - rank, room[shard] - filled[shard])
        if n:
            parts.append((cell, rank, rank + n, shard, filled[shard]))
            filled[shard] += n
        return rank + n

    for cell in sorted(counts):
        place = int(np.searchsorted(ring[:, 0], cell)) % len(ring)
        rank = take(cell, 0, int(ring[place, 1]))
        if rank < counts[cell]:
            left.append((cell, rank, place))
    for cell, rank, place in left:
        while rank < counts[cell]:
            place = (place + 1) % len(ring)
            rank = take(cell, rank, int(ring[place, 1]))
    return parts


def assign_shards(docs: DataFrame, shards: int = 40, slack: float = 0.0, places: int = 100,
                  fallback: str = "text") -> DataFrame:
    """docs with `shard` (0 to shards - 1) and `slot` (0, 1, ... without gaps in each shard).

    No shard holds more than (1 + slack) times the mean.  Without slack the counts differ by one
    at most; some slack moves fewer documents when shards are added.  A row without doc_id is
    placed by the column `fallback`.  Repeated rows count one by one.  Columns called shard and slot are replaced.
    """
    spark = docs.sparkSession
    point = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64(fallback))
    placed = pack(docs, "doc_id", fallback).withColumns({"_point": point, "_cell": F.pmod(point, F.lit(CELLS)).cast("int")})
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    parts = spark.createDataFrame(share_out(counts, shards, slack, places) if counts else [],
                                  "_cell int, _first long, _end long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_point", "doc_id")
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    # One row per cell and one more per shard at most, whatever the size of docs.
    return unpack(ranked.join(F.broadcast(parts), "_cell").filter("_rank >= _first and _rank < _end")
                  .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first")), docs, "shard", "slot")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write assigned documents as one sub-folder of Parquet files per shard, to a new folder."""
    assigned.repartition("shard", F.pmod("slot", F.lit(16))).write.partitionBy("shard").parquet(folder)
