"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring.  A row belongs to the first point clockwise from the hash of
its key.  Each shard takes a fixed number of rows; rows that find their shard full go on clockwise to
the next point whose shard has room.  The places add up to the number of rows, so shard sizes differ
by one at most, while most rows stay where the plain ring puts them when shards are added.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table

RING_BITS = 14
POINTS_PER_SHARD = 64
SEGMENT = "array<struct<cell int, first bigint, last bigint, shard int, slot bigint>>"


def ring_points(shards: int, points_per_shard: int = POINTS_PER_SHARD,
                ring_bits: int = RING_BITS) -> list[tuple[int, int]]:
    """(ring cell, shard) of every virtual node, in ring order; a shard's nodes do not depend on
    how many other shards there are."""
    def cell(shard: int, point: int) -> int:
        digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
        return int.from_bytes(digest[:8], "big") >> (64 - ring_bits)

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points_per_shard))


def fill_ring(counts: dict[int, int], points: list[tuple[int, int]], shards: int) -> list[dict]:
    """Which rows of each ring cell go to which shard, as runs of positions inside the cell.

    ``counts`` holds the rows of each cell.  First every shard takes, in ring order, the rows that
    are its own, up to its capacity; then what is left over moves on clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, left = [], []

    def put(cell: int, first: int, shard: int, most: int) -> int:
        n = min(most, room[shard] - used[shard])
        if n > 0:
            runs.append({"cell": cell, "first": first, "last": first + n - 1, "shard": shard,
                         "slot": used[shard]})
            used[shard] += n
        return n

    cells = [c for c, _ in points]
    for cell in sorted(counts):
        at = bisect_left(cells, cell) % len(points)
        done = put(cell, 0, points[at][1], counts[cell])
        if done < counts[cell]:
            left.append((cell, done, at))
    for cell, done, at in left:
        while done < counts[cell]:
            at = (at + 1) % len(points)
            done += put(cell, done, points[at][1], counts[cell] - done)
    return runs


def shard_rows(df: DataFrame, key: str, shards: int, points_per_shard: int = POINTS_PER_SHARD,
               ring_bits: int = RING_BITS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 inside the shard) to every row.

    Only the number of rows in each of the 2 ** ring_bits ring cells comes to the driver.  Rows with a
    null key share one cell; rows with equal keys are told apart by their other columns, and rows equal in
    every column take neighbouring slots.  An empty table stays empty.  Existing columns named shard or
    slot are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    df = df.drop("shard", "slot")
    cell = F.shiftrightunsigned(F.xxhash64(key), 64 - ring_bits).cast("int")
    counts = {r["cell"]: r["n"] for r in df.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    runs = fill_ring(counts, ring_points(shards, points_per_shard, ring_bits), shards)
    table = (df.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(json.dumps(runs)), SEGMENT)))
             .select(F.struct("*").alias("_run")))
    others = [c for c, kind in df.dtypes if c != key and "map<" not in kind and kind != "variant"]
    inside = Window.partitionBy("_cell").orderBy(key, *others)
    placed = df.withColumn("_cell", cell).withColumn("_i", F.row_number().over(inside) - 1)
    return (placed.join(F.broadcast(table), (F.col("_cell") == F.col("_run.cell"))
                        & F.col("_i").between(F.col("_run.first"), F.col("_run.last")))
            .select(*df.columns, "_run.shard", (F.col("_run.slot") + F.col("_i") - F.col("_run.first")).alias("slot")))


def balanced_document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents over 16 shards whose row counts differ by one at most."""
    text = F.col("text")
    documents = read_table(spark, location, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(documents, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
