"""Balanced sharding on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of cells, and a row belongs to the shard of the next
point clockwise from its own cell. Each shard takes a fixed share of the rows; rows that find it
full go on clockwise to the next shard with room. The rows of a cell are alike to the ring, so
the overflow is settled on the number of rows in each cell, a table of fixed size, and each row
finds its shard and slot from its rank in its cell.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import read_documents, stored, text_or_empty, with_rank

SHARDS = 8
POINTS = 128
CELLS = 16_384


def ring_owners(shards: int, points: int = POINTS) -> list[int]:
    """The shard that owns each cell. A shard's points do not depend on the other shards."""
    at: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for k in range(points):
            digest = hashlib.sha256(f"{shard}/{k}".encode()).digest()
            cell = int.from_bytes(digest[:8]) % CELLS
            at[cell] = min(at.get(cell, (digest, shard)), (digest, shard))
    owner, owners = at[min(at)][1], [0] * CELLS
    for cell in reversed(range(CELLS)):
        owner = owners[cell] = at[cell][1] if cell in at else owner
    return owners


def settle(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of (cell, first rank, end rank, shard, first slot) that fill every shard to its share.

    Shares differ by at most one row. Each cell's own shard first takes what fits, in ring order;
    what is left goes on clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slot, taken, runs = [0] * shards, dict.fromkeys(counts, 0), []

    def take(cell: int, shard: int) -> None:
        if n := min(counts[cell] - taken[cell], room[shard]):
            runs.append((cell, taken[cell], taken[cell] + n, shard, slot[shard]))
            taken[cell] += n
            slot[shard] += n
            room[shard] -= n

    for cell in sorted(counts):
        take(cell, owners[cell])
    for cell in sorted(counts):
        step = cell
        while taken[cell] < counts[cell]:
            step = (step + 1) % CELLS
            take(cell, owners[step])
    return runs


def assign_shards(docs: DataFrame, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; row counts differ by at most one.

    ``size`` is the text's UTF-8 bytes plus 1. Null text counts as empty, and null ids share a
    cell. Rows that repeat an id are placed one by one. An empty table gives no rows.
    """
    text = text_or_empty()
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              (F.octet_length(text) + 1).cast("bigint").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
                  .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")), "sharded_rows")
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # at most CELLS rows
    runs = docs.sparkSession.createDataFrame(
        settle(counts, ring_owners(shards, points), shards),
        "cell int, first bigint, end bigint, shard int, first_slot bigint")
    ranked = with_rank(rows, "cell", ["doc_id", "size", "text_crc32"], max(counts.values(), default=0))
    # Cells and shards bound the number of runs, so they are always small enough to broadcast.
    return ranked.join(F.broadcast(runs), "cell").filter("rank >= first AND rank < end").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one."""
    return assign_shards(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
