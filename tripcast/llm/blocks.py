"""Documents stored in blocks that ask the whole corpus about hashes of their content.

Finding text that documents share needs every document's hashes in one place, which as rows
would outweigh the documents many times. Here a block of documents sends its distinct hashes to
shards by hash range, packed in one binary value per shard, and each shard answers every block
with packed values in the same order. A block can work out again what it sent, so answers need
no keys. The blocks lie in a table bucketed by block, so the documents themselves are written
once and never shuffled, however often they ask.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import stored, text_or_empty
from tripcast.llm.words import mix
from tripcast.workspace import remove_folder, temporary_folder

BLOCK_BYTES = 2**21   # text in a block, as long as there are few shards
BYTES_A_SHARD = 128   # text that a block holds for each shard at least, so that it sends each some hashes
MOST_BYTES = 2**26    # text in a block in any case, but for a single longer one
SHARD_BYTES = 48 * 2**20  # text whose hashes one shard gets
ROW_BYTES = 100       # what a row weighs besides its text

ANSWERS = "block bigint, shard int, packed binary"

Work = Callable[..., pa.Table]  # of a block's rows and its answers in each earlier round


class Blocks:
    """``docs`` with their texts, in blocks of neighbouring rows and about equal size."""

    def __init__(self, docs: DataFrame, keep_rows: bool = False, block_bytes: int = BLOCK_BYTES, halves: bool = False,
                 content: str = "text"):
        """``content`` names the column that blocks ask about, a text or binary value.

        ``keep_rows`` also stores all other columns, as a struct named ``row``. With ``halves``, a
        block only holds texts whose checksum is even, or only odd ones, and so is its own number.
        """
        spark = docs.sparkSession
        self.spark, self.folder = spark, temporary_folder(spark, "blocks")
        self.table = f"blocks_{uuid.uuid4().hex}"
        row = [F.struct("*").dropFields(content).alias("row")] if keep_rows and len(docs.columns) > 1 else []
        value = F.coalesce(content, F.lit(b"")) if docs.schema[content].dataType.typeName() == "binary" else text_or_empty(content)
        half = F.crc32(value.cast("binary")) % 2 if halves else F.lit(0)
        columns = docs.select(F.col("doc_id").cast("bigint").alias("id"), value.alias(content), half.cast("bigint").alias("block"), *row)
        sizes = columns.agg(F.sum(F.octet_length(content)).alias("all"), F.max(F.octet_length(content)).alias("longest")).first()
        self.buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
        self.shards = max(self.buckets, -(-(sizes["all"] or 0) // SHARD_BYTES))
        with small_batches(spark, sizes["longest"] or 0):
            numbered(columns, content, min(max(block_bytes, BYTES_A_SHARD * self.shards), MOST_BYTES)) \
                .write.format("parquet").option("compression", "zstd").option("path", f"{self.folder}/rows") \
                .bucketBy(self.buckets, "block").saveAsTable(self.table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def ask(self, question: Callable[..., list[np.ndarray]], answer: Callable[..., np.ndarray],
            *earlier: DataFrame) -> DataFrame:
        """Put each block's question to the corpus; returns stored answers (block, shard, packed).

        ``question(rows, *earlier answers)`` gives equally long arrays, the first of them hashes
        in ascending order. ``answer(block numbers, *arrays)`` gets all that was sent to a shard
        and returns one value per entry.
        """
        def reply(sent: pa.Table) -> pa.Table:
            sizes, arrays = unpacked(sent)
            return packed(sent, sizes, answer(np.repeat(np.arange(len(sizes)), sizes), *arrays))

        return stored(self._sent(question, earlier).groupBy("shard").applyInArrow(reply, ANSWERS), "answers")

    def look_up(self, keys: Callable[..., np.ndarray], table: DataFrame, *earlier: DataFrame) -> DataFrame:
        """Each block's rows of ``table``: a bigint ``key`` without repeats and columns all float or all bigint.

        ``keys(rows, *earlier answers)`` gives a block's distinct keys as ``key_hashes``, ascending.
        The stored answer holds the other columns for each of them, zeros where the key is missing.
        """
        shards, names = self.shards, [c for c in table.columns if c != "key"]
        kind = table.schema[names[0]].dataType.simpleString()

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = key_hashes(batch.column("key").to_numpy())
                shard = np.searchsorted(shard_bounds(shards), hashes, "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(hashes.view(np.int64)), *map(batch.column, names)],
                                                 names=["shard", "hash", *names])

        def reply(sent: pa.Table, found: pa.Table) -> pa.Table:
            if not sent.num_rows:
                return packed(sent, [], np.empty(0))
            sizes, (asked,) = unpacked(sent)
            values = np.zeros((len(asked), len(names)), np.float32 if kind == "float" else np.int64)
            if found.num_rows:
                known = found.column("hash").to_numpy().view(np.uint64)
                order = np.argsort(known)
                known = known[order]
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                hit = known[at] == asked
                for k, name in enumerate(names):
                    values[hit, k] = found.column(name).to_numpy()[order][at[hit]]
            return packed(sent, sizes, values)

        dealt = table.mapInArrow(deal, "shard int, hash bigint" + "".join(f", {c} {kind}" for c in names))
        sent = self._sent(lambda *x: [keys(*x)], earlier)
        return stored(sent.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(reply, ANSWERS), "answers")

    def _sent(self, question: Callable[..., list[np.ndarray]], earlier: tuple[DataFrame, ...]) -> DataFrame:
        shards = self.shards

        def send(rows: pa.Table, *answers: np.ndarray) -> pa.Table:
            arrays = question(rows, *answers)
            cuts = shard_cuts(arrays[0], shards)
            sent = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
            block = rows.column("block")[0].as_py() if rows.num_rows else 0
            return pa.table({
                "block": pa.array([block] * len(sent), pa.int64()), "shard": pa.array(sent, pa.int32()),
                "sent": pa.array([[a[cuts[s]:cuts[s + 1]].tobytes() for a in arrays] for s in sent], pa.list_(pa.binary())),
                "types": pa.array([[a.dtype.str for a in arrays]] * len(sent), pa.list_(pa.string()))})

        return self.work(send, "block bigint, shard int, sent array<binary>, types array<string>", *earlier)

    def work(self, function: Work, schema: str, *earlier: DataFrame) -> DataFrame:
        """Apply ``function`` to the rows of each block and the bytes of its answers in each round."""
        if not earlier:
            return self.rows().groupBy("block").applyInArrow(lambda rows: function(rows), schema)
        n = len(earlier)
        answers = reduce(DataFrame.unionByName, [a.withColumn("round", F.lit(k)) for k, a in enumerate(earlier)])

        def both(rows: pa.Table, got: pa.Table) -> pa.Table:
            parts: list[list[bytes]] = [[] for _ in range(n)]
            if got.num_rows:
                got = got.sort_by("shard")
                for k, value in zip(got.column("round").to_pylist(), got.column("packed").to_pylist()):
                    parts[k].append(value)
            return function(rows, *(np.frombuffer(b"".join(x), np.uint8) for x in parts))

        return self.rows().groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)

    def remove(self) -> None:
        """Delete the stored blocks, once nothing reads them any more."""
        self.spark.sql(f"DROP TABLE {self.table}")
        remove_folder(self.spark, self.folder)


def numbered(rows: DataFrame, content: str, most: int) -> DataFrame:
    """``rows`` whose ``block``, 0 or 1, becomes the number of a block of that half.

    A block takes the neighbours of its half in one partition until it holds ``most`` bytes.
    """
    names = rows.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 33, [0, 0]
        for batch in batches:
            size = pc.binary_length(batch.column(names.index(content))).to_numpy() + ROW_BYTES
            half = batch.column(names.index("block")).to_numpy()
            block = first + half
            for h in (0, 1):
                own = half == h
                end = filled[h] + np.cumsum(size[own], dtype=np.int64)
                block[own] += 2 * ((end - size[own]) // most)
                filled[h] = int(end[-1]) if len(end) else filled[h]
            yield pa.RecordBatch.from_arrays([pa.array(block) if c == "block" else batch.column(k) for k, c in enumerate(names)], names=names)

    return rows.mapInArrow(number, rows.schema)


@contextmanager
def small_batches(spark: SparkSession, longest: int) -> Iterator[None]:
    """Meanwhile, Arrow batches of rows with values of up to ``longest`` bytes stay below ``MOST_BYTES``."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(1, min(int(before) if int(before) > 0 else 10_000, MOST_BYTES // max(longest, 1)))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unpacked(sent: pa.Table) -> tuple[list[int], list[np.ndarray]]:
    """Number of entries of each block, and the arrays of all blocks one after the other."""
    types = sent.column("types")[0].as_py()
    parts = [[np.frombuffer(x, t) for x, t in zip(row, types)] for row in sent.column("sent").to_pylist()]
    return [len(p[0]) for p in parts], [np.concatenate(x) for x in zip(*parts)]


def packed(sent: pa.Table, sizes: list[int], values: np.ndarray) -> pa.Table:
    """Answers to the blocks in ``sent``, which have so many of the ``values`` each."""
    cuts = np.cumsum([0, *sizes])
    return pa.table({"block": sent.column("block"), "shard": sent.column("shard"),
                     "packed": pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Keys spread evenly over 64 bits; different keys stay different."""
    return mix(keys.astype(np.int64).view(np.uint64))


def shard_bounds(shards: int) -> np.ndarray:
    """Where the hash ranges of all shards but the first start."""
    return np.array([min(-(-(s << 64) // shards), 2**64 - 1) for s in range(1, shards)], np.uint64)


def shard_cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's equal range of the hash space starts in ascending ``hashes``."""
    return np.concatenate([[0], np.searchsorted(hashes, shard_bounds(shards)), [len(hashes)]]).astype(int)


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
