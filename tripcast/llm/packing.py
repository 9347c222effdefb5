"""Best-fit packing of tokenised documents into fixed-length training sequences.

Where a document goes depends only on its length, so the packing is planned on the number of
documents of each length: a table of at most ``capacity`` rows, however large the corpus is.
Documents longer than a third of a sequence can share one with at most one other such document
and are matched largest first with the largest partner that fits. Shorter documents then fill
the smallest gaps that take them. The plan gives runs of equally filled sequences, and each
document finds its place from its length and its rank among documents of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import read_documents, stored, text_or_empty, with_rank

CAPACITY = 2048
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0
CACHED_WORDS = 400_000
# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class ByteLevelEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Tokens never reach over a space that follows a visible character or precedes one, so a text
    is cut at its spaces and the ids of each word are remembered. Texts with longer runs of
    white space or with the end-of-text mark are encoded as a whole.
    """

    WHOLE = re.compile(r"\s (?:\s|$)|" + re.escape(END_OF_TEXT))

    def __init__(self, ranks_file: str):
        import tiktoken
        from tiktoken.load import load_tiktoken_bpe

        ranks = load_tiktoken_bpe(ranks_file)
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.words = _Words(self.encode_whole)

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        if self.WHOLE.search(text):
            return self.encode_whole(text)
        first, *words = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.words.__getitem__, words))


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids followed by the separator, cut only where longer than ``capacity``.

    The first piece of a long document takes the remainder and all others are full. Null text
    counts as empty and gives one piece that holds the separator. ``with_ids`` adds the ids.
    """
    end = array("I", [SEPARATOR_ID]).tobytes()
    schema = PIECES + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(ranks_file)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    part = ids[4 * start:4 * (start + length)]
                    out.append((doc_id, piece, start, length, zlib.crc32(part)) + ((part,) if with_ids else ()))
                    start, piece = start + length, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*out)) or [()] * (5 + with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")) \
        .mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the documents of each length go.

    Returns rows of (length, first rank, first sequence, documents per sequence, first offset):
    the documents of that length from that rank on, up to the next row of the length, fill
    consecutive sequences from that offset. The work and the size of the plan are bounded by
    ``capacity``, as equal lengths are placed together.
    """
    left = {length: n for length, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: (first sequence, sequences)
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        plan.append((length, rank[length], sequence, each, offset))
        rank[length] += sequences * each
        left[length] -= sequences * each

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for partner in (x for x in large if x <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs and partner == length:
                put(length, opened, pairs, 2, 0)
            elif pairs:
                put(length, opened, pairs, 1, 0)
                put(partner, opened, pairs, 1, length)
            if pairs:
                gaps[capacity - length - partner].append((opened, pairs))
                opened += pairs
        if left[length]:
            gaps[capacity - length].append((opened, left[length]))
            opened += left[length]
            put(length, opened - left[length], left[length], 1, 0)

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        for room in range(length, capacity + 1):
            each = room // length
            while left[length] and gaps[room]:
                sequence, n = gaps[room].pop()
                full = min(n, left[length] // each)
                if full:
                    put(length, sequence, full, each, capacity - room)
                    gaps[room - each * length].append((sequence, full))
                if full < n and (rest := left[length]):  # fewer than ``each``: they share one more sequence
                    put(length, sequence + full, 1, rest, capacity - room)
                    gaps[room - rest * length].append((sequence + full, 1))
                    full += 1
                if full < n:
                    gaps[room].append((sequence + full, n - full))
        if left[length]:
            each = capacity // length
            full, rest = divmod(left[length], each)
            if full:
                put(length, opened, full, each, 0)
                gaps[capacity - each * length].append((opened, full))
            if rest:
                put(length, opened + full, 1, rest, 0)
                gaps[capacity - rest * length].append((opened + full, 1))
            opened += full + bool(rest)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` of at most ``capacity`` tokens each."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]  # by length, then rank
    names = pieces.columns
    ranked = with_rank(pieces, "length", ["doc_id", "piece"], max(counts.values(), default=0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            _, first, sequence, each, offset = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of all ``docs`` with their places; an empty table gives no pieces."""
    return pack(stored(token_pieces(docs, ranks_file, capacity, with_ids), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens of the public 50k byte-level vocabulary."""
    return packed_documents(read_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"))


def vocabulary(file: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)
