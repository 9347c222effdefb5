"""Vector compression: a short code per vector, found exactly with integer arithmetic.

Each vector is cut into parts, and each part is replaced by the number of the nearest entry of
that part's codebook. To find it without measuring every entry in full, parts and entries are
turned by an integer Walsh-Hadamard transform, which keeps distances up to a constant factor and
gathers most of them in its first coefficients. Squared differences are added up coefficient by
coefficient, slowest wave first, and an entry is out as soon as its sum exceeds the distance of an
entry already known. Nothing is rounded, so ties and codes are the same on every run.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import stored
from tripcast.operators.joins import maybe_broadcast
from tripcast.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
CHUNK_ROWS = 4096  # vectors compared at once


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and ``v``, the floor(256 x) of each component.

    Vectors that are null or hold null or non-finite components are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf)))
    return embeddings.filter(F.col("embedding").isNotNull() & finite) \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.transform(x, lambda c: F.floor(c * SCALE)).alias("v"))


def cut_into_parts(lists: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Vectors as (vector, part, position); shorter ones are filled up with zeros."""
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out.reshape(len(sizes), parts, width)


def walsh_matrix(width: int) -> np.ndarray:
    """Rows of +1 and -1 for vectors of ``width`` filled up to a power of two, ordered by sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(1))][:, :width]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``parts`` and its squared distance; ties go to the first."""
    waves = walsh_matrix(parts.shape[1])
    turned, known = parts @ waves.T, entries @ waves.T
    sums = (turned[:, :1] - known[:, 0]) ** 2
    rows = np.arange(len(parts))
    bound = ((turned - known[sums.argmin(1)]) ** 2).sum(1)  # of the entry that looks best so far
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for k in range(1, len(waves)):
        total += (turned[row, k] - known[entry, k]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    start = np.searchsorted(row, rows)
    least = np.minimum.reduceat(total, start) if len(rows) else total
    nearest = np.flatnonzero(total == least[row])
    first = nearest[np.searchsorted(row[nearest], rows)]
    return entry[first], least // len(waves)


def assigned(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance for each part of each vector."""
    numbers, errors = np.zeros(values.shape[:2], np.int64), np.zeros(values.shape[:2], np.int64)
    for at in range(0, len(values), CHUNK_ROWS):
        chunk = slice(at, at + CHUNK_ROWS)
        for p, entries in enumerate(books):
            numbers[chunk, p], errors[chunk, p] = nearest_entries(values[chunk, p], entries)
    return numbers, errors


def first_books(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks (part, entry, position) from the parts of the ``entries`` smallest ids."""
    width = -(-(vectors.agg(F.max(F.size("v"))).first()[0] or 0) // parts)
    smallest = vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").toArrow()
    return cut_into_parts(smallest.column("v").combine_chunks(), parts, width).transpose(1, 0, 2)


def moved_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; unused entries stay.

    Every task adds up its own vectors first, so only sums of the codebooks' size are brought together.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            values = cut_into_parts(batch.column(0), parts, width)
            entry = (assigned(values, books)[0] + np.arange(parts) * entries).ravel()
            np.add.at(sums, entry, values.reshape(-1, width))
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["entry", "position", "total", "n"])

    sums = vectors.select("v").mapInArrow(add_up, "entry bigint, position bigint, total bigint, n bigint") \
        .groupBy("entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    entry, position, total, n = (column.to_numpy() for column in sums.columns)
    moved = books.reshape(parts * entries, width).copy()
    moved[entry, position] = total // n
    return moved.reshape(books.shape)


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code and error of each of the stored integer ``vectors``, and the codebooks.

    Returns (vec_id, label, code, error) with two hex digits per part. A codebook has fewer
    entries when there are fewer vectors. Repeated and null ids are rows of their own. Results
    are exact for components below 2**19 before scaling and parts of up to 64 components.
    """
    books = first_books(vectors, parts, entries)
    if not books.size:
        return vectors.select("vec_id", "label", F.repeat(F.lit("00"), F.lit(parts)).alias("code"), F.lit(0).cast("bigint").alias("error")), books
    for _ in range(rounds):
        books = moved_books(vectors, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, errors = assigned(cut_into_parts(batch.column(2), parts, books.shape[2]), books)
            codes = [bytes(row).hex() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(errors.sum(1))],
                                             names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "v").mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all embeddings, with the error of each vector and of all vectors of its label."""
    codes, books = compressed(stored(integer_vectors(read_table(spark, folder, "embeddings")), "vectors"))
    codes = stored(codes, "codes")
    by_label = maybe_broadcast(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
