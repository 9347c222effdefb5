"""Exact top-k search by inner product over norm-sorted, rotated vectors.

Vectors become integers, so scores are exact. Candidates are dealt out in chunks; in a chunk
they are sorted by descending length and compared in blocks. A query is done with a chunk once
its length times that of the longest vector left cannot reach its k-th best score. Before that,
vectors rotated to their principal directions give a partial sum over the first few, and by
Cauchy-Schwarz the rest adds no more than the product of the remaining lengths. Only pairs that
can still reach the k-th best score are multiplied out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.rows import stored
from tripcast.sources.tables import read_table

SCALE = 256
EVERY = 50
TOP = 5
LEADING = 16         # principal directions in the partial sums
SAMPLE = 10_000      # vectors that the rotation is fitted on; it affects speed only, not results
CHUNK_ROWS = 20_000  # candidates, and queries, that meet in one task
BLOCK_ROWS = 512


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(256 x) of each component; rows with null or non-finite ones are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf)))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite) \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("v"))


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Rotation to the principal directions of a bounded sample, chosen by a hash of the id."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").toArrow()
    return np.linalg.svd(_matrix(sample.column("v").combine_chunks(), width), full_matrices=True)[2].T \
        if 0 < sample.num_rows < width else np.linalg.eigh(_gram(sample, width))[1][:, ::-1]


def _gram(sample: pa.Table, width: int) -> np.ndarray:
    m = _matrix(sample.column("v").combine_chunks(), width)
    return m.T @ m


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best_of(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries, by query; ties go to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    q = query[order]
    start = np.searchsorted(q, q)
    return order[np.arange(len(q)) - start < k]


def search_chunk(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, rotation: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate id and score of each query's k best candidates in the chunk."""
    lead = min(LEADING, q.shape[1])
    q_norm, c_norm = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    order = np.argsort(-c_norm, kind="stable")
    c_ids, c, c_norm = c_ids[order], c[order], c_norm[order]
    q_turned, c_turned = q @ rotation[:, :lead], c @ rotation[:, :lead]
    rest = lambda norm, turned: np.sqrt(np.maximum(norm**2 - (turned**2).sum(1), 0))
    q_rest, c_rest = rest(q_norm, q_turned), rest(c_norm, c_turned)
    slack = 1e-9 * (1 + q_norm.max(initial=0) * c_norm.max(initial=0))  # rounding of the bounds
    least = np.full(len(q), -np.inf)
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for at in range(0, len(c), BLOCK_ROWS):
        block = slice(at, at + BLOCK_ROWS)
        live = np.flatnonzero(q_norm * c_norm[at] + slack >= least)
        if not len(live):
            break
        bound = q_turned[live] @ c_turned[block].T + np.outer(q_rest[live], c_rest[block]) + slack
        i, j = np.nonzero(bound >= least[live, None])
        i, j = live[i], j + at
        other = q_ids[i] != c_ids[j]
        i, j = i[other], j[other]
        parts = [np.einsum("ij,ij->i", q[i[s:s + 100_000]], c[j[s:s + 100_000]]) for s in range(0, len(i), 100_000)]
        found = tuple(np.concatenate(x) for x in zip(found, (i, c_ids[j], np.concatenate([np.empty(0), *parts]))))
        best = best_of(*(found[0], found[2], found[1]), k)
        found = tuple(x[best] for x in found)
        full = np.bincount(found[0], minlength=len(q)) == k
        worst = np.full(len(q), np.inf)
        np.minimum.at(worst, found[0], found[2])
        least = np.where(full, worst, -np.inf)
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best ``vectors`` for each of ``queries``.

    Both are stored tables of (vec_id, v). A query's own id is no candidate; ties go to the
    smaller id. Vectors of different lengths are compared as if filled up with zeros.
    """
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    result = "query_id bigint, vec_id bigint, score bigint"
    rotation = principal_directions(vectors, width) if width > 0 else np.zeros((0, 0))
    chunks, groups = (1 + table.count() // CHUNK_ROWS for table in (vectors, queries))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "v", part(groups).alias("g"), every(chunks).alias("c"))
    right = vectors.select("vec_id", "v", part(chunks).alias("c"), every(groups).alias("g"))

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        ids = lambda t: t.column("vec_id").to_numpy()
        values = lambda t: _matrix(t.column("v").combine_chunks(), width)
        if not q.num_rows or not c.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        i, vec_id, score = search_chunk(ids(q), values(q), ids(c), values(c), rotation, k)
        return pa.table({"query_id": ids(q)[i], "vec_id": vec_id, "score": score.astype(np.int64)})

    found = left.groupBy("g", "c").cogroup(right.groupBy("g", "c")).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(integer_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return top_k(vectors.filter(F.col("vec_id") % EVERY == 0), vectors)
