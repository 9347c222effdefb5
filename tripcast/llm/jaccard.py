"""Exact similarity join on word shingles, with a count-vector R-tree.

Two documents link when at least 80 % of their distinct five-word shingles are common to both.
First every document learns how common each of its shingles is. One that shares less than 80 %
of its shingles with others has no link. The others are compared only where they can link: if
two do, the rarest fifth of their shingles have one in common. Documents that are connected by
such rare shingles meet in one task, which hashes shingles into groups and indexes the counts
per group as points of an R-tree. The common shingles of two documents are at most the sum of
the smaller counts, which rules out most pairs; the rest are compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.blocks import Blocks, group_starts
from tripcast.llm.components import connected_components
from tripcast.llm.rows import read_documents, stored
from tripcast.llm.words import Words, mix

SHINGLE = 5
GROUPS = 64              # dimensions of the count vectors
FANOUT = 16              # children of a tree node
TASK_SHINGLES = 2**21    # shingles that meet in one task


class _Shingles:
    """The distinct shingles of each text of a block, by text and in ascending order."""

    def __init__(self, rows: pa.Table):
        words = Words.of(rows.column("text").combine_chunks(), lower=True)
        hashes, counts = words.hashes(), words.counts
        whole = words.whole(SHINGLE)
        text, found = [words.text_of()[whole]], [words.runs(hashes, SHINGLE)[whole]]
        for n in range(1, SHINGLE):  # shorter texts are one shingle
            short = np.flatnonzero(counts == n)
            text.append(short)
            found.append(mix(words.runs(hashes, n)[words.first[short]] + np.uint64(n)))
        text, found = np.concatenate(text), np.concatenate(found)
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        self.text, self.hash = text[new], found[new]
        self.sizes = np.bincount(self.text, minlength=rows.num_rows)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's distinct shingles, the number of texts with each, and each entry's place among them."""
        order = np.argsort(self.hash)
        start = group_starts(self.hash[order])
        texts = np.diff([*start, len(order)])
        place = np.empty(len(order), int)
        place[order] = np.repeat(np.arange(len(start)), texts)
        return self.hash[order][start], texts, place


def _ask_frequency(rows: pa.Table) -> list[np.ndarray]:
    distinct, texts, _ = _Shingles(rows).distinct()
    return [distinct, texts.astype(np.uint16)]


def _frequency(block: np.ndarray, shingle: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many texts have each shingle, as a power of two: 0 for one text only."""
    order = np.argsort(shingle)
    start = group_starts(shingle[order])
    out = np.empty(len(shingle), np.uint8)
    total = np.add.reduceat(texts[order].astype(np.int64), start)
    out[order] = np.repeat(np.log2(total).astype(np.uint8), np.diff([*start, len(shingle)]))
    return out


SETS = "doc_id bigint, n_shingles bigint, digest binary, shingles binary, rare array<bigint>"


def _shingle_sets(rows: pa.Table, frequency: np.ndarray) -> pa.Table:
    """Each document's number of shingles and, where it can have a link, the shingles themselves."""
    found = _Shingles(rows)
    often = frequency[found.distinct()[2]]
    bounds = np.cumsum([0, *found.sizes])
    shared = np.bincount(found.text, weights=often > 0, minlength=rows.num_rows)
    digest, shingles, rare = ([None] * rows.num_rows for _ in range(3))
    for k in np.flatnonzero((found.sizes > 0) & (5 * shared >= 4 * found.sizes)):
        own, times = found.hash[bounds[k]:bounds[k + 1]], often[bounds[k]:bounds[k + 1]]
        first = np.argsort(times, kind="stable")[:len(own) // 5 + 1]
        shingles[k] = own.tobytes()
        digest[k] = hashlib.blake2b(shingles[k], digest_size=16).digest()
        rare[k] = own[first][times[first] > 0].view(np.int64)
    return pa.table({"doc_id": rows.column("id"), "n_shingles": pa.array(found.sizes.astype(np.int64)),
                     "digest": pa.array(digest, pa.binary()), "shingles": pa.array(shingles, pa.binary()),
                     "rare": pa.array(rare, pa.list_(pa.int64()))})


class CountTree:
    """R-tree over count vectors; each node keeps the largest count of each group below it."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            counts, sizes = self.levels[-1]
            start = np.arange(0, len(counts), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, start), np.minimum.reduceat(sizes, start)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Positions of all points that can have enough in common with ``point``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth, (counts, sizes) in enumerate(reversed(self.levels)):
            most = np.minimum(counts[nodes], point).sum(1)
            nodes = nodes[9 * most >= 4 * (sizes[nodes] + size)]
            if depth < len(self.levels) - 1:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[-depth - 2][0])]
        return nodes


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets have at least 80 % of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    if 5 * len(a) < 4 * len(b):
        return False
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * common >= 80 * (len(a) + len(b) - common)


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The first position that each set is connected to by links."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    group = (np.concatenate(sets) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
    tree = CountTree(counts, sizes)
    label = np.arange(len(sets))

    def join(i: int, j: int) -> None:
        low, high = sorted((label[i], label[j]))
        label[label == high] = low

    for i in range(1, len(sets)):
        if similar(sets[i], sets[i - 1]):
            join(i, i - 1)
        if (label[:i] == label[i]).all():
            continue
        near = tree.search(counts[i], sizes[i])
        near = near[near < i]
        while len(near := near[label[near] != label[i]]):  # what is connected already needs no comparison
            if similar(sets[i], sets[near[0]]):
                join(i, near[0])
            near = near[1:]
    return label


def _links(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("root", "ascending"), ("n_shingles", "ascending")])
    ids = rows.column("rep").to_numpy()
    first = link_sets([np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()])
    return pa.table({"a": ids, "b": ids[first]}).filter(pa.array(ids != ids[first]))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable by links, of every row.

    Words are lower-cased in A-Z and separated by ASCII white space. A text of fewer than five
    words is one shingle; a null or empty one has none and no links. Every row is judged by its
    own text, also where ids repeat. Rows without an id link to nothing.
    """
    blocks = Blocks(docs)
    frequency = blocks.ask(_ask_frequency, _frequency)
    sets = stored(blocks.work(_shingle_sets, SETS, frequency), "shingle_sets")
    blocks.remove()

    able = sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(able.groupBy("digest").agg(F.min("doc_id").alias("rep")), "equal_sets")
    reps = able.join(classes, "digest").filter("doc_id = rep")
    rare = stored(reps.select("rep", F.explode("rare").alias("shingle")), "rare_shingles")
    hubs = rare.groupBy("shingle").agg(F.min("rep").alias("hub"), F.max("rep").alias("top")).filter("hub < top")
    near = stored(connected_components(rare.join(hubs, "shingle").select(F.col("rep").alias("a"), F.col("hub").alias("b"))),
                  "candidates")

    # Small groups of candidates share tasks. A large one is cut into parts, and every two parts
    # meet in a task.
    able = stored(reps.join(near, F.col("rep") == F.col("node")).select("rep", "root", "n_shingles", "shingles"), "candidate_sets")
    total = able.agg(F.sum("n_shingles")).first()[0] or 0
    parts = able.groupBy("root").agg(F.floor(2 * F.sum("n_shingles") / TASK_SHINGLES + 1).alias("parts"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts"))
    shared = F.struct(F.pmod(F.xxhash64("root"), F.lit(1 + 2 * total // TASK_SHINGLES)).alias("group"),
                      F.lit(-1).cast("bigint").alias("low"), F.lit(-1).cast("bigint").alias("high"))
    pair = lambda other: F.struct(F.col("root").alias("group"), F.least("part", other).alias("low"),
                                  F.greatest("part", other).alias("high"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda p: p != F.col("part"))
    tasks = able.join(parts, "root").withColumn("part", part).withColumn(
        "task", F.explode(F.when(F.col("parts") == 1, F.array(shared)).otherwise(F.transform(others, pair))))
    links = tasks.select("task", "rep", "root", "n_shingles", "shingles").groupBy("task") \
        .applyInArrow(_links, "a bigint, b bigint")
    roots = connected_components(links)
    groups = stored(classes.join(roots, F.col("rep") == F.col("node"), "left")
                    .select("digest", F.coalesce("root", "rep").alias("component")), "groups")
    return sets.join(groups, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those linked to a document with a smaller id, directly or not.

    All columns stay. Rows without an id stay, and rows that repeat an id go or stay together.
    """
    groups = similar_groups(docs)
    gone = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("linked_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["linked_id"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of at least 0.8."""
    return similar_groups(read_documents(spark, folder))
