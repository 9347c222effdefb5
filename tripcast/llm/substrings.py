"""Removal of passages that an earlier document already has.

A window of 13 words is removed wherever a document with a smaller id has the same words in a
row. Hashing every window of a corpus is costly, so documents are first compared at anchors:
runs of 7 words that start at positions 0, 1 and 3 modulo 7. Any two numbers differ modulo 7 by
a difference of two of these, so wherever two windows of 13 words are equal, they hold an equal
anchor at the same place in both. Only windows around anchors that several documents share are
then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.blocks import Blocks, group_starts
from tripcast.llm.rows import read_documents
from tripcast.llm.words import Words

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
SPACE = 0x20


def _ids(rows: pa.Table) -> np.ndarray:
    """Document ids; a null id counts as larger than all others."""
    return rows.column("id").fill_null(2**63 - 1).to_numpy()


def _texts(rows: pa.Table) -> pa.Array:
    return rows.column("text").cast(pa.large_string()).combine_chunks()


class _Anchors:
    """The distinct anchors of a block, ascending, and where they stand."""

    def __init__(self, words: Words, hashes: np.ndarray, ids: np.ndarray):
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
        self.at = np.flatnonzero(words.whole(ANCHOR) & np.isin(place % PERIOD, COVER))
        found = words.runs(hashes, ANCHOR)[self.at]
        order = np.argsort(found)
        start = group_starts(found[order])
        self.distinct = found[order][start]
        self.number = np.empty(len(found), int)  # of each anchor among the distinct ones
        self.number[order] = np.repeat(np.arange(len(start)), np.diff([*start, len(found)]))
        owner = ids[words.text_of()[self.at]][order]
        self.shared = np.maximum.reduceat(owner, start) != np.minimum.reduceat(owner, start) if len(start) \
            else np.empty(0, bool)


def _ask_anchors(rows: pa.Table) -> list[np.ndarray]:
    words = Words.of(_texts(rows))
    anchors = _Anchors(words, words.hashes(), _ids(rows))
    return [anchors.distinct, anchors.shared]


def _are_shared(block: np.ndarray, anchor: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether each anchor stands in several documents."""
    order = np.argsort(anchor)
    start = group_starts(anchor[order])
    sizes = np.diff([*start, len(anchor)])
    several = (sizes > 1) | np.logical_or.reduceat(shared[order], start)
    out = np.empty(len(anchor), bool)
    out[order] = np.repeat(several, sizes)
    return out


class _Windows:
    """The distinct windows of a block that hold a shared anchor, ascending."""

    def __init__(self, words: Words, ids: np.ndarray, shared: np.ndarray):
        hashes = words.hashes()
        anchors = _Anchors(words, hashes, ids)
        near = np.zeros(len(hashes) + PERIOD, int)
        near[anchors.at] = shared.view(bool)[anchors.number]
        total = np.concatenate([[0], np.cumsum(near)])
        held = total[PERIOD:PERIOD + len(hashes)] > total[:len(hashes)]  # an anchor at one of the next places
        self.at = np.flatnonzero(held & words.whole(WINDOW))
        found = words.runs(hashes, WINDOW, 2)[self.at]
        self.owner = ids[words.text_of()[self.at]]
        order = np.argsort(found)
        start = group_starts(found[order])
        self.distinct = found[order][start]
        self.number = np.empty(len(found), int)
        self.number[order] = np.repeat(np.arange(len(start)), np.diff([*start, len(found)]))
        self.least = np.minimum.reduceat(self.owner[order], start) if len(start) else np.empty(0, np.int64)


def _ask_windows(rows: pa.Table, shared: np.ndarray) -> list[np.ndarray]:
    windows = _Windows(Words.of(_texts(rows)), _ids(rows), shared)
    return [windows.distinct, windows.least]


def _stand_earlier(block: np.ndarray, window: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether a smaller document id than the block's own has each window."""
    order = np.argsort(window)
    start = group_starts(window[order])
    out = np.empty(len(window), bool)
    out[order] = np.repeat(np.minimum.reduceat(least[order], start), np.diff([*start, len(window)])) < least[order]
    return out


def _keep(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts' words that are not removed, joined by single spaces."""
    kept = ~removed
    start, length = words.start[kept], (words.stop - words.start)[kept] + 1  # each with a space behind it
    text = words.text_of()[kept]
    size = np.bincount(text, weights=length, minlength=len(words.ends)).astype(np.int64)
    some = size > 0
    begin = np.cumsum(length) - length
    data = np.empty(int(length.sum()), np.uint8)
    for at in range(0, len(start), 100_000):
        n = length[at:at + 100_000]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        source = np.repeat(start[at:at + 100_000], n) + inside
        data[begin[at]:begin[at] + len(source)] = words.data[np.minimum(source, len(words.data) - 1)]
    data[begin + length - 1] = SPACE
    keep = np.ones(len(data), bool)
    keep[np.cumsum(size)[some] - 1] = False  # no space after a text's last word
    offsets = np.concatenate([[0], np.cumsum(size - some)])
    return pa.Array.from_buffers(pa.large_string(), len(size),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def _removed(words: Words, ids: np.ndarray, shared: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which words of a block are covered by a window that a smaller document id has."""
    windows = _Windows(words, ids, shared)
    repeated = earlier.view(bool)[windows.number] | (windows.least[windows.number] < windows.owner)
    change = np.zeros(len(words.start) + 1, int)
    change[windows.at[repeated]] += 1
    np.subtract.at(change, windows.at[repeated] + WINDOW, 1)
    return np.cumsum(change)[:-1] > 0


def without_repeated_passages(docs: DataFrame, keep_rows: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every row of ``docs``.

    Words are separated by ASCII white space. Windows are judged on the texts as given, not on
    what is left of them. A null text counts as empty; rows that repeat an id count as one
    document. ``keep_rows`` adds the other columns as a struct named ``row``.
    """
    blocks = Blocks(docs, keep_rows)
    anchors = blocks.ask(_ask_anchors, _are_shared)
    windows = blocks.ask(_ask_windows, _stand_earlier, anchors)
    more = [f for f in blocks.rows().schema if f.name == "row"]

    def rewrite(rows: pa.Table, shared: np.ndarray, earlier: np.ndarray) -> pa.Table:
        words = Words.of(_texts(rows))
        removed = _removed(words, _ids(rows), shared, earlier)
        out = {"doc_id": rows.column("id"), "n_words": pa.array(words.counts.astype(np.int64)),
               "n_removed": pa.array(np.bincount(words.text_of()[removed], minlength=rows.num_rows).astype(np.int64)),
               "text": _keep(words, removed).cast(pa.string())}
        return pa.table(out | {f.name: rows.column(f.name) for f in more})

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string" + \
        "".join(f", {f.name} {f.dataType.simpleString()}" for f in more)
    return blocks.work(rewrite, schema, anchors, windows)


def with_distinct_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, their texts reduced to the words that stay.

    Kept words are joined by single spaces. A text that earlier documents have in full becomes
    empty.
    """
    kept = without_repeated_passages(docs, keep_rows=True)
    return kept.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones already have, and a digest of what is left."""
    return without_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
