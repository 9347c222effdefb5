"""Align the tokens of two tokenizers on the same texts.

Two tokens are linked where their bytes overlap, and tokens form a group between two places where
both tokenizers end one. Both follow from merging the ascending token ends of the two. The merge
is cut into pieces of equal work: a binary search along each cut's diagonal tells how many ends of
either side come before it, so every piece can be merged alone, whatever the lengths of the texts.
Each gives the overlaps and common ends in it, and those of neighbouring pieces join into groups.

How many documents link a pair of tokens is counted over the whole corpus. Blocks of documents
then look up the pairs they hold, so no task needs the table of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.blocks import Blocks, group_starts, key_hashes
from tripcast.llm.packing import SPLIT, vocabulary
from tripcast.llm.rows import read_documents, stored, text_or_empty
from tripcast.llm.words import text_slices

PIECE_ENDS = 2**17    # token ends of both sides that are merged at once
BLOCK_BYTES = 2**23   # links in a block
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in pieces

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary"


class Tokenizers:
    """A byte-level tokenizer A and a piece tokenizer B, both for a text with a space before it.

    Either may have up to 65,536 tokens.
    """

    def __init__(self, ranks_file: str, piece_file: str):
        import sentencepiece
        import tiktoken
        from tiktoken.load import load_tiktoken_bpe

        ranks = load_tiktoken_bpe(ranks_file)
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(b) for b in self.bytes_b])
        self.length_a[list(ranks.values())] = [len(token) for token in ranks]
        decimals = [str(i).encode() for i in range(max(len(self.length_a), len(pieces)))]
        self.decimals = np.array(decimals).view(np.uint8).reshape(len(decimals), -1)  # filled up with zeros

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text; none if it is empty or the pieces of B don't spell it."""
        none, out = np.empty(0, np.int32), []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            same = text and b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()
            out.append((np.array(self.plain.encode_ordinary(" " + text), np.int32), np.array(b, np.int32)) if same else (none, none))
        return out


def diagonal_cuts(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """How many of the ascending ends ``a`` and ``b`` come before each multiple of ``size`` in their merge.

    On a tie, the end of ``a`` comes first. One binary search runs for all cuts at once.
    """
    cut = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(cut - len(b), 0), np.minimum(cut, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        earlier = a[middle] <= b[cut[open_] - 1 - middle]
        low[open_] = np.where(earlier, middle + 1, low[open_])
        high[open_] = np.where(earlier, high[open_], middle)
    return np.stack([low, cut - low], 1)


def merged_piece(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlaps in one piece of the merge, as token numbers (a, b), and how many tokens of a and b
    lie before each common end."""
    (i, j), own_a, own_b = start, a[start[0]:stop[0]], b[start[1]:stop[1]]
    from_a = np.zeros(len(own_a) + len(own_b), bool)
    from_a[np.arange(len(own_a)) + np.searchsorted(own_b, own_a, "left")] = True
    ends = np.empty(len(from_a), np.int64)
    ends[from_a], ends[~from_a] = own_a, own_b
    before = np.empty_like(ends)
    before[1:] = ends[:-1]
    before[:1] = max(a[i - 1] if i else 0, b[j - 1] if j else 0)
    place = np.stack([i + np.cumsum(from_a) - from_a, j + np.cumsum(~from_a) - ~from_a], 1)
    common = ends == before  # the end of a came just before
    return place[~common], place[common] + (0, 1)


def aligned(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Overlaps and common ends of two tokenisations, given by their ascending token ends."""
    cuts = diagonal_cuts(a, b, size)
    parts = [merged_piece(a, b, start, stop) for start, stop in zip(cuts, cuts[1:])]
    return tuple(np.concatenate([np.empty((0, 2), np.int64), *x]) for x in (zip(*parts) if parts else ((), ())))


def spelled_groups(a: np.ndarray, b: np.ndarray, groups: np.ndarray, decimals: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;`` and where in this text each group ends.

    ``decimals`` has the digits of every id, filled up with zeros.
    """
    sizes = np.diff(groups, axis=0, prepend=0)
    stop = groups.sum(1)
    ids = np.empty(len(a) + len(b), np.int32)
    ids[np.arange(len(a)) + np.repeat(groups[:, 1] - sizes[:, 1], sizes[:, 0])] = a
    ids[np.arange(len(b)) + np.repeat(groups[:, 0], sizes[:, 1])] = b
    shown = np.empty((len(ids), decimals.shape[1] + 1), np.uint8)
    shown[:, :-1] = decimals[ids]
    shown[:, -1] = ord(",")
    shown[stop - sizes[:, 1] - 1, -1] = ord("|")
    shown[stop - 1, -1] = ord(";")
    length = (decimals > 0).sum(1)[ids] + 1
    return shown[shown > 0].tobytes(), np.cumsum(length)[stop - 1]


def align_texts(texts: list[str], tokenizers: Tokenizers) -> Iterator[tuple[int, int, int, int, str, bytes]]:
    """n_a, n_b, n_groups, n_links, groups_sha256 and linked pairs (16 bits for each id) of each text."""
    encoded = tokenizers.encode(texts)
    a, b = (np.concatenate([np.empty(0, np.int32), *ids]) for ids in zip(*encoded))
    links, groups = aligned(np.cumsum(tokenizers.length_a[a]), np.cumsum(tokenizers.length_b[b]))
    pairs = a[links[:, 0]].astype(np.uint32) << 16 | b[links[:, 1]].astype(np.uint32)
    spelled, stops = spelled_groups(a, b, groups, tokenizers.decimals)
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded))
    last_a = np.cumsum(n_a)  # a text's last byte ends a token of both
    group, link = np.searchsorted(groups[:, 0], last_a, "right"), np.searchsorted(links[:, 0], last_a)
    ends = np.stack([group, link, np.where(group > 0, np.append(stops, 0)[group - 1], 0)], 1)
    for k, (start, end) in enumerate(zip(np.vstack([[0, 0, 0], ends[:-1]]).tolist(), ends.tolist())):
        digest = hashlib.sha256(spelled[start[2]:end[2] - 1]).hexdigest() if n_a[k] else ""
        yield int(n_a[k]), int(n_b[k]), end[0] - start[0], end[1] - start[1], digest, pairs[start[1]:end[1]].tobytes()


def aligned_documents(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """Token counts, groups and linked pairs of every row of ``docs``.

    Special tokens' strings in texts are plain text. A text that is null or empty, or that B cannot
    spell, has no tokens. Repeated and null ids are rows of their own.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks_file, piece_file)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                n_a, n_b, n_groups, n_links, digest, links = zip(*align_texts(texts.to_pylist(), tokenizers))
                counts = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *counts, pa.array(digest, pa.string()), pa.array(links, pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(align, ALIGNED)


def _links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of a block, and the number of each one's row."""
    links = rows.column("links").to_pylist()
    return np.frombuffer(b"".join(links), np.uint32).astype(np.int64), np.repeat(np.arange(len(links)), [len(x) // 4 for x in links])


def _count(rows: pa.Table) -> pa.Table:
    """How many of a block's documents link each pair."""
    pairs, row = _links(rows)
    order = np.lexsort((row, pairs))
    pairs, row = pairs[order], row[order]
    pairs = pairs[(np.diff(pairs, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)]
    start = group_starts(pairs)
    return pa.table({"key": pairs[start], "n": np.diff([*start, len(pairs)]).astype(np.int64)})


def _ask(rows: pa.Table) -> np.ndarray:
    return np.sort(key_hashes(np.unique(_links(rows)[0])))


def pair_support(docs: DataFrame, ranks_file: str, piece_file: str) -> DataFrame:
    """``aligned_documents`` with what the whole corpus says about each document's links.

    n_best counts the links whose pair no other token of B exceeds for its token of A, by the
    number of documents that link them; count_sum adds these numbers up over all links.
    """
    linked = stored(aligned_documents(docs, ranks_file, piece_file), "links")
    blocks = Blocks(linked, keep_rows=True, block_bytes=BLOCK_BYTES, content="links")
    counts = stored(blocks.work(_count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "pair_counts")
    token = F.shiftright("key", 16)
    highest = counts.groupBy(token.alias("a")).agg(F.max("n").alias("most"))
    best = counts.join(highest, token == F.col("a")).select("key", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    found = blocks.look_up(_ask, best)

    def add_up(rows: pa.Table, found: np.ndarray) -> pa.Table:
        pairs, row = _links(rows)
        values = found.view(np.int64).reshape(-1, 2)[np.searchsorted(_ask(rows), key_hashes(pairs))]
        total = np.zeros((rows.num_rows, 2), np.int64)
        np.add.at(total, row, values)
        return pa.table({"row": rows.column("row"), "n_best": total[:, 1], "count_sum": total[:, 0]})

    row = blocks.rows().schema["row"].dataType.simpleString()
    out = stored(blocks.work(add_up, f"row {row}, n_best bigint, count_sum bigint", found), "pair_support")
    blocks.remove()
    return out.select("row.*", "n_best", "count_sum")


def aligned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers agree on each document, and how common its token pairs are."""
    return pair_support(read_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
