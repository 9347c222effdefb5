"""Byte-pair encoding and decoding with a priority queue of merges.

A word starts as a doubly linked list of symbols. The queue holds every neighbouring pair that
the vocabulary can merge, lowest rank first; an entry whose symbols have changed since it was
queued is skipped. Decoding joins the vocabulary's strings. Words repeat, so each task remembers
what a word encodes to.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.packing import vocabulary
from tripcast.llm.rows import read_documents, text_or_empty

CACHED_WORDS = 300_000
# Unicode white space; Python's own \s also has four control characters that are not.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """A byte-pair vocabulary with word ends, for lower-cased text without white space."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            saved = json.load(f)
        self.ids: dict[str, int] = saved["model"]["vocab"]
        self.tokens = {i: token for token, i in self.ids.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(saved["model"]["merges"])}
        self.word_end: str = saved["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.tokens.update({i: token for token, i in self.special.items()})
        self.alphabet = byte_alphabet()
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = re.compile(f"[^{WHITE_SPACE}]+")
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^" + WHITE_SPACE + r"\p{L}\p{N}]+")
        self.known: dict[str, tuple[int, str, str]] = {}

    def merge(self, part: str) -> list[str]:
        """Merge the symbols of one part of a word, always the pair of lowest rank, leftmost first."""
        symbols: list[str | None] = [self.alphabet[b] for b in part.encode("utf-8")]
        symbols[-1] += self.word_end
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, str, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) >= 0:
                pair = symbols[left], symbols[right]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(queue, (rank, left, *pair))

        for i in range(len(symbols) - 1):
            offer(i)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue
            symbols[left], symbols[right] = a + b, None
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [s for s in symbols if s is not None]

    def word(self, word: str) -> tuple[int, str, str]:
        """Number of tokens of a word, their ids and their strings, each joined by spaces."""
        if (found := self.known.get(word)) is None:
            tokens = [t for part in self.parts.findall(word) for t in self.merge(part) if t in self.ids]
            ids = [self.ids[t] for t in tokens]
            found = len(ids), " ".join(map(str, ids)), self.decode(ids)
            if len(self.known) < CACHED_WORDS:
                self.known[word] = found
        return found

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.tokens[i] for i in ids)

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens of a text, their ids and the decoded text."""
        found: list[tuple[int, str, str]] = []
        for k, part in enumerate(self.marks.split(text)):
            if k % 2:
                found.append((1, str(self.special[part]), part))
            else:
                # Lower case letter by letter: a sigma at a word's end is no exception.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.word, self.words.findall(plain))
        found = [x for x in found if x[0]]
        return sum(x[0] for x in found), " ".join([x[1] for x in found]), " ".join([x[2] for x in found])


def encode_texts(docs: DataFrame, file: str) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, joined by spaces) and the decoded text of every row.

    Null text counts as empty and has no tokens. Rows are encoded one by one, so repeated ids do
    no harm.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(file)
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                n, ids, decoded = zip(*(bpe.encode(t.as_py()) for t in rows.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")) \
        .mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of their decoded texts."""
    return encode_texts(read_documents(spark, folder), vocabulary("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
