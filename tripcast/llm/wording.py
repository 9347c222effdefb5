"""Evidence against texts: words and word pairs that rejected texts use and trusted ones do not.

A few such words hardly change the perplexity of a long text, so their evidence is added up, not
averaged. Candidates are the n-grams of a bounded sample of rejected texts; all trusted texts then
show which of them are harmless. What is left is small enough to go to every task. Texts of each
half are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.blocks import group_starts
from tripcast.llm.words import Words, text_slices

ORDER = 2              # words of the longest n-grams
FIT_TEXTS = 5_000      # rejected texts whose n-grams can become evidence
MOST_NGRAMS = 500_000  # n-grams, by the number of these texts, that are compared with trusted ones
LEAST_TEXTS = 2        # rejected texts that must hold an n-gram for it to count as evidence
LEAST_ODDS = 3.0       # log odds for a rejected text from which an n-gram is evidence

COUNTS = "key bigint, texts bigint"


def word_ngrams(texts: pa.Array, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all word n-grams of the texts as counted for this half, and the number of each one's text.

    Keys 0 and 1 are left to the number of texts in each half.
    """
    words = Words.of(texts, lower=True)
    hashes, text = words.hashes(), words.text_of()
    parts = [(hashes, text)] + [(words.runs(hashes, n)[words.whole(n)], text[words.whole(n)]) for n in range(2, ORDER + 1)]
    keys, text = (np.concatenate(x) for x in zip(*parts))
    return (np.maximum(keys, np.uint64(2)) & ~np.uint64(1) | np.uint64(half)).view(np.int64), text


def found_in(texts: pa.Array, half: int, known: np.ndarray) -> Iterator[np.ndarray]:
    """Slice by slice, which of the ascending ``known`` keys each text holds, as text * len(known) + place."""
    for first, part in text_slices(texts):
        keys, text = word_ngrams(part, half)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        yield np.unique((first + text[hit]) * len(known) + at[hit])


def count_texts(texts: pa.Array, half: int, known: np.ndarray | None = None) -> pa.Table:
    """How many of the texts hold each n-gram, or each of the ``known`` ones."""
    keys, times = [np.array([half], np.int64)], [np.array([len(texts)], np.int64)]
    if known is None:
        for _, part in text_slices(texts):
            own, text = word_ngrams(part, half)
            order = np.lexsort((text, own))
            own, text = own[order], text[order]
            own = own[(np.diff(own, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0)]
            start = group_starts(own)
            keys.append(own[start])
            times.append(np.diff([*start, len(own)]))
    elif len(known):
        total = sum((np.bincount(pairs % len(known), minlength=len(known)) for pairs in found_in(texts, half, known)), np.zeros(len(known), int))
        keys.append(known[total > 0])
        times.append(total[total > 0])
    return pa.table({"key": np.concatenate(keys), "texts": np.concatenate(times).astype(np.int64)})


@dataclass
class Evidence:
    """N-grams that speak against a text, by ascending key, and how much each does."""

    keys: np.ndarray
    weights: np.ndarray

    def against(self, texts: pa.Array, half: int) -> np.ndarray:
        """Evidence against each text; repeats of an n-gram count once."""
        total = np.zeros(len(texts))
        if len(self.keys):
            for pairs in found_in(texts, half, self.keys):
                total += np.bincount(pairs // len(self.keys), self.weights[pairs % len(self.keys)], len(texts))
        return total


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending keys, the number of texts that hold each, and the number of all texts of each half."""
    key, texts = (column.to_numpy() for column in counts.toArrow().columns)
    totals = np.array([texts[key == half].sum() for half in (0, 1)])
    order = np.argsort(key)
    order = order[~np.isin(key[order], (0, 1))]
    return key[order], texts[order], totals


def candidates(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams that several of the rejected texts in ``counts`` hold, as ``_collected``."""
    total = F.col("key").isin(0, 1)
    several = counts.groupBy("key").agg(F.sum("texts").alias("texts")).filter((F.col("texts") >= LEAST_TEXTS) | total)
    return _collected(several.orderBy(total.desc(), F.desc("texts"), "key").limit(MOST_NGRAMS + 2))


def evidence(keys: np.ndarray, bad: np.ndarray, all_bad: np.ndarray, good_counts: DataFrame) -> Evidence:
    """What remains of the candidates once all trusted texts are counted."""
    found, texts, all_good = _collected(good_counts.groupBy("key").agg(F.sum("texts").alias("texts")))
    good = np.zeros(len(keys), np.int64)
    good[np.searchsorted(keys, found)] = texts
    share = lambda texts, totals: np.log((texts + 0.5) / (totals[keys & 1] + 1))
    odds = share(bad, all_bad) - share(good, all_good) - LEAST_ODDS
    return Evidence(keys[odds > 0], odds[odds > 0])
