"""Words of many texts at once as numpy arrays, and hashes of runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are what stands between these: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_WORDS = 100_000

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASES = _random.integers(1, 2**62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, most: int = 2**22) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``most`` bytes, with the place of each run's first text."""
    if len(texts):
        end = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(end // most, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(texts)]):
            yield a, texts.slice(a, b - a)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _BASES[base])
    out[:1] = 1
    return np.cumprod(out)


@dataclass
class Words:
    """The words of texts that lie one after the other in ``data``."""

    data: np.ndarray    # bytes of all texts
    ends: np.ndarray    # where each text ends in data
    start: np.ndarray   # where each word starts
    stop: np.ndarray    # where each word ends
    first: np.ndarray   # first word of each text, and the number of all words

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        bounds = offsets - offsets[0]
        data = _LOWER[data] if lower else data
        inside = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)  # a text's bounds part words, as white space does
        edge[bounds] = True
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        stop = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return cls(data, bounds[1:], start, stop, np.searchsorted(start, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.ends)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        length = self.stop - self.start
        table = powers(0, int(length.max(initial=0)))
        for at in range(0, len(out), CHUNK_WORDS):
            part = slice(at, at + CHUNK_WORDS)
            n = length[part]
            begin = np.cumsum(n) - n
            inside = np.arange(n.sum()) - np.repeat(begin, n)  # place of each byte in its word
            values = _BYTE_VALUES[self.data[np.repeat(self.start[part], n) + inside]] * table[inside]
            out[part] = np.add.reduceat(values, begin)
        return mix(out + length.astype(np.uint64))

    def runs(self, hashes: np.ndarray, n: int, base: int = 1) -> np.ndarray:
        """A hash of the ``n`` words from each word on; runs past a text's end have no meaning."""
        out, table = hashes.copy(), powers(base, n)
        for k in range(1, n):
            out[:-k] += hashes[k:] * table[k]
        return mix(out)

    def whole(self, n: int) -> np.ndarray:
        """Whether ``n`` words from each word on stand in its text."""
        return np.arange(len(self.start)) + n <= np.repeat(self.first[1:], self.counts)
