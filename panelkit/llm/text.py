"""Whole texts as NumPy arrays: words, lines and hashes of many documents at once.

A ``TextBlock`` lays the UTF-8 bytes of several documents end to end. Hashes of
words, lines and windows come from one running polynomial sum, so the hash of
any stretch costs two look-ups, however long the stretch is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
SPACES = (0x20, *range(0x09, 0x0E))
NOT_LETTERS = (*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``base`` and of its inverse, modulo 2**64."""
    def run(factor: int, count: int) -> np.ndarray:
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    if base not in _powers or len(_powers[base][0]) < size:
        count = max(size, BLOCK_BYTES + BLOCK_BYTES // 4)
        _powers[base] = run(base, count), run(pow(base, -1, 2**64), count)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RunningHash:
    """Hashes of any stretches of ``codes``; equal stretches have equal hashes."""

    def __init__(self, codes: np.ndarray, base: int = BASE) -> None:
        ahead, self.back = powers(base, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * ahead[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` codes, by its start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.back[:count])


class TextBlock:
    """The texts of some documents, null read as empty.

    ``spaces`` are the bytes between words; ``lower`` turns A-Z into a-z.
    """

    def __init__(self, texts: pa.Array, spaces: tuple[int, ...] = SPACES, lower: bool = False) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.spaces = spaces
        self.count = len(texts)
        self.offsets = offsets - offsets[0]
        data = texts.buffers()[2]
        self.data = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None
                     else np.zeros(0, np.uint8))
        if lower:
            codes = np.arange(256, dtype=np.uint8)
            codes[0x41:0x5B] += 0x20
            self.data = codes[self.data]

    @cached_property
    def hashes(self) -> RunningHash:
        return RunningHash(BYTE_CODES[self.data])

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        space = np.zeros(256, bool)
        space[list(self.spaces)] = True
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~space[self.data]
        cut = self.cuts()
        start = inside[1:] & (~inside[:-1] | cut)
        end = inside[:-1] & (~inside[1:] | cut)
        return np.flatnonzero(start), np.flatnonzero(end)

    def cuts(self) -> np.ndarray:
        """The positions that no word crosses, as flags: the borders of documents."""
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        return cut

    @property
    def word_start(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def word_end(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.hashes.of(self.word_start, self.word_end)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The first word of each document, and the number of all words at the end."""
        return np.searchsorted(self.word_start, self.offsets)

    @cached_property
    def word_doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), np.diff(self.word_offsets))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words within one document."""
        first = np.arange(max(0, len(self.word_start) - width + 1))
        first = first[self.word_doc[first] == self.word_doc[first + width - 1]]
        return first, RunningHash(self.word_hash, WORD_BASE).windows(width)[first]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, total[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches from start to end."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(again)) if len(again) else np.zeros(len(keys), bool)


def seen_earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys have an equal one before them."""
    earlier = np.ones(len(keys), bool)
    earlier[np.unique(keys, return_index=True)[1]] = False
    return earlier
