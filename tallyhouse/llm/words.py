"""Words of Arrow text columns as flat arrays, and 64-bit hashes of words and word sequences.

A word is a maximal run of characters other than space and the ASCII controls 9 to 13. All
functions work on whole batches in Arrow and numpy; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=np.uint64)
_HASH_STEP = 1 << 18
_powers: dict[int, np.ndarray] = {}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about ``max_bytes`` of text each.

    This bounds the memory of the array code that follows; a longer text gets a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text (NULL: none)."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    words = lists.flatten()
    if empty.any():  # an empty text splits into one empty word
        counts[empty] = 0
        words = words.filter(pc.not_equal(words, ""))
    return words, counts


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 21:
            _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and the bounds of each word in them."""
    _, offsets, data = words.buffers()
    wide = pa.types.is_large_string(words.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64) \
        if len(words) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, a function of its bytes alone."""
    out = np.empty(len(words), np.uint64)
    for at in range(0, len(words), _HASH_STEP):
        part = words.slice(at, _HASH_STEP)
        data, ends = word_bytes(part)
        lengths = np.diff(ends)
        place = np.arange(len(data)) - np.repeat(ends[:-1], lengths)
        values = _BYTE_VALUES[data] * powers(_BASE, int(lengths.max(initial=0)) + 1)[place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        out[at:at + len(part)] = mixed(sums[ends[1:]] - sums[ends[:-1]] + lengths.astype(np.uint64))
    return out


class SequenceHashes:
    """Hashes of any stretches of one long sequence of word hashes, from prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(hashes)), dtype=np.uint64)])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` words, by its first word."""
        count = max(0, self.size - length + 1)
        return mixed((self._sums[length:length + count] - self._sums[:count]) * powers(_INVERSE, count))

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch ``[start, end)``."""
        return mixed((self._sums[ends] - self._sums[starts]) * powers(_INVERSE, self.size + 1)[starts] + (ends - starts).astype(np.uint64))
