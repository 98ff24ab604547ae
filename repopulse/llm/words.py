"""Words of whole texts as numpy arrays, read straight from Arrow's UTF-8 buffers.

A word is a run of characters other than ASCII white space.  Texts are handled
in blocks of a few MB, so memory does not depend on how many rows Arrow puts in
a batch.  Every word gets a 64-bit hash, and runs of consecutive words get a
rolling hash, so that later steps compare numbers instead of text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task: Spark's Python workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim is not None:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> _SHIFT)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of bytes, eight bytes of every span at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _STEP
    active, at, left = np.arange(len(starts)), starts, lengths
    while len(active):
        hashes[active] = mix((hashes[active] ^ (eights[at] & _KEEP_BYTES[np.minimum(left, 8)])) + _STEP)
        longer = left > 8
        active, at, left = active[longer], at[longer] + 8, left[longer] - 8
    return hashes


@dataclass
class WordBlock:
    """The words of the texts `row` to `row + len(first) - 2` of an Arrow column.

    `first[i]` is the index of text i's first word; `first[-1]` counts all words.
    `starts` and `lengths` locate each word's bytes in `data`.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts())


def word_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Cut a column of texts (null: no words) into blocks of whole texts and find their words.

    With `lower`, A to Z count as a to z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield _words(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], lower)
        row = end


def _words(row: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> WordBlock:
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edges = offsets[offsets < len(data)]
    before = np.ones(len(data) + 1, bool)  # white space or another text lies before position i
    before[1:] = np.append(space[:-1], True) if len(data) else before[1:]
    before[edges] = True
    after = np.ones(len(data), bool)
    after[:-1] = space[1:] | before[1:-1] if len(data) else after[:-1]
    after[edges[edges > 0] - 1] = True
    starts = np.flatnonzero(before[:-1] & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    lengths = ends - starts
    return WordBlock(row, data, offsets, np.searchsorted(starts, offsets), starts, lengths, hash_spans(data, starts, lengths))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of each run of `size` consecutive words, by its first word.

    Runs are built by doubling, so the cost grows with the logarithm of `size`.
    Runs that cross from one text into the next are included; see `window_fits`.
    """
    total = len(hashes)
    if total < size:
        return np.zeros(0, np.uint64)
    done, done_size = None, 0
    power, power_size, factor = hashes, 1, np.array([_STEP])
    rest = size
    while True:
        if rest & 1:
            if done is None:
                done, done_size = power, power_size
            else:
                n = total - done_size - power_size + 1
                done = done[:n] * factor + power[done_size : done_size + n]
                done_size += power_size
        rest >>= 1
        if not rest:
            return mix(done + np.uint64(size))
        n = total - 2 * power_size + 1
        power = power[:n] * factor + power[power_size : power_size + n]
        power_size *= 2
        factor = factor * factor


def window_fits(first: np.ndarray, size: int) -> np.ndarray:
    """For each run that `window_hashes` gives, whether it lies within one text."""
    total = int(first[-1])
    if total < size:
        return np.zeros(0, bool)
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(total - size + 1) + size <= ends[: total - size + 1]
