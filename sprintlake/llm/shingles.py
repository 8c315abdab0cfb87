"""Word and shingle hashes of whole texts, computed on Arrow's UTF-8 buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return; A-Z count as a-z. Word hashes are polynomial in the word's bytes, so that prefix sums over
a block of bytes give all hashes of the block at once and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACES = b"\t\n\x0b\x0c\r "
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[ord("A") : ord("Z") + 1] += 32
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[list(_SPACES)] = False
# Letters, digits and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables = (_powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NON_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and for each row the index of its first word (plus the total).

    `in_word` tells for each byte value whether it belongs to a word.
    """
    hashes, starts = [], []
    edges = np.unique(offsets)
    at = 0
    while at < len(data):
        stop = min(at + _BLOCK, len(data))
        if stop < len(data):
            stop = _cut(data, edges, at, stop, in_word)
        inside = edges[np.searchsorted(edges, at) : np.searchsorted(edges, stop)] - at
        h, s = _block_hashes(data[at:stop], inside, in_word)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(data: np.ndarray, edges: np.ndarray, at: int, stop: int, in_word: np.ndarray) -> int:
    """A place near `stop` where no word is split: behind a blank or where a row ends."""
    blanks = np.flatnonzero(~in_word[data[max(at, stop - 4096) : stop]])
    if len(blanks):
        return max(at, stop - 4096) + int(blanks[-1]) + 1
    row_end = int(edges[np.searchsorted(edges, stop)])
    while stop < row_end:
        blanks = np.flatnonzero(~in_word[data[stop : min(stop + _BLOCK, row_end)]])
        if len(blanks):
            return stop + int(blanks[0]) + 1
        stop = min(stop + _BLOCK, row_end)
    return row_end


def _block_hashes(block: np.ndarray, edges: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    global _tables
    n = len(block)
    if n >= len(_tables[0]):
        _tables = (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
    is_word = np.zeros(n + 2, dtype=bool)
    is_word[1:-1] = in_word[block]
    first = is_word[1:] & ~is_word[:-1]
    last = is_word[:-1] & ~is_word[1:]
    inside = edges[(edges > 0) & (edges < n)]
    first[inside] = is_word[inside + 1]
    last[inside] = is_word[inside]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_FOLD[block] * _tables[0][:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _tables[1][starts]), starts


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of `size` words; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for k in range(size):
        total = (total ^ words[k : k + runs]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total)


def row_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each row of a string column its distinct shingle hashes, ascending."""
    words, starts = word_hashes(*text_buffers(column))
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        yield np.unique(shingle_hashes(words[begin:end], size))
