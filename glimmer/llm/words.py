"""Hashed words and word shingles of whole Arrow batches, with numpy.

Words are runs of bytes between separators, by default space and the control
characters \\x09 to \\x0D; A to Z count as a to z.  A word's hash is a
polynomial over its bytes modulo 2**64, so all words of a block come from one
pass of array operations and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is hashed in blocks of about this many bytes, which bounds the memory
#: that a batch or a very long document takes.
BLOCK_BYTES = 1 << 19

def byte_values(separators: bytes) -> np.ndarray:
    """A random odd value for each byte that words are made of, 0 for the others."""
    values = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words between white space, and words of letters, digits and everything beyond ASCII.
SPACED = byte_values(b" \t\n\v\f\r")
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_INVERSE, 2 * BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values without repetition, sorted."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, and each row's start in them (one more at the end); nulls are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), starts


def hash_words(data: np.ndarray, starts: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and each row's first word among them (one more at the end)."""
    is_word = values != 0
    lo, end = int(starts[0]), int(starts[-1])
    hashes, places = [], []
    while lo < end:
        hi = min(lo + BLOCK_BYTES, end)
        while hi < end and is_word[data[hi - 1]]:  # go on to where a word or a row ends
            more = np.flatnonzero(~is_word[data[hi : hi + 4096]])
            hi = min(hi + (int(more[0]) + 1 if len(more) else 4096), end)
        block = data[lo:hi]
        word = is_word[block]
        first = word.copy()
        first[1:] &= ~word[:-1]
        rows = starts[np.searchsorted(starts, lo) : np.searchsorted(starts, hi)] - lo
        first[rows] = word[rows]
        at = np.flatnonzero(first)
        if len(at):
            n = len(block)
            up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
            hashes.append(mix(np.add.reduceat(values[block] * up[:n], at) * down[at]))
            places.append(at + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; one for the whole sequence if it has fewer, none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(total)]
    return mix(total)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, at the same cost for every width; none if there are fewer."""
    n = len(words)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[: n - width + 1])


def row_blocks(starts: np.ndarray, size: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs of about ``size`` bytes, one row at least."""
    lo, rows = 0, len(starts) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + size, "right")) - 1)
        yield lo, min(hi, rows)
        lo = hi


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted."""
    data, starts = text_buffers(column)
    for lo, hi in row_blocks(starts):
        words, first = hash_words(data, starts[lo : hi + 1])
        for a, b in zip(first[:-1], first[1:]):
            yield distinct(shingle_hashes(words[a:b], width))
