"""Hashes of words and word windows, computed for many texts at once.

Texts are handled as the byte buffer that Arrow keeps them in.  A prefix sum
of the form ``sum(value[i] * FACTOR**i)`` modulo 2**64 gives the hash of any
stretch in constant time, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = 0x9E3779B97F4A7C15
#: Texts are taken together up to this many bytes; a longer text is taken alone.
BLOCK_BYTES = 2 << 20


def byte_class(matches: str | bytes) -> np.ndarray:
    """A table of 256 flags, set for the given bytes."""
    table = np.zeros(256, bool)
    table[list(matches)] = True
    return table


#: White space is the blank and tab to carriage return; all else belongs to words.
SPACED = ~byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of ASCII digits and letters and anything beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, also in their low bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``FACTOR**i`` and its inverse modulo 2**64, for i from 0 to n."""
    if len(_powers[0]) <= n:
        for k, factor in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            steps = np.full(max(n, 4 * BLOCK_BYTES // 3) + 1, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``values[start:end]``; equal stretches have equal hashes."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: the first row, the bytes, and where each text begins, then ends.

    Missing texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, their lower-case hashes, and each text's first word, with an end mark.

    ``letters`` flags the bytes of words.  No word crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    ends = ~inside
    ends[offsets] = True
    ends[1:] &= inside[:-1]
    ends[0] = False
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = stretch_hashes(BYTE_VALUES[LOWER][data], starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``length`` words inside one text: the index of its first word, and its hash."""
    last = np.repeat(first[1:], np.diff(first)) - length
    begins = np.flatnonzero(np.arange(len(hashes)) <= last)
    return begins, stretch_hashes(hashes, begins, begins + length)
