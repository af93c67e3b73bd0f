"""Sort the suffixes of a byte string in two stages.

Only suffixes smaller than the one that follows them are compared with each
other.  The order of the rest follows from a scan over the sorted ones.
"""

from __future__ import annotations

import numpy as np


def word_at(text: np.ndarray, places: np.ndarray, offset: int) -> np.ndarray:
    """The eight bytes from ``places + offset`` on, as numbers that sort like text.  ``text`` must reach that far."""
    every = np.ndarray(len(text) - 7, ">u8", text.tobytes() if not text.flags.c_contiguous else text, strides=(1,))
    return every[places + offset].astype(np.uint64)


def sort_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the ``depth`` bytes from there on, eight at a time."""
    key = word_at(text, places, 0)
    order = np.argsort(key, kind="stable")
    places, key = places[order], key[order]
    begins = np.concatenate([[True], key[1:] != key[:-1]])[: len(places)]
    for offset in range(8, depth, 8):
        group = np.cumsum(begins)
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True)))  # groups of more than one
        if not len(tied):
            break
        key = word_at(text, places[tied], offset)
        order = np.lexsort((key, group[tied]))
        key, own = key[order], group[tied][order]
        places[tied] = places[tied][order]
        begins[tied] = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` in the order of their first ``depth`` bytes; equal ones in any order."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    following = np.append(text[1:].astype(np.int16), -1) - text
    # Within a run of one byte, what comes after the run decides.
    change = np.where(following != 0, np.arange(n), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    rising = following[change] > 0

    direct = sort_directly(padded, np.flatnonzero(rising), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    result = []
    falling_count = np.bincount(text[~rising], minlength=256)
    for byte in np.unique(text).tolist():
        # Falling suffixes come first: those whose run of this byte is shortest before the others.
        runs = [np.concatenate(waiting[byte])] if waiting[byte] else []
        while runs and len(runs[-1]):
            if len(runs) > depth:  # the others begin with equal bytes to the full depth
                rest = np.flatnonzero((text == byte) & ~rising)
                runs.append(np.setdiff1d(rest, np.concatenate(runs)))
                break
            before = runs[-1] - 1
            before = before[before >= 0]
            runs.append(before[text[before] == byte])
        bucket = np.concatenate([*runs, direct[bounds[byte] : bounds[byte + 1]]]).astype(np.int64)
        assert len(bucket) == falling_count[byte] + bounds[byte + 1] - bounds[byte]
        result.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, part in zip(values.tolist(), np.split(before, starts[1:]), strict=False):
            waiting[value].append(part)
    return np.concatenate(result)


def repeats(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in sorted order, whether each has its first ``length`` bytes in common with the one before."""
    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    same = np.arange(1, len(order))
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = same[word_at(padded, order[same], offset) == word_at(padded, order[same - 1], offset)]
    found = np.zeros(len(order), bool)
    found[same] = True
    return found
