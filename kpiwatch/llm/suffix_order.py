"""Order of a text's suffixes by two-stage sorting, and their common prefixes."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from every place of ``text`` (uint8) as one number, without a copy."""
    return np.ndarray(max(0, len(text) - 7), order, text, strides=(1,))


def _sorted_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` ordered by eight bytes, then those that still tie by the next eight, and so on."""
    key = words[places].astype(np.uint64)
    order = np.argsort(key)
    places, key = places[order], key[order]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if len(key) else key
    for at in range(8, depth, 8):
        alone = np.ones(len(group) + 1, bool)
        alone[1:-1] = group[1:] != group[:-1]
        tied = np.flatnonzero(~(alone[1:] & alone[:-1]))
        if not len(tied):
            break
        key = words[places[tied] + at].astype(np.uint64)
        order = np.lexsort((key, group[tied]))
        places[tied], key = places[tied[order]], key[order]
        new = alone[:-1]
        new[tied[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(new)
    return places


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of ``text`` (uint8), ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than the one after them are sorted directly. One larger than its
    successor is placed when a scan of the buckets, one for each first byte, comes to that
    successor: so it needs no comparison."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    # A suffix compares with the next one as its first byte does with the next other byte.
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(size, bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1))
        smaller[: change[-1] + 1] = (text[change] < text[change + 1])[following]
    places = np.flatnonzero(smaller)
    words = words_at(np.concatenate([text, np.zeros(depth + 8, np.uint8)]), ">u8")
    direct = _sorted_directly(words, places, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Puts the larger suffixes before ``scanned`` into their buckets; returns this bucket's."""
        before = scanned[scanned > 0] - 1
        first = text[before]
        above = before[first > byte]
        above = above[np.argsort(text[above], kind="stable")]
        firsts, starts = np.unique(text[above], return_index=True)
        for bucket, part in zip(firsts, np.split(above, starts[1:]), strict=False):
            induced[bucket].append(part)
        return before[(first == byte) & ~smaller[before]]

    ordered = []
    for byte in range(256):
        scanned = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(scanned):  # runs of one byte
            ordered.append(scanned)
            scanned = induce(scanned, byte)
        scanned = direct[bounds[byte] : bounds[byte + 1]]
        if len(scanned):
            ordered.append(scanned)
            induce(scanned, byte)
    return np.concatenate(ordered)


def shares_prefix(text: np.ndarray, ordered: np.ndarray, length: int) -> np.ndarray:
    """For each of the ``ordered`` places, whether its first ``length`` bytes are those of the place before."""
    same = np.zeros(len(ordered), bool)
    same[1:] = True
    words = words_at(text)
    for at in [*range(0, length - 7, 8), length - 8]:
        part = words[ordered + at]
        same[1:] &= part[1:] == part[:-1]
    return same
