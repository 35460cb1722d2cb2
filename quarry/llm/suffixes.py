"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in order of at least their first ``depth`` symbols.

    ``text`` holds small integers and ends with its only 0.  Suffixes are classified as smaller or larger than the next one; the leftmost
    of each smaller run are sorted, first by their substring up to the next such position,
    then by the order of the substrings that follow; all others are induced from them, one
    bucket of equal first symbols at a time.
    """
    n = len(text)
    change = np.flatnonzero(np.diff(text))  # the type of a run of equal symbols is set at its end
    ends = np.append(change, n - 1)
    rising = np.append(text[change] < text[change + 1], True)
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, np.array([n - 1]))
    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    order = order[_marked(n, leftmost)[order]]
    size = np.diff(leftmost, append=n)
    place = np.searchsorted(leftmost, order)
    sums = prefix_hashes(text)
    digest = stretch_hashes(sums, order, np.minimum(size[place] + 1, n - order))
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.cumsum(np.append(False, np.diff(digest.view(np.int64)) != 0))
    step = 1
    while names.max() + 1 < len(names) and step < depth:
        following = np.append(names[step:] + 1, np.zeros(min(step, len(names)), np.int64))[: len(names)]
        pair = names * (len(names) + 1) + following
        by = np.argsort(pair, kind="stable")
        names = np.empty_like(names)
        names[by] = np.cumsum(np.append(False, np.diff(pair[by]) != 0))
        step *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def _marked(n: int, at: np.ndarray) -> np.ndarray:
    out = np.zeros(n, bool)
    out[at] = True
    return out


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost smaller ones."""
    symbols = int(text.max()) + 1
    seeds = _by_symbol(text, leftmost, symbols)
    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    last = len(text) - 1
    for c in range(symbols):
        waiting = larger[c]
        k = 0
        while k < len(waiting):  # runs of one symbol feed their own bucket
            _hand_back(text, ~smaller, waiting[k], larger)
            k += 1
        _hand_back(text, ~smaller, seeds[c], larger)
    found: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    found[text[last]].append(np.array([last]))
    out: list[np.ndarray] = []
    for c in range(symbols - 1, -1, -1):
        k = 0
        while k < len(found[c]):
            _hand_back(text, smaller, found[c][k], found)
            k += 1
        down = np.concatenate(larger[c])[::-1] if larger[c] else np.zeros(0, np.int64)
        _hand_back(text, smaller, down, found)
        out += [*found[c], down]
    return np.concatenate(out)[::-1]


def _by_symbol(text: np.ndarray, at: np.ndarray, symbols: int) -> list[np.ndarray]:
    first = text[at]
    order = np.argsort(first, kind="stable")
    return np.split(at[order], np.searchsorted(first[order], np.arange(1, symbols)))


def _hand_back(text: np.ndarray, wanted: np.ndarray, at: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Put the position before each one into its bucket, if it is of the wanted type."""
    before = at[at > 0] - 1
    before = before[wanted[before]]
    if len(before):
        first = text[before]
        order = np.argsort(first, kind="stable")
        first, before = first[order], before[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for c, part in zip(first[np.append(0, cuts)].tolist(), np.split(before, cuts)):
            buckets[c].append(part)


# Odd multiplier of the rolling hash and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`stretch_hashes` gets the hash of any stretch."""
    mixed = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mixed * _powers(FACTOR, len(text)), out=sums[1:])
    return sums, _powers(INVERSE, len(text) + 1)


def stretch_hashes(sums: tuple[np.ndarray, np.ndarray], at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """64-bit hash of the stretch of ``size`` symbols at each position."""
    h = (sums[0][at + size] - sums[0][at]) * sums[1][at]
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def permuted_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For every position, in text order, the symbols its suffix shares with the one before it
    in the suffix array, counted up to ``most``."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    other, sums = before[at], prefix_hashes(text)
    room = np.minimum(len(text) - np.maximum(at, other), most)
    low = np.zeros(len(at), np.int64)
    for bit in range(most.bit_length() - 1, -1, -1):
        longer = low + (1 << bit)
        k = np.flatnonzero(longer <= room)
        same = stretch_hashes(sums, at[k], longer[k]) == stretch_hashes(sums, other[k], longer[k])
        low[k[same]] = longer[k[same]]
    out = np.zeros(len(text), np.int64)
    out[at] = low
    return out
