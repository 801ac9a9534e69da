"""Suffix arrays of many short strings, by induced sorting with array operations.

The strings lie behind one another as letters above 0, each closed by a 0.  Of
two closing zeros the earlier counts as smaller, so no comparison crosses one.
Suffixes are induced a bucket (first letter) at a time instead of one by one.
"""

from __future__ import annotations

import numpy as np

from retailbank.llm.blocks import mixed, rolling, span_hashes

_LETTERS = 257
_VALUES = mixed(np.arange(1, _LETTERS + 1, dtype=np.uint64))


def _induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order.

    A suffix is ``small`` if it is below the one that starts a letter later.
    """
    counts = np.bincount(text, minlength=_LETTERS)
    end = np.cumsum(counts)
    begin = end - counts
    out = np.empty(len(text), np.int32)
    part = np.searchsorted(text[seeds], np.arange(_LETTERS + 1))

    def spread(found: np.ndarray, kind: bool, free: np.ndarray, step: int) -> None:
        """Place the suffixes one letter longer than those ``found``, in that order."""
        longer = found[found > 0] - 1
        letters = text[longer]
        fits = (small[longer] == kind) & (letters > 0)
        longer, letters = longer[fits], letters[fits]
        if len(longer):
            order = np.argsort(letters, kind="stable")
            letters, sizes = letters[order], np.bincount(letters, minlength=_LETTERS)
            first = free - step * (np.cumsum(sizes) - sizes)
            out[first[letters] + step * np.arange(len(letters))] = longer[order]
            free += step * sizes

    free = begin.copy()
    for letter in range(_LETTERS):
        done = begin[letter]
        while done < free[letter]:  # again for each further repeat of the letter
            some, done = out[done : free[letter]], free[letter]
            spread(some, False, free, 1)
        spread(seeds[part[letter] : part[letter + 1]], False, free, 1)
    middle = free
    out[: counts[0]] = seeds[: part[1]]
    free = end - 1
    for letter in range(_LETTERS - 1, 0, -1):
        done = end[letter] - 1
        while done > free[letter]:
            some, done = out[free[letter] + 1 : done + 1][::-1], free[letter]
            spread(some, True, free, -1)
        spread(out[begin[letter] : middle[letter]][::-1], True, free, -1)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in ascending order.

    The leftmost smaller substrings are sorted by inducing from their first
    letters.  Equal ones are told apart by what follows: one substring, then
    two, four and so on.  Their order induces that of all suffixes.
    """
    turns = np.flatnonzero(text[1:] != text[:-1])
    small = np.repeat(np.append(text[turns] < text[turns + 1], True), np.diff(turns, prepend=-1, append=len(text) - 1))
    left = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    rough = _induced(text, small, left[np.argsort(text[left], kind="stable")])
    chosen = np.zeros(len(text), bool)
    chosen[left] = True
    order = np.searchsorted(left, rough[chosen[rough]])

    following = np.append(left[1:], left[-1])
    names = span_hashes(rolling(_VALUES[text]), left, following + 1)[order]
    closed = ((text[left] == 0) | (text[following] == 0))[order]  # unlike any other
    new = np.append(True, (names[1:] != names[:-1]) | closed[1:])
    places, rank, reach = np.arange(len(left)), np.empty(len(left), np.int64), 1
    while True:
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(places)))
        rank[order[places]] = np.repeat(places[heads], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            return _induced(text, small, left[order])
        tied = order[places]
        keys = rank[tied] << 32 | rank[tied + reach]
        sort = np.argsort(keys, kind="stable")
        order[places], keys = tied[sort], keys[sort]
        new, reach = np.append(True, keys[1:] != keys[:-1]), 2 * reach


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, how many letters its suffix shares with the one before it in ``order``.

    Letters are compared only where the letters in front of both suffixes
    differ; anywhere else the number is one less than a place earlier.
    """
    former = np.empty(len(text), np.int32)
    former[order[1:]], former[order[0]] = order[:-1], order[0]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[:-1] != text[former[1:] - 1]) | (text[:-1] == 0) | (former[1:] == 0)
    fresh[order[0]] = True
    places = np.flatnonzero(fresh)
    shared, still = np.zeros(len(places), np.int64), np.arange(len(places))
    one, other = places, former[places]
    while len(still):
        same = (text[one] == text[other]) & (text[one] > 0)
        still, one, other = still[same], one[same] + 1, other[same] + 1
        shared[still] += 1
    runs = np.diff(np.append(places, len(text)))
    return np.repeat(shared + places, runs) - np.arange(len(text))
