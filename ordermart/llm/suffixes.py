"""Suffix sorting by the difference-cover method, with whole-array operations."""

from __future__ import annotations

import numpy as np


def _codes(*columns: np.ndarray) -> np.ndarray:
    """One number for each row of the columns, in the rows' lexicographic order."""
    code = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(code.max(initial=0)) + 1 > (1 << 62) // width:
            code = np.unique(code, return_inverse=True)[1]
        code = code * width + column
    return code


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank, from 0, of every suffix of an array of positive numbers.

    Suffixes at two of every three positions are the sample.  They are sorted by their first three
    numbers; where that leaves ties, the names of these triples form a shorter text that is
    ranked in the same way.  The other suffixes follow from one number and the rank of the
    sampled suffix after it, and are merged in.
    """
    n = len(text)
    if n < 3 or len(np.unique(text)) == n:
        padded = np.append(text, [0, 0])
        order = np.argsort(_codes(padded[:n], padded[1:n + 1]), kind="stable")
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(n)
        return ranks
    s = np.concatenate([text, [0, 0, 0]]).astype(np.int64)
    one, two = np.arange(1, n, 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    names = np.unique(_codes(s[sample], s[sample + 1], s[sample + 2]), return_inverse=True)[1]
    if names.max() + 1 < len(sample):
        # A smallest name keeps the two thirds of the shorter text apart.
        shorter = np.concatenate([names[:len(one)] + 2, [1], names[len(one):] + 2])
        names = np.delete(suffix_ranks(shorter), len(one))
    rank = np.zeros(n + 3, np.int64)
    rank[sample[np.argsort(names)]] = np.arange(1, len(sample) + 1)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_codes(s[rest], rank[rest + 1]))]
    smaller = np.arange(len(rest))
    both = np.concatenate([rest, one])
    code = _codes(s[both], rank[both + 1])
    smaller += np.searchsorted(np.sort(code[len(rest):]), code[:len(rest)])
    both = np.concatenate([rest, two])
    code = _codes(s[both], s[both + 1], rank[both + 2])
    smaller += np.searchsorted(np.sort(code[len(rest):]), code[:len(rest)])
    ranks = np.empty(n, np.int64)
    ranks[rest] = smaller
    free = np.ones(n, bool)
    free[smaller] = False
    ranks[sample[np.argsort(rank[sample])]] = np.flatnonzero(free)
    return ranks
