"""Repeated strings of one length in a block of text, from its Burrows-Wheeler transform.

Rows are the block's rotations in sorted order. A breadth-first search starts from the
interval of all rows and extends strings backwards, one character a level. The string of
an interval's next row first differs at that level, so boundaries between neighbours are
found by increasing common prefix. The search stops at the wanted length: rows without a
boundary between them share a prefix of at least that length.
"""

from __future__ import annotations

import numpy as np


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """The rotations of a byte array, sorted by at least their first `depth` bytes."""
    n = len(text)
    twice = np.concatenate([text, np.resize(text, 8)]).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | twice[i:i + n]
    known = 8
    while True:
        rows = np.argsort(rank)
        if known >= depth:
            return rows
        ordered = rank[rows]
        dense = np.empty(n, np.uint64)
        dense[rows] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
        rank = dense * np.uint64(n) + np.roll(dense, -(known % n))
        known *= 2


def _extended(lows: np.ndarray, highs: np.ndarray, before: np.ndarray, runs: np.ndarray, back: np.ndarray):
    """The intervals of every string that puts one character before that of a given interval.

    `before` is each row's preceding character, `runs` numbers its runs of equal ones, and
    `back` leads from a row to that of the rotation one character longer.
    """
    same = runs[lows] == runs[highs]
    firsts, lasts = [lows[same]], [highs[same]]
    lows, highs = lows[~same], highs[~same]
    if len(lows):  # intervals with several preceding characters: the first and last row of each
        sizes = highs - lows + 1
        begins = np.cumsum(sizes) - sizes
        rows = np.arange(sizes.sum()) + np.repeat(lows - begins, sizes)
        kinds = np.repeat(np.arange(len(lows)), sizes) * 256 + before[rows]
        order = np.argsort(kinds, kind="stable")
        new = np.flatnonzero(np.diff(kinds[order], prepend=-1))
        firsts.append(rows[order[new]])
        lasts.append(rows[order[np.append(new[1:], len(order)) - 1]])
    return back[np.concatenate(firsts)], back[np.concatenate(lasts)]


def groups_of_equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a byte array ordered by the string that begins there, and where each group starts.

    Two positions are in one group if and only if the same `length` bytes begin at both,
    the text being read in a circle.
    """
    n = len(text)
    rows = _sorted_rotations(text, length)
    before = text[rows - 1].astype(np.int64)
    by_character = np.argsort(text[rows - 1], kind="stable")
    back = np.empty(n, np.int64)
    back[by_character] = np.arange(n)
    runs = np.cumsum(np.diff(before, prepend=before[0]) != 0)

    bounded = np.zeros(n + 1, bool)  # whether rows i - 1 and i differ within the length
    bounded[[0, n]] = True
    lows, highs = np.array([0]), np.array([n - 1])
    for _ in range(length):
        lows, highs = _extended(lows, highs, before, runs, back)
        new = ~bounded[highs + 1]
        lows, highs = lows[new], highs[new]
        if not len(lows):
            break
        bounded[highs + 1] = True
    return rows, np.flatnonzero(bounded[:n])
