"""Cheapest repairs of many symbol sequences at once, over a grammar that they share.

Re-Pair replaces the most frequent pairs of neighbouring symbols by new symbols, one rule
each, until no pair occurs twice. What a sequence of turns does to the state of a
conversation is a matrix: for each state before and after, the cheapest edits and their
cost. A rule's matrix is the min-plus product of its two parts' and is worked out once,
from the bottom up, for all sequences that use the rule. The edits are kept as ropes,
so that a long rule shares those of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Rope = str | tuple  # edits, or a pair of ropes
Entry = tuple[int, Rope]
Matrix = dict[tuple[int, int], Entry]

WHOLE = 64  # edits up to this length are kept as one string


def compress(sequences: list[np.ndarray], first_rule: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair over sequences of symbols below `first_rule`: the rules' parts, and the shortened sequences.

    Rule i makes symbol `first_rule` + i. Each round replaces all pairs that occur more than
    once and share no symbol with a more frequent pair, so that replacements never overlap.
    """
    if not sequences:
        return [], []
    gap = np.array([-1])
    line = np.concatenate([part for s in sequences for part in (s.astype(np.int64), gap)])
    rules: list[tuple[int, int]] = []
    while True:
        base = first_rule + len(rules)
        inner = (line[:-1] >= 0) & (line[1:] >= 0)
        pairs = np.where(inner, line[:-1] * base + line[1:], -1)
        kinds, counts = np.unique(pairs[inner], return_counts=True)
        taken: set[int] = set()
        new = np.full(len(kinds), -1)
        for k in np.argsort(-counts, kind="stable").tolist():
            if counts[k] < 2:
                break
            pair = divmod(int(kinds[k]), base)
            if taken.isdisjoint(pair):
                taken.update(pair)
                new[k] = first_rule + len(rules)
                rules.append(pair)
        if not taken:
            break
        symbol = np.where(inner, new[np.minimum(np.searchsorted(kinds, pairs), len(kinds) - 1)], -1)
        at = np.flatnonzero(symbol >= 0)
        # A run of one symbol gives pairs that overlap: every other one is replaced.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        line[at] = symbol[at]
        line = np.delete(line, at + 1)
    ends = np.flatnonzero(line < 0)
    return rules, [line[a:b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]


def letters(rope: Rope) -> Iterator[str]:
    """The strings that a rope is made of, in order."""
    todo = [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            yield part
        else:
            todo += part[::-1]


def _joined(a: Rope, b: Rope) -> Rope:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= WHOLE:
        return a + b
    return (a, b) if a and b else a or b


def _precedes(a: Rope, b: Rope) -> bool:
    """Whether the edits of one rope come before those of another in the alphabet."""
    left, right = letters(a), letters(b)
    x = y = ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        n = min(len(x), len(y))
        if not n or x[:n] != y[:n]:
            return x < y
        x, y = x[n:], y[n:]


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits of one part followed by another; of equal costs, the first in the alphabet."""
    best: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for (before, end), (more, further) in b.items():
            if before != middle:
                continue
            known = best.get((start, end))
            if known is None or cost + more <= known[0]:
                found = _joined(edits, further)
                if known is None or cost + more < known[0] or _precedes(found, known[1]):
                    best[start, end] = cost + more, found
    return best


def evaluate(sequences: list[bytes], matrices: dict[int, Matrix], first: Matrix) -> list[Matrix]:
    """Each sequence's matrix: that of `first` and then of its symbols (bytes), in order."""
    distinct = list(dict.fromkeys(sequences))
    rules, short = compress([np.frombuffer(s, np.uint8) for s in distinct], first_rule=256)
    known = dict(matrices)
    for i, (a, b) in enumerate(rules):
        known[256 + i] = product(known[a], known[b])
    found = {}
    for name, symbols in zip(distinct, short):
        state = first
        for symbol in symbols.tolist():
            state = product(state, known[symbol])
        found[name] = state
    return [found[s] for s in sequences]
