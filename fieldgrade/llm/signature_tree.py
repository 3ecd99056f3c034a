"""Set similarity joins within one group of documents, by a tree of bitmaps.

Leaves are documents. A node holds the OR of its documents' shingle bitmaps and the range of their
set sizes, which bound the overlap of any two documents below a pair of nodes. Pairs of nodes are
opened from the root down; a pair goes no further when that bound is too low, or when all documents
below both nodes are linked already.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Node pairs that are compared at once.
STEP_PAIRS = 100_000


class Level:
    def __init__(self, bits: np.ndarray, least: np.ndarray, most: np.ndarray, spare: np.ndarray, first: np.ndarray):
        self.bits, self.least, self.most, self.spare, self.first = bits, least, most, spare, first

    def parents(self) -> Level:
        cuts = np.arange(0, len(self.least), FANOUT)
        return Level(np.bitwise_or.reduceat(self.bits, cuts, axis=0), np.minimum.reduceat(self.least, cuts),
                     np.maximum.reduceat(self.most, cuts), np.maximum.reduceat(self.spare, cuts), self.first[cuts])


def leaves(sizes: np.ndarray, starts: np.ndarray, shingles: np.ndarray) -> Level:
    """Bitmaps of documents; ``spare`` counts the shingles that share a bit with another of their set."""
    n, width = len(sizes), 1 << int(np.clip(np.ceil(np.log2(4 * max(1, sizes.mean()))), 8, 14))
    owner = np.repeat(np.arange(n), sizes)
    at = owner * width + (shingles[np.repeat(starts, sizes) + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] % np.uint64(width)).astype(np.int64)
    bits = np.zeros(n * width // 64, np.uint64)
    np.bitwise_or.at(bits, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    bits = bits.reshape(n, -1)
    return Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64), np.arange(n))


def link_sets(labels: np.ndarray, sizes: np.ndarray, starts: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """New labels of sets after linking all pairs whose Jaccard similarity is at least ``percent`` / 100.

    Set k is ``shingles[starts[k]:starts[k] + sizes[k]]``, ascending. Sets with equal labels count as
    linked already. Linked sets all get the smallest of their labels.
    """
    order = np.lexsort((sizes, np.where(sizes > 0, shingles[np.minimum(starts, len(shingles) - 1)], 0)))
    labels, sizes, starts = labels[order], sizes[order], starts[order]
    levels = [leaves(sizes, starts, shingles)]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].parents())
    share = percent / (100 + percent)
    work = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        depth, a, b = work.pop()
        if len(a) > STEP_PAIRS:
            work += [(depth, a[k:k + STEP_PAIRS], b[k:k + STEP_PAIRS]) for k in range(0, len(a), STEP_PAIRS)][::-1]
            continue
        level = levels[depth]
        least, most = (f.reduceat(labels, level.first) for f in (np.minimum, np.maximum))
        size_ok = (100 * level.most[a] >= percent * level.least[b]) & (100 * level.most[b] >= percent * level.least[a])
        keep = size_ok & ((least[a] != least[b]) | (most[a] != most[b]) | (least[a] != most[a]))
        a, b = a[keep], b[keep]
        overlap = np.bitwise_count(level.bits[a] & level.bits[b]).sum(1, dtype=np.int64) + np.minimum(level.spare[a], level.spare[b])
        keep = overlap >= share * (level.least[a] + level.least[b]) - 1e-6
        a, b = a[keep], b[keep]
        if depth == 0:
            link_pairs(labels, sizes, starts, shingles, percent, a, b)
            continue
        below = len(levels[depth - 1].least)
        step = np.arange(FANOUT)
        a, b = (np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a)),
                np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(step, FANOUT), len(b)))
        keep = (a < below) & (b < below) & ((a < b) if depth == 1 else (a <= b))
        a, b = a[keep], b[keep]
        for part in (a != b, a == b):  # pairs of a node with itself come off the stack first: neighbours link early
            if part.any():
                work.append((depth - 1, a[part], b[part]))
    new = np.empty_like(labels)
    new[order] = labels
    return new


def link_pairs(labels, sizes, starts, shingles, percent, a, b) -> None:
    """Compare the sets ``a[k]`` and ``b[k]`` exactly where their labels still differ, and merge the labels of linked ones."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    cuts = np.flatnonzero(np.diff(a, prepend=-1))
    for x, others in zip(a[cuts], np.split(b, cuts[1:]) if len(cuts) else [], strict=True):
        others = others[labels[others] != labels[x]]
        own = shingles[starts[x]:starts[x] + sizes[x]]
        while len(others):
            some, others = others[:256], others[256:]
            n = sizes[some]
            ends = np.cumsum(n)
            theirs = shingles[np.repeat(starts[some] - (ends - n), n) + np.arange(ends[-1])]
            common = np.add.reduceat((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).astype(np.int64), ends - n)
            linked = some[100 * common >= percent * (len(own) + n - common)]
            if len(linked):
                merged = np.unique(np.append(labels[linked], labels[x]))
                labels[np.isin(labels, merged)] = merged[0]
                others = others[labels[others] != labels[x]]
