"""All ways to cut words into the pieces of a vocabulary, for many words at once."""

from __future__ import annotations

import base64

import numpy as np

from fieldgrade.llm.corpus import prefix_hash, span_hash

#: Cells (words x bytes x piece lengths) that one step holds.
STEP_CELLS = 4_000_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Pieces of a rank file (base64 piece, rank), which holds all single bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Lattice:
    """Sums over the segmentations of words, in log space.

    ``scores`` are the pieces' log probabilities by rank. A word is read with a space ahead.
    """

    def __init__(self, vocabulary: dict[bytes, int], scores: np.ndarray):
        self.scores = scores
        self.tables = []
        for length in range(1, max(map(len, vocabulary)) + 1):
            pieces = [p for p in vocabulary if len(p) == length]
            data = np.frombuffer(b"".join(pieces), np.uint8)
            at = np.arange(len(pieces)) * length
            hashes = span_hash(prefix_hash(data), at, at + length)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], np.array([vocabulary[p] for p in pieces], np.int64)[order]))

    def steps(self, words: list[bytes]):
        """Word numbers, lengths, and for each piece length the ranks found at every place (or -1)."""
        sizes = np.array([len(w) + 1 for w in words])
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            to, width = at + 1, int(sizes[order[at]])
            while to < len(order) and (to - at + 1) * int(sizes[order[to]]) * min(int(sizes[order[to]]), len(self.tables)) <= STEP_CELLS:
                to = min(len(order), to + 256)
            some = order[at:to]
            width = int(sizes[some].max())
            data = np.frombuffer(b"".join([(b" " + words[k]).ljust(width, b"\0") for k in some]), np.uint8)
            sums, place = prefix_hash(data), np.arange(len(data))
            room = (sizes[some][:, None] - np.arange(width)).ravel()
            ranks = []
            for length, (hashes, of) in enumerate(self.tables[:width], 1):
                found = np.full(len(data), -1)
                fits = place[room >= length]
                if len(hashes) and len(fits):
                    h = span_hash(sums, fits, fits + length)
                    near = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
                    found[fits] = np.where(hashes[near] == h, of[near], -1)
                ranks.append(found.reshape(len(some), width))
            yield some, sizes[some], ranks
            at = to

    def arcs(self, ranks: list[np.ndarray]) -> list[np.ndarray]:
        return [np.where(r >= 0, self.scores[r], -np.inf) for r in ranks]

    @staticmethod
    def forward(arcs: list[np.ndarray]) -> np.ndarray:
        """Log of the summed probability of all ways to reach each place."""
        n, width = arcs[0].shape
        reached = np.zeros((n, width + 1))
        for end in range(1, width + 1):
            reached[:, end] = log_sum([reached[:, end - k] + arcs[k - 1][:, end - k] for k in range(1, min(end, len(arcs)) + 1)])
        return reached

    def score(self, words: list[bytes]) -> np.ndarray:
        """Marginal log probability of each word."""
        out = np.zeros(len(words))
        for some, sizes, ranks in self.steps(words):
            out[some] = self.forward(self.arcs(ranks))[np.arange(len(some)), sizes]
        return out


def log_sum(terms: list[np.ndarray]) -> np.ndarray:
    terms = np.stack(terms)
    top = np.maximum(terms.max(0), -1e300)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(terms - top).sum(0))
