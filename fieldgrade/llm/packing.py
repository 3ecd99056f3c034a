"""Packing token sequences into fixed-size training windows by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldgrade.llm.corpus import documents, text_steps

WINDOW = 1024
END_ID = 0
#: Tokens at most in one piece of a document's last, unfilled window; smaller pieces balance better.
PIECE = 256
#: Windows that are balanced together.
GROUP_WINDOWS = 256
#: The split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, by a byte-level vocabulary file."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer
        pieces = Tokenizer.from_file(vocabulary)
        special = {t.content: i for i, t in pieces.get_added_tokens_decoder().items()}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in pieces.get_vocab(with_added_tokens=False).items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item after merging partial partitions, the two most uneven ones first.

    Of two partitions, the fullest window of one joins the emptiest of the other, and so on.
    """
    heap = []
    for item in np.argsort(-sizes, kind="stable"):
        loads, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[-1], nodes[-1] = sizes[item], item
        heap.append((-int(sizes[item]), len(heap), loads, nodes))
    heapq.heapify(heap)
    parent, turn = list(range(len(sizes))), len(heap)
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        loads, others = loads + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        for k in both:
            parent[others[k]] = nodes[k]
        nodes = np.where(nodes >= 0, nodes, others)
        order = np.argsort(loads, kind="stable")
        loads, nodes = loads[order], nodes[order]
        heapq.heappush(heap, (-int(loads[-1] - loads[0]), turn, loads - loads[0], nodes))
        turn += 1
    window = np.zeros(len(sizes), np.int64)
    for k, root in enumerate(heap[0][3]):
        if root >= 0:
            window[root] = k
    for item in range(len(sizes)):
        root = item
        while parent[root] != root:
            parent[root] = parent[parent[root]]
            root = parent[root]
        window[item] = window[root]
    return window


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item: as few near-equal windows as hold ``capacity`` each."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=windows).max() <= capacity:
            return window
        windows += 1


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """(doc_id, start, length, tokens, doc_tokens, sequence_id, offset), one row per piece of a document.

    A document is its text's token ids and one end id; a null or empty text is the end id alone.
    ``tokens`` holds the piece's ids as little-endian 32-bit integers; ``start`` counts the ids before
    it in its document; ``offset`` is its place in the sequence, where pieces follow one another
    without gaps. Documents fill whole windows first; what is left is cut to at most ``piece`` ids and
    balanced over windows. No sequence is longer than ``window``. Each task packs its own documents.
    Repeated and missing ids are treated as ``corpus.documents`` says; other columns are ignored.
    """

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, sequence = Encoder(vocabulary), TaskContext.get().partitionId() << 40
        for group in groups(batches, encoder.encode, window):
            rows, rest = [], []
            for doc_id, ids in group:
                total = len(ids) // 4
                whole = total // window * window
                for start in range(0, whole, window):
                    rows.append((doc_id, start, window, ids[4 * start:4 * (start + window)], total, sequence, 0))
                    sequence += 1
                cuts = -(-(total - whole) // piece)
                for k in range(cuts):
                    start, end = (whole + (total - whole) * j // cuts for j in (k, k + 1))
                    rest.append((doc_id, start, end - start, ids[4 * start:4 * end], total))
            if rest:
                filled = {}
                places = balance(np.array([r[2] for r in rest]), window)
                for row, place in zip(rest, places.tolist(), strict=True):
                    rows.append((*row, sequence + place, filled.get(place, 0)))
                    filled[place] = filled.get(place, 0) + row[2]
                sequence += int(places.max()) + 1
            yield pa.RecordBatch.from_pylist([dict(zip(_PACKED.names, r, strict=True)) for r in rows], schema=_PACKED)

    return documents(docs, "text").mapInArrow(pack_all, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


_PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def groups(batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], window: int) -> Iterator[list[tuple[int, bytes]]]:
    """Documents with their ids, as many together as fill about GROUP_WINDOWS windows with what whole windows leave."""
    end, group, left = np.array([END_ID], "<u4").tobytes(), [], 0
    for keys, texts in text_steps(batches):
        for key, text in zip(keys.tolist(), texts.to_pylist(), strict=True):
            ids = encode(text) + end
            group.append((key, ids))
            left += len(ids) // 4 % window
            if left > GROUP_WINDOWS * window or len(group) >= 8 * GROUP_WINDOWS:
                yield group
                group, left = [], 0
    if group:
        yield group


def default_vocabulary(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
