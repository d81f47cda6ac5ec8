"""Packs documents' tokens into training sequences of equal length.

Documents are packed in groups of some dozens of windows by the differencing
method of Karmarkar and Karp: partial partitions are merged, the fullest window
of one with the emptiest of the other, until one partition with nearly equal
windows is left. It keeps short documents whole. What then exceeds a window's
capacity is cut off its longest piece and fills the gaps of other windows, and
what is left over raises the number of windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pulsegrid.llm.token_files import load_encoder

#: A stretch of a document's tokens: document number, first token, number of tokens.
Piece = tuple[int, int, int]
Window = list[Piece]


def differenced(sizes: list[int], windows: int) -> list[int]:
    """Window of each size, so that the windows' sums are nearly equal.

    A partition is the array of its windows' sums, largest first and less their minimum.
    """
    if windows == 1:
        return [0] * len(sizes)
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heap[0]
        both = x + y[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order] - both[order[-1]]
        heapq.heapreplace(heap, (-int(both[0]), len(sizes) + len(merges), both))
        merges.append((a, b, order))
    # Back from the last merge to the single sizes: which window each one's windows ended in.
    ends = {heap[0][1]: np.arange(windows)} if heap else {}
    for node in range(len(merges) - 1, -1, -1):
        a, b, order = merges[node]
        merged = np.empty(windows, np.int64)
        merged[order] = ends.pop(len(sizes) + node)
        ends |= {a: merged, b: merged[::-1]}
    return [int(ends[i][0]) for i in range(len(sizes))]


def _take(pieces: Window, tokens: int) -> Window:
    """Remove ``tokens`` tokens from the end of ``pieces``; only one piece is cut."""
    out = []
    while tokens:
        doc, start, n = pieces.pop()
        cut = min(n, tokens)
        if cut < n:
            pieces.append((doc, start, n - cut))
        out.append((doc, start + n - cut, cut))
        tokens -= cut
    return out


def full_windows(pieces: Window, capacity: int) -> tuple[list[Window], Window]:
    """As many full windows as ``pieces`` give, and the tokens left over, fewer than ``capacity``."""
    count = sum(n for *_, n in pieces) // capacity
    if not count:
        return [], pieces
    windows: list[Window] = [[] for _ in range(count)]
    for piece, w in zip(pieces, differenced([n for *_, n in pieces], count)):
        windows[w].append(piece)
    spare: Window = []
    for w in windows:
        w.sort(key=lambda p: p[2])
        spare += _take(w, max(0, sum(n for *_, n in w) - capacity))
    for w in windows:
        w += _take(spare, capacity - sum(n for *_, n in w))
    return windows, spare


def last_windows(pieces: Window) -> list[Window]:
    """Windows whose lengths are powers of two, the largest first, so that none needs padding."""
    total = sum(n for *_, n in pieces)
    return [_take(pieces, 1 << bit) for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, group: int = 64) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids, ids_crc32``:
    where a piece begins in its document's tokens, of which there are
    ``doc_tokens`` with the final ``end_id``, and where in its sequence. The
    checksum is the unsigned CRC-32 of ``ids`` as little-endian 32-bit integers.
    A null or empty text is its end token; rows that repeat an id are packed each on its own.

    Each task packs what it reads, ``group`` windows at a time, and keeps no more
    in memory than these and one document. All sequences are full but the last
    few of a task, whose lengths are powers of two.
    """
    end = end_id.to_bytes(4, "little")

    def rows(windows: list[Window], first: int, ids: list, tokens: list[bytes]) -> pa.RecordBatch:
        flat = [(*p, first + k, o) for k, w in enumerate(windows) for p, o in zip(w, np.cumsum([0, *(n for *_, n in w)]))]
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*flat))
        data = [tokens[d][4 * s : 4 * (s + n)] for d, s, n, *_ in flat]
        values = pa.Array.from_buffers(pa.int32(), int(length.sum()), [None, pa.py_buffer(b"".join(data))])
        columns = {
            "doc_id": pa.array([ids[d] for d in doc], pa.int64()),
            "start": start, "length": length, "doc_tokens": [len(tokens[d]) // 4 for d in doc],
            "sequence_id": sequence, "offset": offset,
            "ids": pa.ListArray.from_arrays(np.r_[0, np.cumsum(length)].astype(np.int32), values),
            "ids_crc32": [crc32(x) for x in data],
        }
        return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = load_encoder(tokenizer), TaskContext.get().partitionId() << 33
        ids, tokens, pieces, held = [], [], [], 0
        for doc_id, text in ((i.as_py(), t.as_py()) for b in batches for i, t in zip(*b.columns)):
            ids.append(doc_id)
            tokens.append(encoder.encode(text) + end)
            n = len(tokens[-1]) // 4
            pieces += [(len(ids) - 1, s, min(capacity, n - s)) for s in range(0, n, capacity)]
            held += n
            if held >= group * capacity:
                windows, pieces = full_windows(pieces, capacity)
                yield rows(windows, next_id, ids, tokens)
                next_id += len(windows)
                kept = sorted({d for d, *_ in pieces})
                pieces = [(kept.index(d), s, n) for d, s, n in pieces]
                ids, tokens, held = [ids[d] for d in kept], [tokens[d] for d in kept], sum(n for *_, n in pieces)
        windows, pieces = full_windows(pieces, capacity)
        if windows := windows + last_windows(pieces):
            yield rows(windows, next_id, ids, tokens)

    return docs.select("doc_id", "text").mapInArrow(
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>, ids_crc32 long",
    )
