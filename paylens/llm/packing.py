"""Packing of tokenised documents into windows of one length, with next to no padding.

Remainders of documents are gathered until they fill a fixed number of windows.
Karmarkar and Karp's differencing method shares them out: each remainder starts
as a partition of its own, and the two partitions with the largest imbalance
are merged, the fullest window of one onto the emptiest of the other. What
still stands above the capacity of a window is cut off and fills up the others;
only when all are full does the number of windows rise.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paylens.llm.text_arrays import slices
from paylens.llm.token_ids import spaceless_encoder

GROUP = 64


def share_out(sizes: list[int], windows: int) -> list[list[int]]:
    """Numbers of the items in each window, by differencing; sums differ as little as it can bring about."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, item, sums, [[item]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, members = heapq.heappop(heap)
        _, _, other, others = heap[0]
        sums = sums + other[::-1]
        members = [a + b for a, b in zip(members, reversed(others))]
        ranks = np.argsort(-sums, kind="stable")
        sums = sums[ranks]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, [members[i] for i in ranks.tolist()]))
    return heap[0][3] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (item, start, length) that hold every item whole or in parts, at most ``capacity`` each."""
    count = -(-sum(sizes) // capacity)
    windows, loads, cut = [], [], []
    for members in share_out(sizes, count):
        pieces, load = [], 0
        for item in members:
            kept = min(sizes[item], capacity - load)
            if kept:
                pieces.append((item, 0, kept))
            if kept < sizes[item]:
                cut.append((item, kept, sizes[item] - kept))
            load += kept
        windows.append(pieces)
        loads.append(load)
    at = 0
    for item, start, length in cut:
        while length:
            while at < len(windows) and loads[at] == capacity:
                at += 1
            if at == len(windows):
                windows.append([])
                loads.append(0)
            taken = min(length, capacity - loads[at])
            windows[at].append((item, start, taken))
            loads[at] += taken
            start, length = start + taken, length - taken
    return windows


class _Packer:
    """Collects remainders of documents and turns them into rows of pieces."""

    def __init__(self, capacity: int, group: int, first_sequence: int) -> None:
        self.capacity, self.group, self.sequence = capacity, group, first_sequence
        self.rests: list[tuple[object, int, bytes, int]] = []
        self.held = 0
        self.rows: list[tuple] = []

    def _place(self, pieces: list[tuple[object, int, bytes, int]]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc: object, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc, start, ids[4 * start : 4 * (start + self.capacity)], total)])
        start = whole
        while start < total:
            taken = min(total - start, self.group * self.capacity - self.held)
            self.rests.append((doc, start, ids[4 * start : 4 * (start + taken)], total))
            self.held += taken
            start += taken
            if self.held == self.group * self.capacity:
                self.flush()

    def close(self) -> None:
        """Place all that is left without padding: what fills no window goes into shorter ones of powers of two."""
        over = self.held % self.capacity
        self.held -= over
        for length in (1 << k for k in range(over.bit_length() - 1, -1, -1) if over >> k & 1):
            pieces = []
            while length:
                doc, start, ids, total = self.rests.pop()
                size = len(ids) // 4
                kept = max(0, size - length)
                pieces.append((doc, start + kept, ids[4 * kept :], total))
                if kept:
                    self.rests.append((doc, start, ids[: 4 * kept], total))
                length -= size - kept
            self._place(pieces)
        self.flush()

    def flush(self) -> None:
        for window in fill_windows([len(ids) // 4 for _, _, ids, _ in self.rests], self.capacity):
            pieces = []
            for item, start, length in window:
                doc, before, ids, total = self.rests[item]
                pieces.append((doc, before + start, ids[4 * start : 4 * (start + length)], total))
            self._place(pieces)
        self.rests, self.held = [], 0


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, group: int = GROUP) -> DataFrame:
    """Pieces of the tokenised documents and their places in windows of ``capacity`` tokens.

    ``docs`` gives doc_id and text. Each text is encoded and followed by
    ``end_id``, so a null or empty text is that id alone. One row per piece:
    doc_id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset (place in that
    window). Repeated rows are packed as often as they occur.

    Each task packs its own documents, ``group`` windows at a time, so nothing
    is shuffled and memory stays the same for any input. All windows are full;
    what a task has left in the end goes into a few shorter ones, whose lengths
    are powers of two, so that no token is padding however many tasks there are.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = spaceless_encoder(vocabulary)
        end = end_id.to_bytes(4, "little")
        packer = _Packer(capacity, group, TaskContext.get().partitionId() << 32)

        def rows(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * 7
            packer.rows = []
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for part in slices(batch):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                    packer.add(doc, encoder.encode(text or b"") + end)
                yield rows(kind)
        packer.close()
        if kind is not None:
            yield rows(kind)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
