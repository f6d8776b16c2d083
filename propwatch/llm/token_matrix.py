"""Training sequences as binary token matrices, packed best-fit-decreasing within each partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.tokens import tokenizer

END = bytes(4)
BLOCK_TOKENS = 1 << 22     # tokens packed together; a longer document is a block of its own

SEQUENCES = ("ids binary, n_tokens int, cu_seqlens array<int>, positions binary, "
             "segments array<struct<doc_id:{id},start:bigint,length:int>>")


class RoomTree:
    """Bins by the room they have left, in a segment tree that counts the bins below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts, self.bins = [0] * (2 * self.leaves), [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, room: int, own: int) -> None:
        self.bins[room].append(own)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, bin) of the fullest bin with room for ``size``, taken out; None if there is none."""
        node = self.leaves + size
        while not self.counts[node]:
            # Up while this is a right child, then over to the subtree of larger rooms.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each bin, every item in the fullest bin that had room for it, largest items first."""
    tree, packed = RoomTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, own = tree.take(sizes[i]) or (capacity, len(packed))
        if own == len(packed):
            packed.append([])
        packed[own].append(i)
        if room > sizes[i]:
            tree.put(room - sizes[i], own)
    return packed


def sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sequence of ``length`` ids: a row of the id matrix (little-endian unsigned 32-bit,
    filled up with 0), its ``n_tokens`` real ids, the cumulative lengths of its segments from 0 on, the
    position of each id in its segment, starting anew with each, and where the segments come from.

    Documents end with id 0; only those longer than a sequence are cut, and the cuts lose nothing: the
    segments of a document, ordered by start, give all its ids. A null text is an empty one; repeated rows are
    packed as often as they occur; an empty table gives no sequences."""
    def packed(block: list[tuple[object, bytes]], id_type: pa.DataType) -> pa.RecordBatch:
        parts = [(d, k // 4, ids[k:k + 4 * length]) for d, ids in block for k in range(0, len(ids), 4 * length)]
        rows = []
        for own in best_fit_decreasing([len(p[2]) // 4 for p in parts], length):
            sizes = np.array([len(parts[i][2]) // 4 for i in own])
            ends = np.append(0, np.cumsum(sizes))
            positions = np.zeros(length, "<u4")
            positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
            rows.append({"ids": b"".join(parts[i][2] for i in own).ljust(4 * length, b"\0"), "n_tokens": int(ends[-1]),
                         "cu_seqlens": ends.tolist(), "positions": positions.tobytes(), "segments": [
                             {"doc_id": parts[i][0], "start": parts[i][1], "length": n} for i, n in zip(own, sizes.tolist())]})
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            ("ids", pa.binary()), ("n_tokens", pa.int32()), ("cu_seqlens", pa.list_(pa.int32())), ("positions", pa.binary()),
            ("segments", pa.list_(pa.struct([("doc_id", id_type), ("start", pa.int64()), ("length", pa.int32())])))]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block, size, kind = tokenizer(tokenizer_path).encode, [], 0, None
        for b in batches:
            kind = b.column(0).type
            for d, t in zip(b.column(0), b.column(1)):
                block.append((d.as_py(), encode(t.as_py()) + END))
                size += len(block[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    yield packed(block, kind)
                    block, size = [], 0
        if block:
            yield packed(block, kind)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text).cast("binary")).mapInArrow(write, SEQUENCES.format(id=id_type))
