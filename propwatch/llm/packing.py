"""Packing of token pieces into few sequences of a fixed capacity, by repeated best-fit rounds.

Every partition packs its own pieces first. Nearly full sequences are done; the others are few, and
become the items of a next round over fewer partitions, until one partition holds them all or no
two of them fit together any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.tokens import tokenizer
from propwatch.llm.workers import frugal
from propwatch.session import shared_dir

CAPACITY = 2048
END = bytes(4)          # id 0 ends every document
NEARLY_FULL = 0.998     # share of the capacity from which a sequence is done
GROUP = 1 << 17         # items that one task packs at a time,
GROUP_BYTES = 1 << 26   # fewer if they take more memory than this
BATCH_BYTES = 1 << 22   # results that a task gathers before it hands them on


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): every document's ids with the end id, cut only where they
    exceed the capacity. ``ids`` holds them as little-endian unsigned 32-bit numbers. A null text counts as an
    empty one: its only id is the end id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        for b in batches:
            rows, cut_ids, size = [], [], 0
            for i, t in enumerate(b.column(1)):
                ids = encode(t.as_py()) + END
                step = 4 * capacity
                own = [ids[k:k + step] for k in range(0, len(ids), step)]
                rows += [(i, n, n * capacity, len(piece) // 4, zlib.crc32(piece)) for n, piece in enumerate(own)]
                cut_ids += own
                size += len(ids)
                if size < BATCH_BYTES and i + 1 < b.num_rows:
                    continue
                row, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)),
                     pa.array(cut_ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                rows, cut_ids, size = [], [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text).cast("binary")).mapInArrow(
        frugal(cut), f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still has room for it."""
    bins, count = np.zeros(len(sizes), np.int64), 0
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0    # bit r is set while a bin has exactly r left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            own = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[i] = own
        if left := room - size:
            free[left].append(own)
            rooms |= 1 << left
    return bins


def _merged(bins: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    """Bins {used, pieces} packed into fewer ones, in batches of about ``BATCH_BYTES``."""
    used, pieces = bins.column("used").to_numpy(), bins.column("pieces").combine_chunks()
    to = best_fit(used, capacity)
    order = np.argsort(to, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(to[order], prepend=-1)), len(order))
    sums = np.add.reduceat(used[order], cuts[:-1])
    step = max(1, BATCH_BYTES * len(sums) // bins.nbytes)
    for i in range(0, len(sums), step):
        own = cuts[i:i + step + 1]
        taken = pieces.take(pa.array(order[own[0]:own[-1]]))
        ends = np.append(0, np.cumsum(pc.list_value_length(taken).to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums[i:i + step]), pa.ListArray.from_arrays(pa.array(ends[own - own[0]].astype(np.int32)), taken.flatten())],
            ["used", "pieces"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (each with a ``length`` of 1 to ``capacity``) with their sequence_id and their offset in it.

    Pieces of equal length are interchangeable, so ties may fall either way between runs; repeated
    rows are packed one by one."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, size = [], 0, 0
        for b in batches:
            held.append(b)
            n, size = n + b.num_rows, size + b.nbytes
            if n >= GROUP or size >= GROUP_BYTES:
                yield from _merged(pa.Table.from_batches(held), capacity)
                held, n, size = [], 0, 0
        if n:
            yield from _merged(pa.Table.from_batches(held), capacity)

    shared_dir(pieces.sparkSession)
    bins = pieces.select(F.col("length").alias("used"), F.array(F.struct(*pieces.columns)).alias("pieces"))
    full, done, before = F.col("used") >= NEARLY_FULL * capacity, [], None
    while True:
        bins = bins.mapInArrow(frugal(local), bins.schema).checkpoint()
        left = bins.where(~full).count()
        if before == 1 or left == 0 or (before and left > 0.98 * count):
            break
        done.append(bins.where(full))
        before, count = -(-left // GROUP), left
        bins = bins.where(~full).repartition(before)
    for d in done:
        bins = bins.unionByName(d)
    placed = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces").select("sequence_id", F.explode(
        F.aggregate("pieces", F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<bigint>").alias("at")),
                    lambda a, p: F.struct((a["end"] + p["length"]).alias("end"), F.concat(a["at"], F.array(a["end"])).alias("at")),
                    lambda a: F.arrays_zip(F.col("pieces").alias("piece"), a["at"].alias("at")))).alias("p"))
    return placed.select("p.piece.*", "sequence_id", F.col("p.at").alias("offset"))
