"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Fingerprints are spread over shards so that any two within the radius meet in at least one of them:
cut into blocks, they agree on all but ``radius`` blocks. Each shard keeps its fingerprints in a
BK-tree, whose children are keyed by their Hamming distance to the parent, and a search follows only
the edges within the radius of its own distance. Trees travel to their shard's task, not to every
executor, since together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwatch.llm.columns import row_key, unused_name
from propwatch.llm.workers import frugal
from propwatch.operators.graph import connected_components
from propwatch.session import shared_dir

SEED = 42
BITS = 64
TREE_SIZE = 4096       # a larger shard is dealt out over several trees
PART_SIZE = 4096       # documents for each partition of different fingerprints
SHARD_SIZE = 64        # more blocks are compared when shards would be larger than this on average


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Bit i is 1 if it is set in over half the hashes of the text's word shingles, repeats included.
    A text of fewer words is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[:max(1, len(words) - shingle + 1)].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint), the fingerprint as a signed 64-bit number."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return own.mapInArrow(frugal(of), f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


class BKTree:
    """A tree of distinct fingerprints; a node's children are keyed by their distance to it."""

    def __init__(self, values: np.ndarray):
        self.values, self.children = values, [[] for _ in values]
        todo = [np.arange(len(values))]
        while todo:
            root, rest = todo[-1][0], todo.pop()[1:]
            far = np.bitwise_count(values[rest] ^ values[root])
            for d in np.unique(far).tolist():
                todo.append(rest[far == d])
                self.children[root].append((d, int(todo[-1][0])))

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(node, places of the queries within the radius of it), for nodes that have any."""
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, own = todo.pop()
            far = np.bitwise_count(queries[own] ^ self.values[node]).astype(np.int64)
            if len(hits := own[far <= radius]):
                yield node, hits
            for d, child in self.children[node]:
                if len(near := own[np.abs(far - d) <= radius]):
                    todo.append((child, near))


def _joined(values: np.ndarray, in_tree: np.ndarray, radius: int) -> np.ndarray:
    """For each value the place of the first one that it is linked to through the tree's nodes."""
    parent, nodes = np.arange(len(values)), np.flatnonzero(in_tree)

    def roots(of: np.ndarray) -> np.ndarray:
        while np.any((up := parent[of]) != of):
            of = up
        return of

    for node, hits in BKTree(values[nodes]).search(values, radius):
        own = roots(np.append(hits, nodes[node]))
        parent[own] = own.min()
    return roots(parent)


def _shard_keys(value: Column, radius: int, blocks: int) -> Column:
    """Keys of the shards that a fingerprint belongs to: the bits of every choice of blocks that could
    be the ones it shares with a neighbour."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    bits = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(sum(c))).cast("bigint")))
                     for i, c in enumerate(combinations(bits, blocks - radius))])


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (src, dst) between the ``first`` of different fingerprints, enough to connect all that are
    within ``radius`` bits, given one row (fingerprint, first) for each."""
    count, blocks = distinct.count(), radius + 1
    while blocks < 2 * radius + 2 and count >> round(BITS * (blocks - radius) / blocks) > SHARD_SIZE:
        blocks += 1
    rows = distinct.select("fingerprint", "first", F.explode(_shard_keys(F.col("fingerprint"), radius, blocks)).alias("shard"))
    sizes = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / TREE_SIZE)
    # Every tree of a large shard meets all of the shard's fingerprints, each of which is a node of one.
    dealt = (rows.join(sizes, "shard").withColumn("tree", F.explode(F.sequence(F.lit(0).cast("bigint"), trees - 1)))
             .select("shard", "tree", "fingerprint", "first",
                     (F.pmod(F.xxhash64("fingerprint"), trees) == F.col("tree")).alias("node")))

    def linked(rows: pa.Table) -> pa.RecordBatch:
        shard, tree, values, node = (rows.column(c).to_numpy() for c in ("shard", "tree", "fingerprint", "node"))
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(tree) != 0)) + 1
        to = np.concatenate([a + _joined(v.view(np.uint64), n, radius) if n.any() else a + np.arange(len(v)) for a, v, n in zip(
            [0, *cuts.tolist()], np.split(values, cuts), np.split(node, cuts))])
        own = np.flatnonzero(to != np.arange(len(to)))
        first = rows.column("first").combine_chunks()
        return pa.RecordBatch.from_arrays([first.take(pa.array(own)), first.take(pa.array(to[own]))], ["src", "dst"])

    def by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links in all complete trees of a batch; the last tree waits for its other rows."""
        held: list[pa.RecordBatch] = []
        for b in batches:
            if not b.num_rows:
                continue
            last = [b.column(i)[b.num_rows - 1] for i in (0, 1)]
            whole = b.num_rows
            while whole and [b.column(i)[whole - 1] for i in (0, 1)] == last:
                whole -= 1
            if held and (whole or [held[-1].column(i)[held[-1].num_rows - 1] for i in (0, 1)] != last):
                yield linked(pa.Table.from_batches([*held, b.slice(0, whole)]))
                held = []
            elif whole:
                yield linked(pa.Table.from_batches([b.slice(0, whole)]))
            held.append(b.slice(whole))
        if held:
            yield linked(pa.Table.from_batches(held))

    kind = distinct.schema["first"].dataType.simpleString()
    return dealt.repartition("shard", "tree").sortWithinPartitions("shard", "tree").mapInArrow(
        frugal(by_tree), f"src {kind}, dst {kind}")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): documents whose fingerprints are linked, directly or through
    others, share the smallest of their ids. Rows with one id but different texts are linked by their texts alone.

    Texts without words, null ones included, have fingerprint 0 and are linked like any other. Repeated
    rows stay. A row without id takes its fingerprint's component, or null if no row with it has an id."""
    shared_dir(docs.sparkSession)
    own = fingerprints(docs, shingle, id_col, text).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).coalesce(
        max(1, -(-own.count() // PART_SIZE))).checkpoint()
    labels = connected_components(links(distinct.select("fingerprint", F.col("fingerprint").alias("first")), radius))
    parts = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("label", "fingerprint").alias("part"))
    smallest = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return own.join(parts.join(smallest, "part").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest id stays, one without id only
    if all are. Where ids repeat, texts tell rows apart; of rows equal in both, one stays."""
    key = unused_name(docs, "key")
    own = row_key(F.col("doc_id"), F.col("text"))
    # With the very type that fingerprints come back with, joining and dropping repeated rows share one shuffle.
    keyed = docs.withColumn(key, own.cast(docs.select(own.alias("k")).schema["k"].dataType.simpleString()))
    stay = near_duplicates(keyed, shingle, radius, key).where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)
