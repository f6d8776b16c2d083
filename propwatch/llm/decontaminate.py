"""Benchmark decontamination with a distributed positional index of the training documents.

The index is split by documents: each shard lists, for every word of its documents, the places where
it stands. A phrase is found in a shard by taking the list of its rarest word, shifted by the word's
offset in the phrase, and keeping the places that the shifted lists of its other words share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.columns import row_key
from propwatch.llm.workers import frugal
from propwatch.session import run_dir

WINDOW = 13
SHARD_BYTES = 1 << 21      # text in one shard; a longer document is a shard of its own
QUERY_WORDS = 1 << 20      # benchmark words that tasks search for at once
BLOCK = 1 << 18            # windows, and places of their rarest words, that a search handles at a time
HASH_BYTES = 1 << 17       # text whose words are hashed at a time
GAP = 64                   # places between documents; a proximity search reaches less far

# Letters and digits of ASCII, and all bytes of other characters, make words; A-Z count as a-z.
_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_IN_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words in UTF-8 bytes, and where each starts."""
    inside = np.concatenate(([False], _IN_WORD[text], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    cuts = np.flatnonzero(np.diff(starts // HASH_BYTES)) + 1
    return np.concatenate([_hashed(text[s[0]:e[-1]], e - s) for s, e in zip(np.split(starts, cuts), np.split(ends, cuts))]), starts


def _hashed(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hashes of the words in ``text``, given their lengths. Takes some 50 bytes of memory for each of its bytes."""
    first = np.cumsum(lengths) - lengths
    chars = _LOWER[text[_IN_WORD[text]]].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    # Each character is mixed with its place before adding, then the sum is mixed with the length.
    sums = np.add.reduceat(_mix(chars + (place.astype(np.uint64) << np.uint64(9))), first)
    return _mix(sums ^ lengths.astype(np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every bit of its input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


INDEX = ("shard bigint, doc_ids array<{id}>, doc_words binary, words binary, counts binary, places binary")


def build_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard: its documents with their word counts, its distinct words (as sorted hashes)
    with the length of each posting list, and the lists of places one after another. Documents follow each
    other with a gap, so that no phrase runs from one into the next."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def shard(number: int, ids: pa.Array, texts: list[np.ndarray]) -> dict:
        # A byte outside words parts the documents.
        joined = np.concatenate([x for t in texts for x in (t, np.zeros(1, np.uint8))])
        hashes, starts = word_hashes(joined)
        ends = np.cumsum([len(t) + 1 for t in texts])
        doc = np.searchsorted(ends, starts, side="right")
        order = np.argsort(hashes, kind="stable")
        words, counts = np.unique(hashes[order], return_counts=True)
        places = (np.arange(len(hashes)) + GAP * doc).astype("<i4")[order]
        return {"shard": number, "doc_ids": ids.to_pylist(), "doc_words": np.bincount(doc, minlength=len(texts)).astype("<i4").tobytes(),
                "words": words.astype("<u8").tobytes(), "counts": counts.astype("<i4").tobytes(), "places": places.tobytes()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            texts = [np.frombuffer(t.as_buffer() or b"", np.uint8) if t.is_valid else np.zeros(0, np.uint8) for t in b.column(1)]
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= SHARD_BYTES:
                    size += len(texts[stop])
                    stop += 1
                yield pa.RecordBatch.from_pylist([shard(number, b.column(0)[start:stop], texts[start:stop])], pa.schema([
                    ("shard", pa.int64()), ("doc_ids", pa.list_(b.column(0).type)), ("doc_words", pa.binary()),
                    ("words", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())]))
                start, number = stop, number + 1

    return docs.select(F.col(id_col), F.col(text).cast("binary")).mapInArrow(frugal(index), INDEX.format(id=id_type))


@dataclass(frozen=True)
class Phrases:
    """Word windows of equal length: the hashes of their distinct ``words``, each window's words as numbers into
    these, and the number of its benchmark item."""

    words: np.ndarray
    windows: np.ndarray
    item: np.ndarray


def phrases(texts: list[str | None], window: int = WINDOW) -> list[Phrases]:
    """All windows of ``window`` words of each text; a text of fewer words, but not none, is one window."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, t in enumerate(texts):
        own = word_hashes(np.frombuffer((t or "").encode(), np.uint8))[0]
        if n := min(window, len(own)):
            by_length.setdefault(n, []).append((own, i))
    found = []
    for n, own in sorted(by_length.items()):
        words, numbers = np.unique(np.concatenate([w for w, _ in own]), return_inverse=True)
        parts = np.split(numbers.astype(np.int32), np.cumsum([len(w) for w, _ in own])[:-1])
        found.append(Phrases(words, np.concatenate([np.lib.stride_tricks.sliding_window_view(p, n) for p in parts]),
                             np.repeat([i for _, i in own], [len(w) - n + 1 for w, _ in own])))
    return found


class Shard:
    """A shard's posting lists, opened for searches: ``keys`` holds all places, each after the number of its word."""

    def __init__(self, words: bytes, counts: bytes, places: bytes):
        self.words, self.counts = np.frombuffer(words, "<u8"), np.frombuffer(counts, "<i4").astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.keys = (np.repeat(np.arange(len(self.counts)), self.counts) << 32) + np.frombuffer(places, "<i4")

    def search(self, wanted: Phrases, slop: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows that occur and the places where they start, in blocks. With ``slop``, each word may stand up
        to so many places before or after its own: a proximity match."""
        if 2 * slop + 1 >= GAP:
            raise ValueError(f"slop must be below {GAP // 2}")
        if not len(self.words):
            return
        # Each distinct word is looked up once; only windows of which the shard has all words are searched for.
        at = np.minimum(np.searchsorted(self.words, wanted.words), len(self.words) - 1)
        here, left = self.words[at] == wanted.words, np.arange(len(wanted.windows))
        for k in range(wanted.windows.shape[1]):
            left = left[here[wanted.windows[left, k]]]
        for i in range(0, len(left), BLOCK):
            own = left[i:i + BLOCK]
            lists = at[wanted.windows[own]]
            order = np.argsort(self.counts[lists], axis=1, kind="stable")
            ends = np.cumsum(self.counts[lists[np.arange(len(own)), order[:, 0]]])
            cuts = np.flatnonzero(np.diff(ends // BLOCK)) + 1      # blocks of windows with about as many places
            for rows in np.split(np.arange(len(own)), cuts):
                which, starts = self._shared(lists[rows], order[rows], slop)
                yield own[rows[which]], starts

    def _shared(self, lists: np.ndarray, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and start of each match: the places of every row's rarest word, less its offset, that are also in
        the lists of the row's other words, from the rarest on."""
        rarest = lists[np.arange(len(lists)), order[:, 0]]
        n = self.counts[rarest]
        row = np.repeat(np.arange(len(lists)), n)
        place = np.arange(len(row)) + np.repeat(self.first[rarest] - np.cumsum(n) + n, n)
        starts = (self.keys[place] & 0xFFFFFFFF) - order[row, 0]
        for k in order.T[1:]:
            offset = k[row]
            key = (lists[row, offset] << 32) + starts + offset
            near = np.minimum(np.searchsorted(self.keys, key - slop), len(self.keys) - 1)
            shared = (self.keys[near] >= key - slop) & (self.keys[near] <= key + slop)
            row, starts = row[shared], starts[shared]
        return row, starts


def _merged(spans: np.ndarray) -> np.ndarray:
    """Rows item, start and end of spans, in order, with those of an item that touch made one."""
    item, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    apart = item * (end.max(initial=0) + GAP)      # keeps the items' places apart, so that one pass will do
    new = np.flatnonzero(np.append(True, (start + apart)[1:] > np.maximum.accumulate(end + apart)[:-1])[:len(item)])
    return np.stack([item[new], start[new], np.maximum.reduceat(end, new) if len(new) else end])


HITS = "shard bigint, slot int, doc_id {id}, n_words bigint, item int, spans array<struct<start:int,end:int>>"


def find_phrases(index: DataFrame, wanted: list[Phrases], slop: int = 0) -> DataFrame:
    """For each indexed document a row without item, and one per benchmark item with matches in it: the
    spans of words that they cover, in order and merged."""
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    sent = index.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                number, ids, sizes, *lists = (b.column(c)[row] for c in range(6))
                counts = np.frombuffer(sizes.as_py(), "<i4").astype(np.int64)
                first = np.cumsum(counts + GAP) - counts - GAP
                shard = Shard(*[x.as_py() for x in lists])
                found = [np.stack([p.item[which], starts, starts + p.windows.shape[1]])
                         for p in sent.value for which, starts in shard.search(p, slop)]
                item, start, end = _merged(np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1))
                doc = np.searchsorted(first, start, side="right") - 1
                new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
                slots = pa.array(np.append(np.arange(len(counts)), doc[new]).astype(np.int32))
                spans = pa.StructArray.from_arrays([pa.array((x - first[doc]).astype(np.int32)) for x in (start, end)], ["start", "end"])
                ends = np.concatenate((np.zeros(len(counts)), new, [len(doc)])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()] * len(slots), pa.int64()), slots, ids.values.take(slots), pa.array(counts).take(slots),
                     pa.concat_arrays([pa.nulls(len(counts), pa.int32()), pa.array(item[new].astype(np.int32))]),
                     pa.ListArray.from_arrays(pa.array(ends), spans)], ["shard", "slot", "doc_id", "n_words", "item", "spans"])

    return index.mapInArrow(frugal(search), HITS.format(id=id_type))


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The benchmark's rows in lists of about ``QUERY_WORDS`` words, read one partition at a time."""
    own, size = [], 0
    for r in benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).toLocalIterator():
        own.append(r)
        size += len((r["text"] or "").split())
        if size >= QUERY_WORDS:
            yield own
            own, size = [], 0
    if own:
        yield own


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_percent: int = 5,
                  id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs``: the words inside benchmark
    windows, the items they come from, and whether they make ``min_percent`` of the document.

    The index is written to the shared folder once and searched for the benchmark block by block, so that
    only one bounded block at a time is sent to the tasks. Null texts have no words; repeated rows each
    get their result; items without an id still hit, but are not listed."""
    path = run_dir(docs.sparkSession, "token-index")
    build_index(docs, id_col, text).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    found = None
    for rows in _blocks(benchmark, item_id, item_text):
        hits = find_phrases(index, phrases([r["text"] for r in rows], window))
        listed = docs.sparkSession.createDataFrame(pa.table({
            "item": pa.array(range(len(rows)), pa.int32()), "item_id": pa.array([r["id"] for r in rows], pa.string())}))
        hits = hits.join(F.broadcast(listed), "item", "left").drop("item")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = find_phrases(index, []).withColumn("item_id", F.lit(None).cast("string")).drop("item")
    # Spans of different items overlap: in order, each adds what lies beyond the ones before.
    covered = F.aggregate(F.array_sort(F.flatten(F.collect_list("spans"))), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (
                              a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
                          lambda a: a["n"].cast("bigint"))
    return found.groupBy("shard", "slot").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), covered.alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items")).select(
            "doc_id", "n_words", "n_hit", "items",
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated ones. Rows equal in id and text stay or go together."""
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    bad = contamination(keyed, benchmark).where("contaminated").select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, row_key(docs["doc_id"], docs["text"]) == bad["bad"], "left_anti")
