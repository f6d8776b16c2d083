"""Memory that tasks take while they work, and that their processes keep afterwards."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from propwatch.llm import decontaminate, packing
from propwatch.llm.workers import frugal


def resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGESIZE")


def test_freed_memory_goes_back_to_the_system():
    last = []

    def work(batches):
        for b in batches:
            blocks = [b"x" * 60_000 for _ in range(3000)]
            last.append(blocks.pop())       # what stays in use lies behind all that is freed
            del blocks
            yield b

    batch, before = pa.record_batch({"a": [1]}), resident()
    assert list(frugal(work)(iter([batch]))) == [batch]
    assert resident() - before < 60e6


def test_words_are_hashed_in_little_memory():
    text = np.frombuffer(b"a few words, " * 160_000, np.uint8)
    tracemalloc.start()
    hashes, starts = decontaminate.word_hashes(text)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == len(starts) == 480_000
    assert most < 20 * len(text)


def test_hashes_do_not_depend_on_where_a_word_stands():
    size = decontaminate.HASH_BYTES
    words = [b"sea", b"x" * (size - 10), b"Day", b"y" * (2 * size), b"sea", b"day", b"z"]
    hashes, starts = decontaminate.word_hashes(np.frombuffer(b" ,".join(words), np.uint8))
    assert hashes.tolist() == [decontaminate.word_hashes(np.frombuffer(w, np.uint8))[0][0] for w in words]
    assert starts.tolist() == [sum(len(w) + 2 for w in words[:i]) for i in range(len(words))]


def test_packed_pieces_are_handed_on_in_small_batches():
    ids = [bytes([i % 256]) * 4000 for i in range(5000)]
    pieces = pa.array([[{"length": 1000, "ids": x}] for x in ids], pa.list_(pa.struct({"length": pa.int64(), "ids": pa.binary()})))
    found = list(packing._merged(pa.table({"used": [1000] * len(ids), "pieces": pieces}), 2048))
    assert max(b.num_rows for b in found) * 8000 < 1.1 * packing.BATCH_BYTES
    assert sum(b.num_rows for b in found) == len(ids) / 2
    assert all(x == 2000 for b in found for x in b.column("used").to_pylist())
    assert sorted(p["ids"] for b in found for own in b.column("pieces").to_pylist() for p in own) == sorted(ids)
