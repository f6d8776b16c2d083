"""SimHash fingerprints and components against brute force."""

import random

import numpy as np
import xxhash

from propwatch.llm import simhash

TEXTS = [None, "", " \n", "One", "one two", "A b C d", "a b c d", "a b c d e f g", "é ü ß x y z", "a  b\tc\nd"]


def brute(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=3):
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(label[b] for b in values if (values[a] ^ values[b]).bit_count() <= radius)
            changed |= low < label[a]
            label[a] = min(label[a], low)
    return label


def test_fingerprints_and_components(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefghij", k=120)) for _ in range(12)]
    near = [b[:i * 7] + "z" + b[i * 7:] for b in base for i in range(1, 9)]
    texts = TEXTS + base + near + base[:3]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, label string")
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    values = {i: brute(t) for i, t in enumerate(texts)}
    label = components(values)
    assert got == {i: (values[i], label[i]) for i in values}
    kept = simhash.keep_one(df.union(df.limit(5))).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(label.values()))


def linked(spark, values):
    rows = [(v - 2**64 if v >> 63 else v, i) for i, v in enumerate(values)]
    edges = simhash.links(spark.createDataFrame(rows, "fingerprint bigint, first bigint")).collect()
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        assert a != b
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(len(values))]


def test_large_shards_and_more_blocks_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    centre = [rng.getrandbits(64) for _ in range(5)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centre for _ in range(80)})
    want = list(components(dict(enumerate(values))).values())
    for tree, shard in ((4096, 64), (16, 64), (16, 0)):
        monkeypatch.setattr(simhash, "TREE_SIZE", tree)
        monkeypatch.setattr(simhash, "SHARD_SIZE", shard - 1)
        assert linked(spark, values) == want


def test_tree_follows_only_edges_within_the_radius():
    values = np.unique(np.random.default_rng(3).integers(0, 2**63, 500, np.uint64))
    found = {(n, int(q)) for n, own in simhash.BKTree(values).search(values, 20) for q in own}
    far = np.bitwise_count(values[:, None] ^ values[None, :])
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(far <= 20))))


def test_repeated_and_missing_ids_lose_no_text(spark):
    a, b, c = ("the sea is wide and deep today " * 3, "a train leaves for the north at nine", "nobody wrote this line before me")
    rows = [(5, a, "x"), (5, b, "x"), (7, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (5, a, "x"), (9, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, a, "x"), (5, b, "x"), (None, c, "x"), (9, None, "x")], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
