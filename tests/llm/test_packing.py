"""Token ids, packing and token matrices: exact round trips and bounds on the number of sequences."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propwatch.llm import packing, token_matrix
from propwatch.llm.tokens import tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
TEXTS = [None, "", " \n", "It's the DON'T''s we'Re 12ab_é", "Übergrößen ÇA ß ÿ × ÷ µ ª İstanbul ΟΔΟΣ é x y ​ \x1c a\x85b",
         "<|endoftext|> a<|startoftext|>b <|x", "日本語 🙂🙂 ñ", "word " * 5000]


def ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text("aBé'sßÿ1 .-\n_<|", max_size=40)))
def test_ids_equal_the_tokenizer(text):
    assert np.frombuffer(tokenizer(PATH).encode(text.encode()), "<u4").tolist() == ids(text)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, length int").repartition(3)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    texts = TEXTS + ["sea " * rng.randint(1, 900) for _ in range(150)]
    rows = packing.pack(packing.token_pieces(frame(spark, texts), PATH)).collect()
    by_doc, by_seq = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_seq.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(range(len(texts)))
    total = 0
    for d, own in by_doc.items():
        all_ids = np.array([*ids(texts[d]), 0], "<u4")
        total += len(all_ids)
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own) == [
            (i, k, len(all_ids[k:k + 2048]), zlib.crc32(all_ids[k:k + 2048].tobytes())) for i, k in enumerate(range(0, len(all_ids), 2048))]
    for own in by_seq.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048
    assert len(by_seq) <= total / 2048 * 1.02 + 1


def test_items_that_never_fit_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 10)
    pieces = spark.range(100).selectExpr("id", "cast(1500 as bigint) length")
    assert packing.pack(pieces).select("sequence_id").distinct().count() == 100
    assert packing.pack(pieces.limit(0)).collect() == []


def test_matrix_gives_back_all_ids(spark):
    rows = token_matrix.sequences(frame(spark, TEXTS), PATH, 64).collect()
    found = {}
    for r in rows:
        own, places = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u4")
        assert len(own) == len(places) == 64 and r["cu_seqlens"][-1] == r["n_tokens"] and not own[r["n_tokens"]:].any()
        for a, b, s in zip(r["cu_seqlens"], r["cu_seqlens"][1:], r["segments"]):
            assert places[a:b].tolist() == list(range(b - a)) and s["length"] == b - a
            found.setdefault(s["doc_id"], []).append((s["start"], own[a:b].tolist()))
    assert {d: sum((x for _, x in sorted(own)), []) for d, own in found.items()} == {i: [*ids(t), 0] for i, t in enumerate(TEXTS)}


def test_matrix_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string").coalesce(1)
    segments = [(s["doc_id"], s["length"]) for r in token_matrix.sequences(docs, PATH, 64).collect() for s in r["segments"]]
    n = len(ids("a b")) + 1
    assert sorted(segments, key=str) == [(1, n), (1, n), (None, 1)]
    assert token_matrix.sequences(docs.limit(0), PATH, 64).collect() == []


def test_segment_tree_finds_the_tightest_bin():
    rng = random.Random(6)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    rooms, count = [], 0
    for s in sorted(sizes, reverse=True):
        if fit := [r for r in rooms if r >= s]:
            rooms.remove(min(fit))
            rooms.append(min(fit) - s)
        else:
            rooms.append(100 - s)
    packed = token_matrix.best_fit_decreasing(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in own) for own in packed) == sorted(rooms)
    assert len(set(packing.best_fit(np.array(sizes), 100).tolist())) == len(rooms)
