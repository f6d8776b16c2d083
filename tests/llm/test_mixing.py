"""Mixtures: targets, thresholds and copies."""

import random
from collections import Counter

from propwatch.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, copies int"


def made_up(spark, seed=1):
    """Sources of very different sizes, one with most words in a single document; odd rows among them."""
    rng = random.Random(seed)
    rows = [(i, " ".join("w" * rng.randint(1, 400)), rng.choice("aaaab"), "x", 1) for i in range(600)]
    rows += [(1000, "long " * 20000, "c", "x", 1), *((1001 + i, "a b c", "c", "x", 1) for i in range(40))]
    rows += [(2000, None, None, None, 1), (2001, "", "a", None, 1), (2002, " \n", "d", None, 1), (2003, "one two", None, None, 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_stop_at_the_cap_and_pass_on_the_rest():
    sizes = {"a": 1000, "b": 10, "c": 1000, None: 0}
    got = mixing.targets(sizes, {"a": 5, "b": 2, "c": 1, None: 1}, 1.5, 2)
    assert got["b"] == 20 and got[None] == 0 and got["a"] == 2000 and abs(sum(got.values()) - 1.5 * 2010) < 1e-6
    assert mixing.targets(sizes, {"a": 1}, 0.1) == {"a": 201, "b": 0, "c": 0, None: 0}


def test_mixture_meets_targets_with_whole_documents(spark):
    rows, docs = made_up(spark)
    weights = {"a": 1, "b": 5, "c": 2, "d": 1, None: 2}
    measured = mixing.measured(docs)
    assert {r["doc_id"]: r["size"] for r in measured.collect()} == {r[0]: len((r[1] or "").split()) for r in rows}
    chosen = mixing.with_copies(measured, mixing.plan(measured, weights, 1.2)).collect()
    taken, target, left = Counter(), {}, {}
    for r in chosen:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2
    for s, t in target.items():
        # Short only where no document is left that fits.
        left[s] = [r["size"] for r in chosen if r["source"] == s and r["size"] and r["copies"] <= t // max(1, r["source_size"])]
        assert taken[s] <= t and (t - taken[s] <= max(1, 0.001 * t + 1) or all(n > t - taken[s] - 1 for n in left[s])), s
    mixed = mixing.mix(docs.repartition(7), weights, 1.2)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["copies"] for r in chosen if r["copies"]})


def test_smaller_documents_fill_the_gap_and_equal_rows_stay_together(spark):
    rows = [(i, " ".join(["x"] * (300 if i % 5 else 1)), "a") for i in range(400)] + [(None, "same text", "a")] * 50
    measured = mixing.measured(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    for share in (0.0, 0.01, 0.3, 0.7, 1.0):
        chosen = mixing.with_copies(measured, mixing.plan(measured, {"a": 1}, share, tolerance=0)).collect()
        gap = chosen[0]["target"] - sum(r["size"] * r["copies"] for r in chosen)
        assert 0 <= gap < 300 and len({r["copies"] for r in chosen if r["doc_id"] is None}) == 1
        if share == 0.3:
            assert gap < 1 or all(r["copies"] for r in chosen if r["size"] == 1)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(none, {"a": 1}).collect() == []
