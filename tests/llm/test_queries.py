"""Digests and texts in the results of corpus queries, against plain Python. All persons and numbers are made up."""

import hashlib
import re

from propwatch.llm import queries
from tests.llm.test_decontaminate import brute as contamination
from tests.llm.test_pii import PATTERNS, passes
from tests.llm.test_simhash import brute as fingerprint

TEXTS = ["10.0.0.1@host.com and 10.0.0.2", "+41 44 555 77 13 4111 1111 1111 1111", None, "", "1.2.3.4 a@b.org", "+4111 1111 1111 1111",
         "one two three four five six seven eight nine ten eleven twelve thirteen fourteen", "One two"]


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_digests(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    items = [(10, TEXTS[6][4:]), (9, TEXTS[6]), (2, "one two"), (3, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r["base_sha256"] for r in queries.personal_data(spark, scratch).collect()}
    spans = lambda t: sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(PATTERNS.items())
                             for m in re.finditer(p, t or "") if passes(k, m[0]))
    assert found == {i: sha([s for _, _, s in spans(t)]) for i, t in enumerate(TEXTS)}
    hits = {r["doc_id"]: tuple(r)[1:] for r in queries.contaminated_documents(spark, scratch).collect()}
    for i, t in enumerate(TEXTS):
        n, hit, own, bad = contamination(t, items)
        assert hits[i] == (n, hit, len(own), sha(own), bad)
    prints = {r["doc_id"]: r["fingerprint"] for r in queries.near_duplicates(spark, scratch).collect()}
    assert prints == {i: f"{fingerprint(t):016x}" for i, t in enumerate(TEXTS)}
