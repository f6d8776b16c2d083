"""Field changes, deep documents and relisted properties. Documents and descriptions are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from propwatch.operators import changes, documents, relisted

DAY = lambda n: dt.date(2026, 4, n)


def documents_of(spark, rows):
    return spark.createDataFrame([(f"d{i}", DAY(day), body) for i, (day, body) in enumerate(rows)], "doc_name string, search_date date, body string")


def body(i, **fields):
    return json.dumps({"propertyDetails": {"id": i, **fields}})


def test_changes_between_neighbouring_documents(spark):
    rows = [(1, body(1, price=120, tags=["a", 1.0], address={"street": "x", "a/b~c": 1}, searchDate="260401", empty={}, gone=None)),
            (2, '{"propertyDetails": {"price": 5, "searchDate": "260402", "tags": ["a", 1], "address": {"a/b~c": 2, "street": "x"}, "price": 120.0, "id": 1, "empty": []}}'),
            (3, body(1, price=None, tags=[1, "a"], address={}, empty=[])), (3, body(2, price=1)), (4, "[1]"), (4, None), (5, body("1")), (5, body(2, price=1) + "x"),
            (6, body(1, price="120", tags=[{"b": 1, "a": [2.50]}], n=12345678901234567890)), (7, body(1, price="120", tags=[{"a": [2.5], "b": 1}], n=12345678901234567891))]
    got = {(r["doc_name"], r["path"].removeprefix("/propertyDetails/")): (r["old_value"], r["new_value"])
           for r in changes.listing_field_changes(changes.document_fields(documents_of(spark, rows))).collect()}
    assert got == {
        ("d1", "address/a~1b~0c"): ("1", "2"), ("d1", "empty"): ("{}", "[]"), ("d1", "gone"): ("null", None),
        ("d2", "price"): ("120", "null"), ("d2", "tags"): ('["a",1]', '[1,"a"]'), ("d2", "address"): (None, "{}"),
        ("d2", "address/a~1b~0c"): ("2", None), ("d2", "address/street"): ('"x"', None),
        ("d8", "price"): ("null", '"120"'), ("d8", "tags"): ('[1,"a"]', '[{"a":[2.5],"b":1}]'), ("d8", "address"): ("{}", None),
        ("d8", "empty"): ("[]", None), ("d8", "n"): (None, "12345678901234567890"), ("d9", "n"): ("12345678901234567890", "12345678901234567891")}
    assert spark.conf.get(changes.DUPLICATE_KEYS, None) is None


def test_documents_of_any_depth(spark):
    deep = '{"a":' * 199 + "[7]" + "}" * 199
    rows = documents_of(spark, [(1, deep), (2, '{"b": 1}')])
    report = {r["path"]: r["kind"] for r in documents.schema_drift_report(rows.withColumnRenamed("doc_name", "uploaded_at")).collect()}
    assert len(report) == 201 and report["/".join(["a"] * 199)] == "array" and report["/".join(["a"] * 199) + "/[]"] == "integer"
    wide = documents.with_unknown_fields(rows.select("doc_name", "body"), ["doc_name", "body"])
    assert wide.columns == ["doc_name", "_".join(["a"] * 199), "b"]


def test_relisted_properties(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    rows, texts = [], {}
    for i in range(150):
        text = words(rng.choice([3, 40, 200]))
        for copy in range(rng.choice([1, 2, 3])):
            own = list(text)
            for _ in range(copy * len(text) // 100):
                own[rng.randrange(len(own))] = "new"
            n = 10 * i + copy
            texts[n] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)}
            place = ("Road  1 ", "80", float(i), 2.0) if i % 3 == 0 else ("road 1", None, float(i), 2.0)
            rows.append((n, "buy" if i % 7 else None, " ".join(own).upper() if copy else "  ".join(own), *place))
    names = ["address_street", "address_postalCode", "livingArea", "numberOfRooms"]
    latest = spark.createDataFrame(rows, "propertyDetails_id long, propertyDetails_offerType string, propertyDetails_description string, " + ", ".join(
        f"propertyDetails_{n} {'string' if 'address' in n else 'double'}" for n in names))
    alike = lambda a, b: len(texts[a] & texts[b]) / len(texts[a] | texts[b]) if texts[a] and texts[b] else 0.0
    offered = [r[0] for r in rows if r[1]]
    by_place = {a for a in offered for b in offered if b < a and a // 10 == b // 10 and (a // 10) % 3 == 0}
    by_text = {a for a in offered for b in offered if b < a and alike(a, b) >= 0.7}
    got = {r["propertyDetails_id"]: r for r in relisted.relisted_properties(latest).collect()}
    assert by_place <= set(got) <= by_place | by_text and len(by_text - by_place) > 20
    assert len(by_text - set(got)) <= 0.1 * len(by_text - by_place)
    for a, r in got.items():
        assert r["earlier_id"] < a and r["text_similarity"] == pytest.approx(alike(a, r["earlier_id"]))
        assert r["same_place"] == (a // 10 == r["earlier_id"] // 10 and (a // 10) % 3 == 0) and (r["same_place"] or r["text_similarity"] >= 0.7)
    assert relisted.relisted_properties(latest.limit(0)).collect() == []


def test_relistings_among_descriptions_of_one_template(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    template = words(70)
    texts = [template + words(40) for _ in range(400)]
    for text in texts[:120]:
        again = list(text)
        again[rng.randrange(75, 105)] = "new"
        texts.append(again)
    runs = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    alike = {a for a in range(len(texts)) for b in range(a) if len(runs[a] & runs[b]) >= 0.7 * len(runs[a] | runs[b])}
    latest = spark.createDataFrame(
        [(i, "buy", " ".join(t), None, None, None, None) for i, t in enumerate(texts)],
        "propertyDetails_id long, propertyDetails_offerType string, propertyDetails_description string, propertyDetails_address_street string, "
        "propertyDetails_address_postalCode string, propertyDetails_livingArea double, propertyDetails_numberOfRooms double")
    got = {r["propertyDetails_id"] for r in relisted.relisted_properties(latest).collect()}
    assert alike == set(range(400, 520)) and got <= alike and len(got) >= 0.9 * len(alike)
