"""Typed parsing and flattening of detail documents, against a plain-Python version."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from propwatch.functions import json as js
from propwatch.operators import documents as dc
from propwatch.plans import loading
from tests.conftest import tables


def kind_ok(value, dtype):
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    return False


def typed(value, dtype):
    """Plain-Python reading of a JSON value with the document schema's strict kinds."""
    if isinstance(dtype, T.StructType):
        obj = value if isinstance(value, dict) else {}
        return {f.name: typed(obj.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [typed(e, dtype.elementType) for e in value] if isinstance(value, list) else None
    if not kind_ok(value, dtype):
        return None
    return float(value) if isinstance(dtype, T.DoubleType) else value


def flatten(record, schema):
    cols = [(f.name, record[f.name], f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, c in enumerate(cols) if isinstance(c[2], T.StructType)), None)
        if idx is None:
            return cols
        name, val, dtype = cols.pop(idx)
        for f in dtype.fields:
            cols.append((name + "_" + f.name.replace(".", "_"), (val or {}).get(f.name), f.dataType))


def comparable(v):
    if isinstance(v, dict):
        return tuple(sorted((k, comparable(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(comparable(x) for x in v)
    if hasattr(v, "asDict"):
        return comparable(v.asDict(recursive=True))
    return v


def test_flatten_order_and_collisions(spark):
    schema = "a struct<x: struct<p: int>, y: int>, b int, c struct<z: int>"
    df = spark.createDataFrame([((None, 2), 3, None)], schema)
    flat = dc.flatten_structs(df)
    assert flat.columns == ["b", "a_y", "c_z", "a_x_p"]
    assert tuple(flat.first()) == (3, 2, None, None)
    clash = spark.createDataFrame([((1,), 2)], "a struct<b: int>, A_b int")
    with pytest.raises(ValueError):
        dc.flatten_structs(clash)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flatten_structs_matches_plain_python(spark, folder):
    raw = spark.read.parquet(f"{tables(folder)}/raw_documents.parquet")
    flat = dc.flat_documents(raw)
    got = {r.doc_name: tuple(comparable(v) for v in r) for r in flat.collect()}
    latest = {}
    for r in raw.collect():
        if r.doc_name not in latest or r.uploaded_at > latest[r.doc_name].uploaded_at:
            latest[r.doc_name] = r
    want = {}
    for name, r in latest.items():
        try:
            doc = json.loads(r.body)
        except (TypeError, ValueError):
            doc = None
        rec = typed(doc if isinstance(doc, dict) else {}, js.DOCUMENT_SCHEMA)
        cols = flatten(rec, js.DOCUMENT_SCHEMA)
        want[name] = (name,) + tuple(comparable(v) for _, v, _ in cols)
        expected_cols = ["doc_name"] + [c for c, _, _ in cols]
    assert flat.columns == expected_cols
    assert got == want


def test_strict_kinds(spark):
    # A made-up document with values of the wrong JSON kind.
    body = json.dumps({"propertyDetails": {"id": 1.5, "livingArea": "120", "numberOfRooms": 4,
                                           "normalizedPrice": True, "propertyId": 77, "tags": ["a", 3, None],
                                           "energy.label": "B"}})
    df = spark.createDataFrame([("d", body)], "doc_name string, body string")
    r = dc.flatten_structs(dc.parse_documents(df)).first()
    assert r.propertyDetails_id is None and r.propertyDetails_livingArea is None
    assert r.propertyDetails_numberOfRooms == 4.0 and r.propertyDetails_normalizedPrice is None
    assert r.propertyDetails_propertyId is None and r.propertyDetails_tags == ["a", None, None]
    assert r.propertyDetails_energy_label == "B"


def test_explode_keeps_documents_without_stops(spark):
    rows = [("a", json.dumps({"propertyDetails": {"id": 1, "commuteTimes": {"defaultPois": {"transportations": [
        {"name": "S", "minutes": 3}, {"name": "S", "minutes": 3}]}}}})),
            ("b", json.dumps({"propertyDetails": {"id": 2, "commuteTimes": {"defaultPois": {"transportations": []}}}})),
            ("c", json.dumps({"propertyDetails": {"id": 3}}))]
    df = spark.createDataFrame(rows, "doc_name string, body string")
    out = sorted((r.doc_name, r.pos, r.transit_name) for r in
                 dc.flatten_explode(dc.flatten_structs(dc.parse_documents(df))).collect())
    assert out == [("a", 0, "S"), ("a", 1, "S"), ("b", None, None), ("c", None, None)]


def test_schema_drift_kinds(spark):
    import datetime as dt
    # Made-up uploads, one of them not JSON.
    rows = [("a", dt.date(2026, 4, 1), json.dumps({"p": {"n": 1, "f": 1.5, "e": 1e3, "s": "x", "b": True,
                                                         "z": None, "l": [{"k": 1}], "energy.label": "A"}}),
             dt.datetime(2026, 4, 1)),
            ("b", dt.date(2026, 4, 2), json.dumps({"p": {"n": "1"}}), dt.datetime(2026, 4, 2)),
            ("c", dt.date(2026, 4, 3), "not json", dt.datetime(2026, 4, 3))]
    raw = spark.createDataFrame(rows, "doc_name string, search_date date, body string, uploaded_at timestamp_ntz")
    got = {(r.path, r.kind): (r.n_docs, r.first_date, r.last_date) for r in dc.schema_drift_report(raw).collect()}
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    assert got == {("p", "object"): (2, d1, d2), ("p/n", "integer"): (1, d1, d1), ("p/n", "string"): (1, d2, d2),
                   ("p/f", "number"): (1, d1, d1), ("p/e", "number"): (1, d1, d1), ("p/s", "string"): (1, d1, d1),
                   ("p/b", "boolean"): (1, d1, d1), ("p/z", "null"): (1, d1, d1), ("p/l", "array"): (1, d1, d1),
                   ("p/l/[]", "object"): (1, d1, d1), ("p/l/[]/k", "integer"): (1, d1, d1),
                   ("p/energy.label", "string"): (1, d1, d1)}


def test_new_api_fields_reach_the_table(spark, scratch):
    # Made-up documents for the test.
    bodies = ['{"propertyDetails":{"id":1,"heating":"gas","fee":2,"lift":true,"odd":1,"x":{"y":1},"none":null}}',
              '{"propertyDetails":{"id":2,"fee":2.5,"odd":"a","ID":7}}', "broken", None]
    rows = [(f"{i}.gz", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "doc_name string, search_date date, uploaded_at timestamp_ntz, body string").write.parquet(
        f"{scratch}/raw_documents.parquet")
    store = spark.read.parquet(f"{tables('sf0.001')}/property_store.parquet")
    store.limit(0).write.parquet(f"{scratch}/property_store.parquet")
    table = loading.upsert_new_fields(spark, scratch)
    new = [c for c in table.columns if c not in loading.upsert_evolving(spark, scratch).columns]
    assert new == ["propertyDetails_fee", "propertyDetails_heating", "propertyDetails_lift"]
    assert sorted(table.select("propertyDetails_id", *new).collect()) == [(1, 2.0, "gas", True), (2, 2.5, None, None)]
    with pytest.raises(ValueError):
        dc.schema_with_new_fields(spark.read.parquet(f"{scratch}/raw_documents.parquet"), most=2)
