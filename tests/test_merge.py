"""Upsert cases: replace, keep, insert, NULL overwrite, source duplicates, schema drift."""

import pytest

from propwatch.operators import merge as mg

TARGET = "propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, propertyDetails_livingArea bigint"


def source(spark, rows, extra=""):
    return spark.createDataFrame(rows, "doc_name string, propertyDetails_id bigint, propertyDetails_normalizedPrice "
                                       "bigint, propertyDetails_livingArea double, propertyDetails_searchDate string"
                                 + extra)


def test_fixed_schema_upsert(spark):
    target = spark.createDataFrame([(1, 100, 10), (2, 200, 20), (4, 400, 40), (5, 500, 50), (5, 510, 50),
                                    (None, 9, 9)], TARGET)
    src = source(spark, [("d1", 1, 90, 10.7, "260412"), ("d3", 3, 300, None, "260412"),
                         ("d4", 4, None, 41.0, "260412"), ("d5a", 5, 501, 1.0, "260410"),
                         ("d5b", 5, 502, 2.0, "260411"), ("dn", None, 1, 1.0, "260412")])
    out = mg.upsert(target, src)
    assert out.columns == ["propertyDetails_id", "propertyDetails_normalizedPrice", "propertyDetails_livingArea"]
    got = sorted(tuple(r) for r in out.collect() if r[0] is not None)
    assert got == [(1, 90, 10), (2, 200, 20), (3, 300, None), (4, None, 41), (5, 502, 2)]
    assert out.where("propertyDetails_id is null").count() == 1
    again = mg.upsert(out, src)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_fixed_schema_requires_target_columns(spark):
    target = spark.createDataFrame([(1, 1, 1, "x")], TARGET + ", propertyDetails_title string")
    with pytest.raises(ValueError):
        mg.upsert(target, source(spark, [("d", 1, 1, 1.0, "260412")]))


def test_evolving_upsert_widens(spark):
    target = spark.createDataFrame([(1, 100, 10, "1"), (2, 200, 20, "2")],
                                   TARGET + ", propertyDetails_searchDate string")
    src = spark.createDataFrame([("d1", 1, 10.5, None, 3)],
                                "doc_name string, propertyDetails_id bigint, propertyDetails_livingArea double, "
                                "propertyDetails_searchDate string, propertyDetails_floorLevel bigint")
    out = mg.upsert_evolving(target, src)
    assert out.columns == ["propertyDetails_id", "propertyDetails_normalizedPrice", "propertyDetails_livingArea",
                           "propertyDetails_searchDate", "propertyDetails_floorLevel"]
    assert dict(out.dtypes)["propertyDetails_livingArea"] == "double"
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, None, 10.5, None, 3), (2, 200, 20.0, "2", None)]


def test_overwrite_keeps_old_columns_only_in_schema(spark):
    target = spark.createDataFrame([(1, 100, 10)], TARGET)
    out = mg.overwrite(target, source(spark, [("d", 7, 70, 7.5, "260412"), ("e", None, 1, 1.0, "260412")]))
    assert out.columns[:3] == ["propertyDetails_id", "propertyDetails_normalizedPrice", "propertyDetails_livingArea"]
    assert sorted((r[0], r[1]) for r in out.collect() if r[0] is not None) == [(7, 70)]
    assert out.count() == 2
