"""The stored table in buckets. Rows written here are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from propwatch.operators import merge as mg
from propwatch.plans import discovery, loading
from propwatch.sources import buckets

from .conftest import tables

SOURCE = "doc_name string, propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, propertyDetails_searchDate string"


def rows(df):
    return Counter(df.select(F.to_json(F.struct(*df.columns)).alias("j")).toPandas()["j"])


def files(version):
    folders = {b: p.removeprefix("file:") for b, p in version.folders.items()}
    return {b: {(n, os.stat(f"{p}/{n}").st_mtime_ns) for n in os.listdir(p)} for b, p in folders.items()}


def test_merge_writes_only_touched_buckets(spark, scratch):
    start = spark.createDataFrame([(i % 90 if i % 10 else None, i, "1") for i in range(200)],
                                  "propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, propertyDetails_searchDate string")
    first = buckets.create(spark, scratch, start, 16)
    assert rows(buckets.read(spark, first)) == rows(start)
    before = files(first)
    day = spark.createDataFrame([("a", 1, 5, "2"), ("b", 1, 6, "1"), ("c", 500, 7, "2"), ("d", None, 8, "2")], SOURCE)
    second = buckets.merge(spark, scratch, day, "monday")
    want = mg.upsert_evolving(start, day)
    assert rows(buckets.read(spark, second)) == rows(want)
    # The first version can still be read, and most buckets are the very same files.
    assert rows(buckets.read(spark, first)) == rows(start) and files(first) == before
    moved = {b for b in second.folders if second.folders[b] != first.folders.get(b)}
    assert 1 <= len(moved) <= 2
    assert {(r["propertyDetails_id"], r["n_removed"]) for r in spark.read.parquet(second.merges["monday"]).collect()} == {(1, 3), (500, 0)}
    assert buckets.merge(spark, scratch, day.limit(0), "monday") == buckets.latest(spark, scratch) == second
    # New columns leave other buckets alone; a column of a wider type has all written.
    more = spark.createDataFrame([("e", 2, 5, 1.5)], "doc_name string, propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, extra double")
    third = buckets.merge(spark, scratch, more.withColumn("propertyDetails_searchDate", F.lit("3")), "tuesday")
    assert sum(third.folders[b] != second.folders.get(b) for b in third.folders) == 1 and third.schema.names[-1] == "extra"
    wide = more.withColumn("propertyDetails_normalizedPrice", F.lit(0.5)).withColumn("propertyDetails_searchDate", F.lit("4"))
    fourth = buckets.merge(spark, scratch, wide, "wednesday")
    assert not set(fourth.folders.values()) & set(third.folders.values())
    assert buckets.read(spark, fourth).where("propertyDetails_normalizedPrice = 0.5").count() == 1
    assert buckets.read(spark, fourth).count() == buckets.read(spark, third).count()


def test_catalog_partitions_follow_the_merges(spark, scratch):
    start = spark.createDataFrame([(i, i, "1") for i in range(50)], "propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, propertyDetails_searchDate string")
    buckets.create(spark, scratch, start, 8)
    name = buckets.register(spark, scratch, "propwatch", "listings_in_buckets")
    for i in range(2):
        buckets.merge(spark, scratch, spark.createDataFrame([("a", 100 + i, 5, "2"), ("b", i, -1, "2")], SOURCE), f"day {i}")
        assert buckets.register(spark, scratch, "propwatch", "listings_in_buckets") == name
        assert rows(spark.table(name).drop(buckets.BUCKET)) == rows(buckets.read(spark, buckets.latest(spark, scratch)))


def test_two_merges_at_once_do_not_lose_one(spark, scratch):
    start = spark.createDataFrame([(1, 1, "1")], "propertyDetails_id bigint, propertyDetails_normalizedPrice bigint, propertyDetails_searchDate string")
    first = buckets.create(spark, scratch, start, 2)
    buckets.merge(spark, scratch, spark.createDataFrame([("a", 2, 5, "2")], SOURCE), "a")
    with pytest.raises(Exception, match="already exists"):
        buckets._commit(spark, scratch, buckets.replace(first, number=1))


def test_first_day_without_a_table(spark, scratch):
    log = loading.incremental_refresh(spark, tables("sf0.001"), (discovery.RUN_DATE,), scratch, f"{scratch}/none")
    assert log.count() == buckets.read(spark, buckets.latest(spark, f"{scratch}/store")).count() > 0 and {r["n_removed"] for r in log.collect()} == {0}


def test_repair_merges_only_what_is_missing(spark, scratch):
    small = tables("sf0.001")
    before = spark.read.parquet(f"{small}/property_store.parquet")
    listed = {r["propertyDetails_id"]: r for r in loading.repair_stored_table(spark, small, scratch).collect()}
    assert {r["kind"] for r in listed.values()} <= {"missing", "stale"} and listed
    after = buckets.read(spark, buckets.latest(spark, f"{scratch}/store")).select(*before.columns)
    others = lambda df: rows(df.where(~F.coalesce(F.col(mg.KEY).isin(list(listed)), F.lit(False))).drop("propertyDetails_livingArea"))
    assert others(after) == others(before)
    assert {r[0]: r[1] for r in after.where(F.col(mg.KEY).isin(list(listed))).select(mg.KEY, "propertyDetails_searchDate").collect()} == {
        i: r["document_date"] for i, r in listed.items()}
    assert loading.repair_stored_table(spark, small, scratch).collect() == []
