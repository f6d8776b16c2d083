"""Round trips of the sinks: raw zone publishing, staging, JSON Lines export, page table."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from propwatch.plans import details, discovery, loading
from propwatch.plans.common import stage_folder
from tests.conftest import tables

D1, D2 = dt.date(2026, 4, 12), dt.date(2026, 4, 13)


def zone_rows(spark, rows):
    return spark.createDataFrame(rows, "doc_name string, search_date date, uploaded_at timestamp_ntz, document string")


def test_export_round_trip_is_exact(spark, scratch):
    folder = tables("odd")
    out = details.raw_document_export(spark, folder, out=scratch)
    back = {r.doc_name: (r.search_date, json.loads(r.document)) for r in out.collect()}
    src = {r.doc_name: (r.search_date, json.loads(r.body))
           for r in details.raw_publish_rerun(spark, folder).collect()}
    assert back == src
    written = [f for _, _, fs in os.walk(os.path.join(scratch, "export")) for f in fs if f.endswith(".gz")]
    assert written and len(written) < len(src)


def test_page_ingest_is_restartable(spark, scratch):
    folder = tables("sf0.001")
    first = discovery.page_ingest(spark, folder, out=scratch)
    second = discovery.page_ingest(spark, folder, out=scratch)
    key = ["file_path", "landed_at"]
    assert sorted(map(tuple, first.select(*key).collect())) == sorted(map(tuple, second.select(*key).collect()))
    assert first.count() == first.select("file_path").distinct().count()


def test_daily_refresh_resumes_without_duplicates(spark, scratch):
    folder = tables("sf0.001")
    once = loading.daily_refresh(spark, folder, out=scratch)
    assert all(stage_folder(spark, scratch, f"2026-04-14/{s}")[1] for s in ("detect", "land", "load"))
    # A stage interrupted before its marker is redone in a fresh attempt folder.
    interrupted = f"{scratch}/2026-04-14/load/attempt-interrupted/flattened"
    spark.createDataFrame([(1,)], "x int").write.parquet(interrupted)
    twice = loading.daily_refresh(spark, folder, out=scratch)
    assert once.count() == twice.count()
    land, _ = stage_folder(spark, scratch, "2026-04-14/land")
    changed = spark.read.parquet(f"{land}/documents").select("id").distinct()
    stamped = twice.where(F.col("propertyDetails_searchDate") == "260414").select(
        F.col("propertyDetails_id").cast("string").alias("id"))
    assert changed.join(stamped, "id", "left_anti").count() == 0
    ids = twice.where(F.col("propertyDetails_id").isNotNull()).join(
        changed.withColumnRenamed("id", "propertyDetails_id"), "propertyDetails_id")
    assert ids.count() == changed.count()


def test_load_day_upsert_second_run_is_identical(spark, scratch):
    folder = tables("sf0.001")
    a = loading.load_day_upsert(spark, folder, out=os.path.join(scratch, "a"))
    b = loading.load_day_upsert(spark, folder, out=os.path.join(scratch, "b"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.table("propwatch.property").count() == b.count()


def test_a_day_without_pages_changes_nothing(spark, scratch):
    folder = tables("sf0.001")
    quiet = dt.date(2026, 4, 1)
    table = loading.daily_refresh(spark, folder, run_date=quiet, out=scratch)
    store = spark.read.parquet(f"{folder}/property_store.parquet")
    detect, _ = stage_folder(spark, scratch, f"{quiet}/detect")
    load, _ = stage_folder(spark, scratch, f"{quiet}/load")
    assert spark.read.parquet(f"{detect}/changes").count() == 0
    assert table.count() == store.count()
    counts = {r.stage: r.n for r in spark.read.parquet(f"{load}/run_counts").collect()}
    assert len(counts) == 8 and counts["pages"] == 0 and counts["documents"] == 0
