"""Streams fed in several micro-batches, with a restart, end where the batch jobs end."""

import datetime as dt
import os

from pyspark.sql import functions as F

from propwatch.operators import documents
from propwatch.operators import responses as rs
from propwatch.plans import discovery
from propwatch.streaming import jobs as st
from tests.conftest import tables


def land_in_chunks(df, folder, order_col, chunks):
    """Write ``df`` as ``chunks`` parquet files in ``order_col`` order, one per landing."""
    ranked = df.withColumn("__r", F.ntile(chunks).over(__import__("pyspark.sql", fromlist=["Window"])
                                                      .Window.orderBy(order_col)))
    paths = []
    for i in range(1, chunks + 1):
        p = os.path.join(folder, f"chunk-{i:03d}")
        ranked.where(F.col("__r") == i).drop("__r").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_page_changes_over_batches_and_restart(spark, scratch):
    folder = tables("odd")
    pages = spark.read.parquet(f"{folder}/result_pages.parquet")
    store = spark.read.parquet(f"{folder}/property_store.parquet")
    staged = land_in_chunks(pages, os.path.join(scratch, "staged"), "landed_at", 4)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for i, p in enumerate(staged[:2]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(landing, f"part-{i}.parquet"))
    sink = st.page_changes_sink(spark, store, out)
    st.run_to_end(st.folder_stream(spark, landing, pages.schema), sink, f"{out}/checkpoint")
    for i, p in enumerate(staged[2:], start=2):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(landing, f"part-{i}.parquet"))
    st.run_to_end(st.folder_stream(spark, landing, pages.schema), sink, f"{out}/checkpoint")
    got = st.current_page_changes(spark, out)
    want = st._changes_with_date(discovery.pg.scraped_from_pages(discovery.pg.page_scan(pages)), store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{out}/touched").select("batch_id").distinct().count() == 4
    last = pages.agg(F.max("landed_at")).first()[0]
    horizon = (last - dt.timedelta(days=2)).date() - dt.timedelta(days=1)
    final = st.final_page_changes(spark, out).select(*want.columns)
    done = want.where(F.col("search_date") <= F.lit(horizon))
    assert done.count() > 0
    assert final.exceptAll(done).count() == 0 and done.exceptAll(final).count() == 0


def test_response_outcomes_over_batches(spark, scratch):
    folder = tables("odd")
    responses = spark.read.parquet(f"{folder}/detail_responses.parquet")
    staged = land_in_chunks(responses, os.path.join(scratch, "staged"), "fetched_at", 5)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for i, p in enumerate(staged):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(landing, f"part-{i}.parquet"))
    st.run_to_end(st.folder_stream(spark, landing, responses.schema), st.response_outcomes_sink(spark, out),
                  f"{out}/checkpoint")
    got = st.current_outcomes(spark, out)
    want = rs.response_outcomes(responses)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_raw_latest_over_batches(spark, scratch):
    folder = tables("odd")
    raw = spark.read.parquet(f"{folder}/raw_documents.parquet")
    staged = land_in_chunks(raw, os.path.join(scratch, "staged"), "uploaded_at", 3)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for i, p in enumerate(reversed(staged)):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(landing, f"part-{i}.parquet"))
    st.run_to_end(st.folder_stream(spark, landing, raw.schema), st.raw_latest_sink(spark, out), f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/raw").select("doc_name", "search_date", "uploaded_at", "body")
    want = documents.latest_uploads(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backlog_of_many_files_comes_in_few_batches(spark, scratch):
    small = tables("sf0.001")
    for name in ("result_pages", "raw_documents"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(11).write.parquet(f"{scratch}/t/{name}.parquet")
    spark.read.parquet(f"{small}/property_store.parquet").write.parquet(f"{scratch}/t/property_store.parquet")
    batches = lambda out: len([n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()])
    same = lambda a, b: a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    got = st.streaming_page_changes(spark, f"{scratch}/t", f"{scratch}/pages")
    pages = discovery.pg.page_scan(spark.read.parquet(f"{small}/result_pages.parquet"))
    assert same(got, st._changes_with_date(discovery.pg.scraped_from_pages(pages), discovery.stored_table(spark, small)))
    assert 1 < batches(f"{scratch}/pages") <= st.BACKLOG_BATCHES

    got = st.streaming_raw_latest(spark, f"{scratch}/t", f"{scratch}/raw")
    assert same(got, documents.latest_uploads(spark.read.parquet(f"{small}/raw_documents.parquet")))
    assert 1 < batches(f"{scratch}/raw") <= st.BACKLOG_BATCHES
