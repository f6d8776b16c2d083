"""Several days in a row, first days, reruns, folder tables and other inputs that the tables don't hold.
Pages and documents written here are made up for the tests."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from propwatch.functions import json as js
from propwatch.functions import text as tx
from propwatch.operators import documents as dc
from propwatch.operators import graph
from propwatch.plans import details, loading
from propwatch.sources.tables import read_table
from propwatch.streaming import jobs as streaming

from .conftest import tables

SMALL = tables("sf0.001")


def test_second_day_keeps_the_first(spark, scratch):
    table = loading.catch_up_refresh(spark, SMALL, out=scratch)
    by_date = {r[0]: r[1] for r in table.groupBy("propertyDetails_searchDate").count().collect()}
    first = loading.daily_refresh(spark, SMALL, dt.date(2026, 4, 13), scratch)
    before = read_table(spark, SMALL, "property_store").where("propertyDetails_searchDate = '260413'").count()
    assert by_date["260413"] > before and by_date["260414"] > 0
    assert table.columns == first.columns and table.columns[-2:] == ["propertyDetails_floorLevel", "propertyDetails_energy_label"]


def test_first_day_without_a_store(spark, scratch):
    table = loading.daily_refresh(spark, SMALL, out=f"{scratch}/a", store=f"{scratch}/none")
    assert 0 < table.count() and {r[0] for r in table.select("propertyDetails_searchDate").distinct().collect()} == {"260414"}


def test_landing_again_keeps_other_documents(spark, scratch):
    docs = details.land_detail_documents(spark, SMALL, out=scratch)
    names = {r[0] for r in docs.select("doc_name").collect()}
    other = spark.createDataFrame([("other.gz", dt.date(2026, 4, 14), dt.datetime(2026, 4, 14), "{}")],
                                  "doc_name string, search_date date, uploaded_at timestamp_ntz, document string")
    details.zones.publish_raw(spark, other, f"{scratch}/raw")
    details.land_detail_documents(spark, SMALL, out=scratch)
    zone = details.zones.read_zone(spark, f"{scratch}/raw")
    assert sorted(r[0] for r in zone.select("doc_name").collect()) == sorted(names | {"other.gz"})
    assert zone.where("uploaded_at is null").count() == 0


def test_streams_read_folder_tables(spark, scratch):
    for name in ("detail_responses", "raw_documents"):
        read_table(spark, SMALL, name).repartition(2).write.parquet(f"{scratch}/t/{name}.parquet")
    got = streaming.streaming_response_outcomes(spark, f"{scratch}/t", f"{scratch}/a")
    assert got.count() == details.response_outcomes(spark, SMALL).count() > 0
    assert streaming.streaming_raw_latest(spark, f"{scratch}/t", f"{scratch}/b").count() == dc.latest_uploads(
        read_table(spark, SMALL, "raw_documents")).count()


def test_long_chain_is_one_group(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in graph.connected_components(edges).groupBy("label").count().collect()] == [(0, 1001)]


def test_few_links_take_few_files_each_round(spark):
    written = lambda: sum(1 for _ in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        before, edges = written(), spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
        labels = graph.connected_components(edges)
        assert written() - before < 2 * 40      # the first links, as they come, then one file a round
        assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(301)}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_drift_report_goes_below_conflicts(spark):
    bodies = ['{"p":{"a":{"b":{"c":1}}}}', r'{"p":"x{[\"{"}', '{"a>b":[{"n":12345678901234567890}]}']
    raw = spark.createDataFrame([(f"d{i}", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1), b) for i, b in enumerate(bodies)],
                                "doc_name string, search_date date, uploaded_at timestamp_ntz, body string")
    got = {(r["path"], r["kind"]) for r in dc.schema_drift_report(raw).collect()}
    assert got == {("p", "object"), ("p", "string"), ("p/a", "object"), ("p/a/b", "object"), ("p/a/b/c", "integer"),
                   ("a>b", "array"), ("a>b/[]", "object"), ("a>b/[]/n", "integer")}


def test_exactly_one_object(spark):
    bodies = [' {"a":1} ', '{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1},"b":{}', "[1]", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, b string").select("i", js.parse_object(F.col("b")).isNotNull())
    assert [r[1] for r in sorted(rows.collect())] == [True] + [False] * 7


def test_links_with_odd_attributes(spark):
    pages = ['<a title="see href=/en/d/9" href="/en/d/5">', '<a title="a > b" href="/en/d/6">', '<a href="/en/d/flat/3000123',
             "<a class=x href='/en/d/7' id=y>", "<a href=/en/d/8>", "<abbr href='/en/d/1'>",
             '<a class="x"href="/en/d/10">', "<a id='a'class='b' title=\"c\"href='/en/d/11'>", '<a data-href="/en/d/12" xhref="/en/d/13">', "<a disabled href=/en/d/14 >"]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, h string").select("i", tx.anchor_hrefs(F.col("h")))
    assert [r[1] for r in sorted(rows.collect())] == [["/en/d/5"], ["/en/d/6"], [], ["/en/d/7"], ["/en/d/8"], [],
                                                ["/en/d/10"], ["/en/d/11"], [], ["/en/d/14"]]


def test_relisting_prices(spark):
    groups = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (5, 1, 3)], "propertyDetails_id long, group_id long, group_size long")
    day = lambda n: dt.date(2026, 4, n)
    flat = spark.createDataFrame(
        [(1, 100, "buy", day(1), "a"), (1, 90, "buy", day(2), "b"), (2, 80, "buy", day(3), "c"), (2, 70, "rent", day(4), "d"), (5, 9, "buy", day(5), "e")],
        "propertyDetails_id long, propertyDetails_normalizedPrice long, propertyDetails_offerType string, search_date date, doc_name string")
    assert sorted(map(tuple, graph.relisting_price_change(groups, flat).collect())) == [(1, 1, 2, 90, 80, -10), (1, 2, 5, 70, 9, None)]
