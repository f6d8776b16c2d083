"""Physical-plan properties of the core jobs, and results that do not depend on partitioning."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from propwatch.plans import analysis, details, discovery, loading
from tests.conftest import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    discovery.change_set, discovery.scraped_listings, discovery.last_page_number, details.response_outcomes,
    details.stamp_search_context, loading.flatten_structs, loading.store_current_rows, loading.snapshot_diff,
    analysis.location_summary, analysis.value_for_money, analysis.days_on_market, analysis.transit_proximity,
])
def test_core_plans_stay_in_the_jvm_without_cross_products(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_change_detection_reads_two_columns_of_the_table(spark):
    df = discovery.change_set(spark, tables("sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if "property_store" in line]
    assert scans and all("propertyDetails_description" not in s for s in scans)
    assert any("propertyDetails_normalizedPrice" in s for s in scans)


def test_keep_latest_limits_rows_before_the_shuffle(spark):
    text = plan_text(discovery.page_scan(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [discovery.change_set, loading.store_current_rows, analysis.location_summary,
                                 details.response_outcomes, analysis.cross_search_overlap])
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = tables("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, a)) == sorted(map(repr, b))


@pytest.mark.parametrize("job, text", [(discovery.scraped_listings, "html"), (discovery.change_set, "html"), (analysis.days_on_market, "html"),
                                       (loading.snapshot_as_of, "body"), (analysis.transit_proximity, "body")])
def test_no_exchange_carries_whole_texts(spark, scratch, job, text):
    # Tables in several files, so that the reader needn't deal them out.
    for name in ("result_pages", "raw_documents", "property_store"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(8).write.parquet(f"{scratch}/{name}.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, scratch).explain("formatted")
    exchanges = [part for part in buf.getvalue().split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert exchanges and not [e for e in exchanges if re.search(rf"\b{text}#", e)]
