"""Jobs on the detail side: fetch outcomes, body validation, stamping, and landing
the day's documents in the raw zone and staging."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.operators import cdc
from propwatch.operators import documents as docs_op
from propwatch.operators import pages as pg
from propwatch.operators import responses as rs
from propwatch.plans.common import log, out_dir, path_exists, write_counted
from propwatch.plans.discovery import RUN_DATE, change_set, extracted_pages, stored_table
from propwatch.sources import zones
from propwatch.sources.tables import read_table

STAGE_DATE = dt.date(2026, 4, 12)


def response_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Per requested listing and run: ok, ok after the one retry a 503 earns, or failed."""
    return rs.response_outcomes(read_table(spark, tables, "detail_responses"))


def outcomes_checked(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    """Fetch outcomes with the body check (not written), of all runs or of one."""
    one = None if run_date is None else F.col("run_date") == F.lit(run_date)
    return rs.accepted_bodies(rs.response_outcomes(read_table(spark, tables, "detail_responses", one)))


def accepted_bodies(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Validated bodies; rows that cannot be used are also written to a quarantine table."""
    out = out_dir(spark, "accepted_bodies", out)
    checked = outcomes_checked(spark, tables)
    write_counted(checked, f"{out}/checked", "checked_bodies")
    checked = spark.read.parquet(f"{out}/checked")
    write_counted(checked.where(~F.col("accepted")), f"{out}/quarantine", "quarantined_bodies")
    return checked


def attached(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The run's changed listings joined to their accepted bodies."""
    return rs.attach_details(change_set(spark, tables, run_date), outcomes_checked(spark, tables, run_date), run_date)


def attach_details(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Each changed listing of the run with its accepted detail body; failures drop out."""
    return attached(spark, tables, run_date)


def stamp_search_context(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Accepted documents with the listing id, search city, radius and date written in."""
    return rs.stamp_search_context(attached(spark, tables, run_date), run_date)


def fetch_failure_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: requests, successes, retries, failures by cause and unusable bodies."""
    outcomes = response_outcomes(spark, tables)
    return rs.fetch_failure_summary(outcomes, rs.accepted_bodies(outcomes))


def retry_queue(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Changed listings of the run still without a usable document, with the reason."""
    changes = change_set(spark, tables, run_date)
    checked = outcomes_checked(spark, tables, run_date)
    return rs.retry_queue(changes, rs.attach_details(changes, checked, run_date), checked, run_date)


def page_vs_detail_price_gap(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Listings whose page price differs from the API's normalized price."""
    return rs.page_vs_detail_price_gap(attached(spark, tables, run_date))


def counts_by_stage(pages: DataFrame, rejected: DataFrame, listings: DataFrame, changes: DataFrame,
                    checked_day: DataFrame, documents: DataFrame) -> DataFrame:
    """One (stage, n) row per stage, all eight stages, zero when empty."""
    def n(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")

    parts = [
        n(pages, "pages"), n(rejected, "rejected_pages"), n(listings, "listings"), n(changes, "changes"),
        n(checked_day.where(F.col("outcome").isin("ok", "ok_after_retry")), "responses_ok"),
        n(checked_day.where(F.col("outcome") == "failed"), "responses_failed"),
        n(checked_day.where(F.col("reason").isin("unparsable", "no_property_details")), "bodies_rejected"),
        n(documents, "documents"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_counts(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Counts of one run stage by stage, failures counted apart.

    The day's pages are extracted once and checkpointed; every stage derives from that.
    """
    extracted = extracted_pages(spark, tables, run_date).checkpoint()
    listings = pg.scraped_listings(pg.latest_price_per_id(pg.pairs_of(extracted)))
    changes = cdc.new_or_changed(listings, stored_table(spark, tables)).checkpoint()
    checked = outcomes_checked(spark, tables, run_date).checkpoint()
    return counts_by_stage(extracted, pg.rejects_of(extracted), listings, changes,
                           checked.where(F.col("run_date") == F.lit(run_date)),
                           rs.attach_details(changes, checked, run_date))


def day_documents(spark: SparkSession, tables: str, run_date: dt.date) -> DataFrame:
    """The run's stamped, named documents (no writes)."""
    return rs.detail_documents(attached(spark, tables, run_date), run_date)


def land_documents(spark: SparkSession, docs: DataFrame, checked: DataFrame, run_date: dt.date,
                   raw_path: str, stage_path: str, out: str) -> DataFrame:
    """Write the documents, publish them as the run_date partition of the raw zone (a
    rerun merges by doc_name), refresh staging to that day, and quarantine rejected
    responses.  Returns the written documents."""
    write_counted(docs, f"{out}/documents", "documents")
    written = spark.read.parquet(f"{out}/documents")
    zone_rows = written.select("doc_name", "search_date", F.localtimestamp().alias("uploaded_at"), "document")
    zones.publish_raw(spark, zone_rows, raw_path, exists=path_exists(spark, raw_path))
    zones.refresh_stage(spark, raw_path, stage_path, run_date)
    day = checked.where(F.col("run_date") == F.lit(run_date))
    write_counted(day.where(~F.col("accepted")).select("id", "run_date", "outcome", "reason"),
                  f"{out}/rejected_responses", "rejected_responses")
    counts = day.agg(F.count(F.lit(1)).alias("fetched"), F.count_if("accepted").alias("accepted"),
                     F.count_if(F.col("outcome") == "failed").alias("failed")).first()
    log.info("run %s: %d fetched, %d accepted, %d failed", run_date, counts["fetched"], counts["accepted"],
             counts["failed"])
    return written


def checked_once(spark: SparkSession, tables: str, run_date: dt.date, out: str) -> DataFrame:
    """The run's checked fetch outcomes, written once under ``out`` and read back, so that
    attaching, quarantining and counting do not parse the bodies again."""
    write_counted(outcomes_checked(spark, tables, run_date), f"{out}/checked", "checked_responses")
    return spark.read.parquet(f"{out}/checked")


def land_detail_documents(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE,
                          out: str | None = None) -> DataFrame:
    """The run's stamped, named documents, published to the raw zone and staged.

    The zone in ``out`` lasts: a rerun replaces documents of the same name and keeps all others. Each run's
    own tables go to a new folder."""
    out = out_dir(spark, "land_detail_documents", out)
    run = f"{out}/runs/{uuid.uuid4().hex}"
    checked = checked_once(spark, tables, run_date, run)
    docs = rs.detail_documents(rs.attach_details(change_set(spark, tables, run_date), checked, run_date), run_date)
    return land_documents(spark, docs, checked, run_date, f"{out}/raw", f"{out}/staging", run)


def zone_from_uploads(raw: DataFrame) -> DataFrame:
    """Raw uploads in the zone's columns, latest upload per doc_name."""
    return docs_op.latest_uploads(raw).select("doc_name", "search_date", "uploaded_at",
                                              F.col("body").alias("document"))


def publish_uploads(spark: SparkSession, raw: DataFrame, raw_path: str) -> None:
    """Merge raw uploads into the zone at ``raw_path``, which may hold documents already."""
    zones.publish_raw(spark, zone_from_uploads(raw), raw_path, exists=path_exists(spark, raw_path))


def raw_publish_rerun(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Publish every upload day by day: each partition is replaced only after merging
    by doc_name, so later runs keep the day's other documents."""
    out = out_dir(spark, "raw_publish_rerun", out)
    publish_uploads(spark, read_table(spark, tables, "raw_documents"), f"{out}/raw")
    z = zones.read_zone(spark, f"{out}/raw")
    return z.select("doc_name", "search_date", "uploaded_at", F.col("document").alias("body"))


def raw_publish(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE,
                out: str | None = None) -> DataFrame:
    """The raw zone after publishing the run's documents over the existing zone."""
    out = out_dir(spark, "raw_publish", out)
    raw_path, run = f"{out}/raw", f"{out}/runs/{uuid.uuid4().hex}"
    publish_uploads(spark, read_table(spark, tables, "raw_documents"), raw_path)
    checked = checked_once(spark, tables, run_date, run)
    docs = rs.detail_documents(rs.attach_details(change_set(spark, tables, run_date), checked, run_date), run_date)
    land_documents(spark, docs, checked, run_date, raw_path, f"{out}/staging", run)
    return zones.read_zone(spark, raw_path).select("doc_name", "search_date", "document")


def stage_refresh(spark: SparkSession, tables: str, run_date: dt.date = STAGE_DATE,
                  out: str | None = None) -> DataFrame:
    """Staging after refreshing it from the raw zone for ``run_date``; raw is unchanged."""
    out = out_dir(spark, "stage_refresh", out)
    raw_path, stage_path = f"{out}/raw", f"{out}/staging"
    day = read_table(spark, tables, "raw_documents", F.col("search_date") == F.lit(run_date))
    publish_uploads(spark, day, raw_path)
    zones.refresh_stage(spark, raw_path, stage_path, run_date)
    return zones.read_zone(spark, stage_path).select("doc_name", "uploaded_at", F.col("document").alias("body"))


def raw_document_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the latest documents as gzip JSON Lines partitioned by date and read them back."""
    out = out_dir(spark, "raw_document_export", out)
    latest = docs_op.latest_uploads(read_table(spark, tables, "raw_documents"))
    zones.export_documents(latest.select("doc_name", "search_date", F.col("body").alias("document")),
                           f"{out}/export")
    return zones.read_exported_documents(spark, f"{out}/export")
