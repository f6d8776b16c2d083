"""Jobs that discover listings on result pages and detect which are new or re-priced."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.operators import cdc
from propwatch.operators import pages as pg
from propwatch.plans.common import out_dir, path_exists, write_counted
from propwatch.sources.partitions import merge_into_partitions
from propwatch.sources.tables import read_table, read_table_or_none, table_path

RUN_DATE = dt.date(2026, 4, 14)
ENDPOINT = "https://api.homefinder.example/v1/properties/"


def stored_table(spark: SparkSession, tables: str) -> DataFrame | None:
    """The stored property table, or None before the first load."""
    return read_table_or_none(spark, table_path(tables, "property_store"))


def scanned_pages(spark: SparkSession, tables: str, run_date: dt.date | None = None, extract: bool = False) -> DataFrame:
    """page_scan of the result_pages table, optionally only one search date."""
    raw = read_table(spark, tables, "result_pages")
    if run_date is not None:
        # The date lives only in the file name: filter on the name before the per-file dedup.
        raw = raw.where(F.col("file_path").contains(f"/{run_date:%y%m%d}_real_estate_data_")
                        | F.col("file_path").startswith(f"{run_date:%y%m%d}_real_estate_data_"))
    scanned = pg.page_scan(raw, extract=extract)
    return scanned if run_date is None else scanned.where(F.col("search_date") == F.lit(run_date))


def extracted_pages(spark: SparkSession, tables: str, run_date: dt.date | None = None) -> DataFrame:
    """The same pages with their links, ids, headings and prices instead of the HTML."""
    return scanned_pages(spark, tables, run_date, extract=True)


def page_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Landed page files with the search context read from their names, latest landing per file."""
    return scanned_pages(spark, tables)


def page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets of every landed result page in document order."""
    return pg.page_links(extracted_pages(spark, tables))


def web_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets of arbitrary web pages (the ``pages`` table), same rules as result pages."""
    return pg.page_links(read_table(spark, tables, "pages"), key="page_id")


def listing_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Listing ids of each page's detail links."""
    return pg.listing_ids(extracted_pages(spark, tables))


def listing_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Asking prices of each page's price headings."""
    return pg.listing_prices(extracted_pages(spark, tables))


def listing_prices_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Price headings read with the original slicing rule beside the current one."""
    return pg.listing_prices_legacy(extracted_pages(spark, tables))


def pair_ids_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Each page's n-th id paired with its n-th price, where the counts agree."""
    return pg.pair_ids_prices(extracted_pages(spark, tables))


def rejected_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages whose id and price counts differ."""
    return pg.rejected_pages(extracted_pages(spark, tables))


def latest_price_per_id(spark: SparkSession, tables: str) -> DataFrame:
    """One price per listing and crawl day: the latest occurrence."""
    return pg.latest_price_per_id(pg.pair_ids_prices(extracted_pages(spark, tables)))


def scraped_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The five-field listing rows with fingerprints, for every crawl day."""
    return pg.scraped_from_pages(extracted_pages(spark, tables))


def last_page_number(spark: SparkSession, tables: str) -> DataFrame:
    """Each search's last result page per crawl day."""
    return pg.last_page_number(extracted_pages(spark, tables))


def search_page_urls(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The result-page addresses to download for each configured search."""
    last = pg.last_page_number(extracted_pages(spark, tables, run_date))
    return pg.search_page_urls(read_table(spark, tables, "searches"), last, run_date)


def resume_page_download(spark: SparkSession, tables: str) -> DataFrame:
    """Pages each searched day still lacks, to restart an interrupted crawl."""
    pages = extracted_pages(spark, tables)
    return pg.resume_page_download(pages, read_table(spark, tables, "searches"), pg.last_page_number(pages))


def truncated_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Latest page landings that are cut off, to download again."""
    return pg.truncated_pages(scanned_pages(spark, tables))


def stored_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (id, fingerprint) pairs of the stored table."""
    return cdc.stored_fingerprints(read_table(spark, tables, "property_store"))


def scraped_on(spark: SparkSession, tables: str, run_date: dt.date) -> DataFrame:
    """Scraped listings of one crawl day."""
    return pg.scraped_from_pages(extracted_pages(spark, tables, run_date))


def stored_for_scraped(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stored fingerprints of the listings scraped on the run date."""
    fps = cdc.stored_fingerprints(read_table(spark, tables, "property_store"))
    return cdc.stored_for_scraped(fps, scraped_on(spark, tables, run_date))


def new_or_changed_by_id(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The id-joined change comparison, kept to compare with the fingerprint anti join."""
    fps = cdc.stored_fingerprints(read_table(spark, tables, "property_store"))
    return cdc.new_or_changed_by_id(scraped_on(spark, tables, run_date), fps)


def change_set(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE,
               store: DataFrame | None = None) -> DataFrame:
    """The day's new or re-priced listings (no writes); with no stored table yet, every
    scraped listing is new."""
    store = stored_table(spark, tables) if store is None else store
    return cdc.new_or_changed(scraped_on(spark, tables, run_date), store)


def write_change_detection(spark: SparkSession, tables: str, run_date: dt.date, out: str,
                           store: DataFrame | None = None, endpoint: str = ENDPOINT) -> dict[str, str]:
    """Write the change set, the rejected pages and the detail requests of ``run_date``.

    Pages are extracted once and checkpointed, so the three outputs share one scan.
    Returns the written paths.
    """
    pages = extracted_pages(spark, tables, run_date)
    extracted = pages.checkpoint()
    paths = {k: f"{out}/{k}" for k in ("pages", "rejected_pages", "listings", "changes", "detail_requests")}
    write_counted(extracted.select("file_path", "search_date", "city", "radius", "page_no"), paths["pages"], "pages")
    write_counted(pg.rejects_of(extracted), paths["rejected_pages"], "rejected_pages")
    pairs = pg.pairs_of(extracted)
    listings = pg.scraped_listings(pg.latest_price_per_id(pairs))
    write_counted(listings, paths["listings"], "listings")
    listings = spark.read.parquet(paths["listings"])
    store = stored_table(spark, tables) if store is None else store
    write_counted(cdc.new_or_changed(listings, store), paths["changes"], "changes")
    changes = spark.read.parquet(paths["changes"])
    write_counted(cdc.detail_requests(changes, endpoint, run_date), paths["detail_requests"], "detail_requests")
    return paths


def daily_change_detection(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE,
                           out: str | None = None) -> DataFrame:
    """Write the day's change set, rejected pages and detail requests; return the change set."""
    out = out_dir(spark, "daily_change_detection", out)
    paths = write_change_detection(spark, tables, run_date, out)
    return spark.read.parquet(paths["changes"]).select(*cdc.CHANGE_COLUMNS)


def changed_id_list(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per search, the number of changed listings and their ids."""
    return cdc.changed_id_list(change_set(spark, tables, run_date))


def detail_requests(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE,
                    endpoint: str = ENDPOINT) -> DataFrame:
    """One detail request per changed listing of the run."""
    return cdc.detail_requests(change_set(spark, tables, run_date), endpoint, run_date)


def merge_pages(spark: SparkSession, landed: DataFrame, path: str) -> None:
    """Merge landed page files into the page table at ``path``, partitioned by search_date, each with its latest
    landing (of equally late ones that with the highest page_id). Only dates with new landings are rewritten."""
    pages = pg.page_scan(landed, keep_page_id=True)
    if path_exists(spark, path):
        landing = ["file_path", "page_id", "landed_at"]
        pages = pages.join(spark.read.parquet(path).select(*landing), landing, "left_anti")
    merge_into_partitions(spark, pages, path, "search_date", ["file_path"],
                          [F.col("landed_at").desc(), F.col("page_id").desc()])


def page_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load landed page files into a page table (see :func:`merge_pages`), which a rerun into the same ``out``
    goes on with. Names that don't match the page-name pattern are listed apart."""
    out = out_dir(spark, "page_ingest", out)
    raw = read_table(spark, tables, "result_pages")
    name = F.substring_index("file_path", "/", -1)
    write_counted(raw.where(~name.rlike(tx.PAGE_FILE_NAME)).select("page_id", "file_path", "landed_at"),
                  f"{out}/skipped/{uuid.uuid4().hex}", "skipped_files")
    merge_pages(spark, raw, f"{out}/pages")
    return spark.read.parquet(f"{out}/pages").select(*pg.PAGE_COLUMNS)
