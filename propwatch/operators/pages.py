"""Result pages: scan, link and price extraction, pairing and per-search pagination.

Extraction works on whole pages row by row (regular expressions over the cleaned
HTML, array functions for pairing), so it runs map-side with no shuffle.  The only
shuffles are the per-file deduplication of landings and the per-id choice of the
latest price.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.operators.keys import latest_per_key

EXTRACTED = ["hrefs", "headings", "ids", "prices"]
PAGE_COLUMNS = ["file_path", "search_date", "city", "radius", "page_no", "html", "landed_at"]


def page_scan(result_pages: DataFrame, keep_page_id: bool = False, extract: bool = False) -> DataFrame:
    """Landed page files with the search context read from their names.

    Keeps names matching the page-name pattern and, per ``file_path``, the latest
    landing (highest ``landed_at``, then highest ``page_id``). With ``extract``, links and headings (see
    :func:`with_extraction`) take the place of the HTML before the latest is chosen, so that no HTML is shuffled.
    """
    name = tx.file_name(F.col("file_path"))
    parsed = (result_pages
              .withColumn("__name", name)
              .where(F.col("__name").rlike(tx.PAGE_FILE_NAME))
              .withColumn("search_date", tx.yymmdd_to_date(F.regexp_extract("__name", tx.PAGE_FILE_NAME, 1)))
              .withColumn("city", F.regexp_extract("__name", tx.PAGE_FILE_NAME, 2))
              .withColumn("radius", F.regexp_extract("__name", tx.PAGE_FILE_NAME, 3))
              .withColumn("page_no", F.regexp_extract("__name", tx.PAGE_FILE_NAME, 4).try_cast("int"))
              .where(F.col("search_date").isNotNull() & F.col("page_no").isNotNull()))
    parsed = with_extraction(parsed).drop("html") if extract else parsed
    latest = latest_per_key(parsed, ["file_path"], [F.col("landed_at").desc(), F.col("page_id").desc()])
    columns = [*PAGE_COLUMNS, *(["page_id"] if keep_page_id else []), *EXTRACTED]
    return latest.select(*[c for c in columns if c in latest.columns])


def with_extraction(pages: DataFrame, html_col: str = "html", price_mode: str = "clean") -> DataFrame:
    """Add the per-page arrays ``hrefs``, ``ids``, ``headings`` and ``prices``.

    The HTML is cleaned once; everything else derives from the cleaned text.
    ``price_mode='legacy'`` reads prices with the original slicing rule instead of
    the number after the currency. Pages that have been through here already only get their prices anew.
    """
    price_of = {"clean": tx.heading_price, "legacy": tx.heading_price_legacy}[price_mode]
    if "headings" in pages.columns:
        return pages if price_mode == "clean" else pages.withColumn("prices", F.transform("headings", price_of))
    cleaned = pages.withColumn("__clean", tx.clean_html(F.col(html_col)))
    out = (cleaned
           .withColumn("hrefs", tx.anchor_hrefs(F.col("__clean")))
           .withColumn("headings", tx.price_headings(F.col("__clean")))
           .drop("__clean"))
    return (out.withColumn("ids", tx.listing_ids_from_links(F.col("hrefs")))
               .withColumn("prices", F.transform("headings", price_of)))


def page_links(pages: DataFrame, key: str = "file_path") -> DataFrame:
    """One row per anchor href of each page, with its 0-based position."""
    return with_extraction(pages).select(key, F.posexplode("hrefs").alias("pos", "href"))


def listing_ids(pages: DataFrame, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """One row per detail link of each page: the page's ``keep`` columns, pos and id."""
    return with_extraction(pages).select(*keep, F.posexplode("ids").alias("pos", "id"))


def listing_prices(pages: DataFrame) -> DataFrame:
    """One row per price heading of each page: (file_path, pos, heading, price)."""
    return (with_extraction(pages).select("file_path", F.posexplode("headings").alias("pos", "heading"))
             .withColumn("price", tx.heading_price(F.col("heading"))))


def listing_prices_legacy(pages: DataFrame) -> DataFrame:
    """Headings with the original slicing rule beside the current one."""
    return (listing_prices(pages)
            .withColumn("price_legacy", tx.heading_price_legacy(F.col("heading")))
            .withColumn("agree", F.col("price_legacy") == F.col("price"))
            .select("file_path", "pos", "heading", "price_legacy", "price", "agree"))


def _counted(extracted: DataFrame) -> DataFrame:
    return extracted.withColumn("n_ids", F.size("ids")).withColumn("n_prices", F.size("prices"))


def pairs_of(extracted: DataFrame) -> DataFrame:
    """Pairs of pages already passed through :func:`with_extraction`."""
    ok = _counted(extracted).where(F.col("n_ids") == F.col("n_prices"))
    zipped = ok.select("file_path", "search_date", "city", "radius", "page_no",
                       F.posexplode(F.arrays_zip(F.col("ids").alias("id"),
                                                 F.col("prices").alias("price"))).alias("pos", "p"))
    return zipped.select("file_path", "search_date", "city", "radius", "page_no", "pos",
                         F.col("p.id").alias("id"), F.col("p.price").alias("price"))


def rejects_of(extracted: DataFrame) -> DataFrame:
    """Rejected pages of pages already passed through :func:`with_extraction`."""
    return (_counted(extracted).where(F.col("n_ids") != F.col("n_prices"))
            .select("file_path", "search_date", "city", "radius", "page_no", "n_ids", "n_prices"))


def pair_ids_prices(pages: DataFrame, price_mode: str = "clean") -> DataFrame:
    """Pair the n-th id with the n-th price on pages where both counts agree."""
    return pairs_of(with_extraction(pages, price_mode=price_mode))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose id and price counts differ, with both counts."""
    return rejects_of(with_extraction(pages))


def latest_price_per_id(pairs: DataFrame) -> DataFrame:
    """One row per (search_date, id): the occurrence with the highest (page_no, pos, city, radius).

    A plain aggregation of one struct (partial aggregation map-side), since the
    ordering tuple is unique within a search date.
    """
    best = F.max(F.struct("page_no", "pos", "city", "radius", "price")).alias("b")
    return (pairs.groupBy("search_date", "id").agg(best)
            .select("search_date", "id", "b.price", "b.city", "b.radius", "b.page_no", "b.pos"))


def scraped_listings(latest: DataFrame) -> DataFrame:
    """The five-field listing rows (plus search_date) compared by change detection."""
    return latest.select("search_date", "id",
                         F.concat(F.col("id"), F.lit("-"), F.col("price")).alias("fingerprint"),
                         "city", "radius", F.col("price").alias("last_normalized_price"))


def scraped_from_pages(pages: DataFrame, price_mode: str = "clean") -> DataFrame:
    """Pages -> scraped listings (pairing, latest occurrence, fingerprint)."""
    return scraped_listings(latest_price_per_id(pair_ids_prices(pages, price_mode)))


def last_page_number(pages: DataFrame) -> DataFrame:
    """Per (search_date, city, radius), the numeric maximum of the 'pn=' page numbers; 1 if none.

    Numbers beyond an integer are no page numbers and are skipped.
    """
    nums = F.transform(F.filter("hrefs", lambda h: h.rlike(tx.PAGINATION_NUMBER)),
                       lambda h: F.regexp_extract(h, tx.PAGINATION_NUMBER, 1).try_cast("int"))
    per_page = with_extraction(pages).select("search_date", "city", "radius", F.array_max(nums).alias("m"))
    return (per_page.groupBy("search_date", "city", "radius")
            .agg(F.coalesce(F.max("m"), F.lit(1)).cast("int").alias("last_page")))


def page_url(base_url, city, radius, page_no):
    """The result-page address of one page of a search."""
    return F.concat(base_url, city, F.lit("?pn="), page_no.cast("string"), F.lit("&r="), radius,
                    F.lit("&map=1"))


def search_page_urls(searches: DataFrame, last_pages: DataFrame, run_date: dt.date) -> DataFrame:
    """Each configured search expanded to its page addresses for ``run_date``."""
    s = searches.select("base_url", "city", "radius").distinct()
    lp = last_pages.where(F.col("search_date") == F.lit(run_date)).select("city", "radius", "last_page")
    j = s.join(lp, ["city", "radius"], "left").withColumn("last", F.coalesce("last_page", F.lit(1)))
    out = j.select("base_url", "city", "radius",
                   F.explode(F.sequence(F.lit(1), F.greatest(F.col("last"), F.lit(1)))).alias("page_no"))
    return out.select("base_url", "city", "radius", "page_no",
                      page_url(F.col("base_url"), F.col("city"), F.col("radius"), F.col("page_no")).alias("url"),
                      F.concat("base_url", "city", F.lit("?r="), "radius", F.lit("&map=1")).alias("first_look_url"))


def truncated_pages(pages: DataFrame) -> DataFrame:
    """Pages whose (latest) landing is cut off: the HTML does not end with a closing
    html tag, ignoring trailing white space and case.  Their listings may be missing."""
    complete = F.lower(F.col("html")).rlike(r"</html\s*>\s*$")
    return (pages.where(~complete)
            .select("file_path", "search_date", "city", "radius", "page_no", "landed_at",
                    F.length("html").alias("n_chars")))


def resume_page_download(pages: DataFrame, searches: DataFrame, last_pages: DataFrame) -> DataFrame:
    """Pages each searched day still lacks, from 1 to the last page, with their URL."""
    conf = searches.groupBy("city", "radius").agg(F.min("base_url").alias("base_url"))
    landed = pages.select("search_date", "city", "radius").distinct()
    groups = (landed.join(conf, ["city", "radius"])
              .join(last_pages, ["search_date", "city", "radius"], "left")
              .withColumn("last", F.coalesce("last_page", F.lit(1))))
    expected = groups.select("search_date", "city", "radius", "base_url",
                             F.explode(F.sequence(F.lit(1), F.greatest(F.col("last"), F.lit(1)))).alias("page_no"))
    have = pages.select("search_date", "city", "radius", "page_no")
    missing = expected.join(have, ["search_date", "city", "radius", "page_no"], "left_anti")
    return missing.select("search_date", "city", "radius", "page_no",
                          page_url(F.col("base_url"), F.col("city"), F.col("radius"), F.col("page_no")).alias("url"))
