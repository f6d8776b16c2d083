"""Listings over time: snapshots from the dated raw zone, price changes between crawl
days, time on market, delistings, daily inventory and cross-search overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.operators.keys import latest_per_key


def snapshot_as_of(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Listings as they stood on ``as_of``: per id the latest document dated on or before it.

    ``flat`` is the flattened raw zone with its ``search_date`` partition column, so
    the date filter prunes partitions of a partitioned raw zone.
    """
    rows = flat.where((F.col("search_date") <= F.lit(as_of)) & F.col("propertyDetails_id").isNotNull())
    one = latest_per_key(rows, ["propertyDetails_id"], [F.col("search_date").desc(), F.col("doc_name").desc()])
    return one.select("propertyDetails_id", "doc_name", "search_date",
                      F.col("propertyDetails_normalizedPrice").alias("normalized_price"),
                      F.col("propertyDetails_livingArea").alias("living_area"),
                      F.col("propertyDetails_searchCity").alias("search_city"),
                      F.col("viewData_viewDataWeb_webView_title").alias("title"))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids added between two snapshots, or whose price changed (NULL differs from a value)."""
    b = before.select("propertyDetails_id", F.col("normalized_price").alias("price_before"), F.lit(True).alias("__b"))
    a = after.select("propertyDetails_id", F.col("normalized_price").alias("price_after"))
    j = a.join(b, "propertyDetails_id", "left")
    kind = (F.when(F.col("__b").isNull(), "added")
            .when(~F.col("price_before").eqNullSafe(F.col("price_after")), "price_changed"))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("propertyDetails_id", "kind", "price_before", "price_after"))


def priced(scraped: DataFrame) -> DataFrame:
    """Scraped rows with a non-empty price, with the price as an integer."""
    return (scraped.where(F.col("last_normalized_price") != "")
            .withColumn("price", F.col("last_normalized_price").try_cast("bigint")))


def price_change_events(scraped: DataFrame) -> DataFrame:
    """Per id, each crawl day whose price differs from the id's previous crawl day."""
    w = Window.partitionBy("id").orderBy("search_date")
    rows = (priced(scraped).select("id", "search_date", "price")
            .withColumn("previous_date", F.lag("search_date").over(w))
            .withColumn("old_price", F.lag("price").over(w)))
    return (rows.where(F.col("previous_date").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("price")))
            .select("id", "search_date", "previous_date", "old_price", F.col("price").alias("new_price")))


def listing_price_history(scraped: DataFrame) -> DataFrame:
    """Per id, the spells of constant page price over its crawl days (gaps between days
    allowed): spell number, price, first and last day, days seen and the last day's city."""
    w = Window.partitionBy("id").orderBy("search_date")
    rows = priced(scraped).select("id", "search_date", "price", "city")
    starts = rows.withColumn("__new", F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1))
    spells = starts.withColumn("spell", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (spells.groupBy("id", "spell")
            .agg(F.first("price").alias("price"), F.min("search_date").alias("first_date"),
                 F.max("search_date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.max_by("city", "search_date").alias("city")))


def price_drop_alerts(scraped: DataFrame, min_drop: float = 0.05) -> DataFrame:
    """Listings whose price fell by at least ``min_drop`` between first and latest crawl day."""
    g = priced(scraped).groupBy("id").agg(
        F.min_by(F.struct("search_date", "price"), "search_date").alias("f"),
        F.max_by(F.struct("search_date", "price", "city"), "search_date").alias("l"))
    share = (F.col("f.price") - F.col("l.price")).cast("double") / F.col("f.price").cast("double")
    return (g.where(F.col("f.price") > 0).withColumn("drop_share", share)
            .where(F.col("drop_share") >= min_drop)
            .select("id", F.col("l.city").alias("city"), F.col("f.search_date").alias("first_date"),
                    F.col("f.price").alias("first_price"), F.col("l.search_date").alias("last_date"),
                    F.col("l.price").alias("last_price"), "drop_share"))


def days_on_market(sightings: DataFrame) -> DataFrame:
    """First and last sighting per id; ``sightings`` holds (id, search_date, city).

    Reduced to one row per (id, day) first, keeping the smallest city of the day.
    """
    per_day = sightings.groupBy("id", "search_date").agg(F.min("city").alias("city"))
    g = per_day.groupBy("id").agg(
        F.min("search_date").alias("first_seen"), F.max("search_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max_by("city", "search_date").alias("city"))
    return g.select("id", "first_seen", "last_seen", "n_days",
                    (F.datediff("last_seen", "first_seen") + 1).alias("span_days"), "city")


def delisted_listings(current: DataFrame, run_pages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Current listings of searches crawled on the run date whose id no page of that day shows."""
    searched = run_pages.select("city", "radius").distinct()
    seen = run_ids.select(F.col("id").alias("__id")).distinct()
    rows = current.join(searched, ["city", "radius"], "left_semi")
    missing = rows.join(seen, tx.plain_integer_text(F.col("propertyDetails_id")) == F.col("__id"), "left_anti")
    return missing.select("propertyDetails_id", "city", "radius", "search_date", "price")


def search_inventory_daily(extracted: DataFrame, store: DataFrame) -> DataFrame:
    """Per search and crawl day: pages, rejected pages, listings, unpriced and unknown listings.

    ``extracted`` holds pages with their ``ids`` and ``prices``. Every page gives one row for itself, without an
    id, and one per listing unless it is rejected, so that a single aggregation counts pages and keeps each
    listing's last occurrence of the day.
    """
    paired = F.size("ids") == F.size("prices")
    after_page = lambda c: F.concat(F.array(F.lit(None).cast("string")),
                                    F.when(paired, F.col(c)).otherwise(F.array().cast("array<string>")))
    rows = extracted.select(
        "search_date", "city", "radius", "page_no", (~paired).alias("rejected"),
        F.posexplode(F.arrays_zip(after_page("ids").alias("id"), after_page("prices").alias("price"))).alias("pos", "p"))
    page = F.col("id").isNull()
    kept = (rows.select("*", "p.id", "p.price")
            .groupBy("search_date", "id", F.when(page, F.col("city")).alias("page_city"), F.when(page, F.col("radius")).alias("page_radius"))
            .agg(F.max(F.struct("page_no", "pos", "city", "radius", "price")).alias("last"),
                 F.count(F.lit(1)).alias("n"), F.count_if("rejected").alias("n_rejected")))
    known = (store.where(F.col("propertyDetails_id").isNotNull())
             .select(tx.plain_integer_text(F.col("propertyDetails_id")).alias("id")).distinct()
             .withColumn("known", F.lit(True)))
    return (kept.join(known, "id", "left").groupBy("search_date", "last.city", "last.radius").agg(
        F.sum(F.when(page, F.col("n"))).alias("n_pages"), F.sum(F.when(page, F.col("n_rejected"))).alias("n_rejected"),
        F.count("id").alias("n_listings"), F.count_if(~page & (F.col("last.price") == "")).alias("n_unpriced"),
        F.count_if(~page & F.col("known").isNull()).alias("n_unknown")))


def cross_search_overlap(pairs: DataFrame) -> DataFrame:
    """(search_date, id) shown by at least two distinct searches, with the searches listed."""
    s = pairs.select("search_date", "id", F.concat("city", F.lit("/"), "radius").alias("s")).distinct()
    g = s.groupBy("search_date", "id").agg(F.count(F.lit(1)).cast("int").alias("n_searches"),
                                           F.array_join(F.array_sort(F.collect_list("s")), ", ").alias("searches"))
    return g.where(F.col("n_searches") >= 2)
