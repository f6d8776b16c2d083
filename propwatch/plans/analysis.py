"""Analysis jobs over the stored table, the crawled pages and the raw zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from propwatch.operators import graph
from propwatch.operators import history as hs
from propwatch.operators import insights as ins
from propwatch.operators import merge as mg
from propwatch.operators import pages as pg
from propwatch.plans.common import out_dir, write_counted
from propwatch.plans.discovery import RUN_DATE, extracted_pages
from propwatch.plans.loading import flat_raw
from propwatch.sources.tables import read_table


def current_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per listing of the stored table."""
    return mg.store_current_rows(read_table(spark, tables, "property_store"))


def serving(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard table's rows (not written)."""
    return ins.serving_table(current_rows(spark, tables))


def serving_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The dashboard table, written as Parquet and read back."""
    out = out_dir(spark, "serving_table", out)
    write_counted(serving(spark, tables), f"{out}/serving", "serving_rows")
    return spark.read.parquet(f"{out}/serving")


def value_for_money(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per city, the k listings with the lowest asking price per square metre."""
    return ins.value_for_money(serving(spark, tables), k)


def location_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per city: priced and unpriced listings and the minimum, median and maximum price."""
    return ins.location_summary(current_rows(spark, tables))


def transit(spark: SparkSession, tables: str) -> DataFrame:
    """Nearness to public transport per listing, from the raw zone (not registered on its own)."""
    return ins.transit_proximity(flat_raw(spark, tables))


def transit_proximity(spark: SparkSession, tables: str) -> DataFrame:
    """Per listing, the shortest travel time to a stop, the nearest stop and the stop count."""
    return transit(spark, tables)


def commute_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Listings per city in fixed travel-time bands to the nearest stop."""
    return ins.commute_buckets(transit(spark, tables))


def transit_type_share_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, the share of listings whose nearest stop is rail, tram, bus or boat."""
    return ins.transit_type_share_by_city(flat_raw(spark, tables))


def amenity_share_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city and amenity tag, the share of current listings that carry it."""
    return ins.amenity_share_by_city(current_rows(spark, tables))


def rooms_band_price_per_area(spark: SparkSession, tables: str) -> DataFrame:
    """Price per square metre by whole-room band within each city."""
    return ins.rooms_band_price_per_area(serving(spark, tables))


def price_per_area_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 10/50/90 % quantiles of price per square metre per city."""
    return ins.price_per_area_quantiles(serving(spark, tables))


def distinct_listings_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct listings shown per search city and crawl day."""
    return ins.distinct_listings_approx(pg.pair_ids_prices(extracted_pages(spark, tables)))


def price_factors_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Log-linear least-squares fit of sale prices on living area, rooms and city."""
    return ins.price_factors_fit(spark, serving(spark, tables))


def attractive_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Asking prices of sale listings beside those that living area, rooms and city lead one to expect."""
    return ins.attractive_offers(serving(spark, tables))


def all_scraped(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped listings of every crawl day."""
    return pg.scraped_from_pages(extracted_pages(spark, tables))


def price_change_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per listing, each crawl day whose page price differs from the previous one."""
    return hs.price_change_events(all_scraped(spark, tables))


def listing_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per listing, the spells of constant page price across crawl days."""
    return hs.listing_price_history(all_scraped(spark, tables))


def price_drop_alerts(spark: SparkSession, tables: str, min_drop: float = 0.05) -> DataFrame:
    """Listings whose price fell by at least ``min_drop`` between first and latest crawl day."""
    return hs.price_drop_alerts(all_scraped(spark, tables), min_drop)


def days_on_market(spark: SparkSession, tables: str) -> DataFrame:
    """Sightings are the listing links of every page, rejected pages included."""
    return hs.days_on_market(pg.listing_ids(extracted_pages(spark, tables), keep=("search_date", "city")))


def delisted_listings(spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stored listings that their search no longer shows on the run date."""
    pages = extracted_pages(spark, tables, run_date)
    return hs.delisted_listings(current_rows(spark, tables), pages, pg.listing_ids(pages))


def search_inventory_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per search and crawl day: pages, rejected pages, listings, unpriced and unknown ones."""
    return hs.search_inventory_daily(extracted_pages(spark, tables),
                                     read_table(spark, tables, "property_store"))


def cross_search_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Listings that several searches show on the same day."""
    return hs.cross_search_overlap(pg.pair_ids_prices(extracted_pages(spark, tables)))


def relisting_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of listing ids linked, directly or in a chain, by shared photo addresses."""
    return graph.relisting_groups(flat_raw(spark, tables, keep=("doc_name",)))


def relisting_price_change(spark: SparkSession, tables: str) -> DataFrame:
    """Whether relisted properties come back cheaper: prices of neighbouring ids of each relisting group."""
    return graph.relisting_price_change(relisting_groups(spark, tables), flat_raw(spark, tables))
