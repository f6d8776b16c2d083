"""Jobs that follow the market over time and across places."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.operators import changes, documents, levels, nearby, relisted, trends
from propwatch.operators.keys import latest_per_key
from propwatch.plans import analysis
from propwatch.plans.common import matching_paths, out_dir
from propwatch.plans.discovery import scanned_pages
from propwatch.plans.loading import flat_raw
from propwatch.sources.tables import read_table


def nearby_price_comparison(spark: SparkSession, tables: str, radius_km: float = 5.0) -> DataFrame:
    """Each listing's price per square metre beside the median of the listings around it, across search cities."""
    return nearby.nearby_price_comparison(analysis.serving(spark, tables), radius_km)


def noted(spark: SparkSession, path: str) -> set[str]:
    """Lines that earlier runs have left under ``path`` (see :func:`note`)."""
    done = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{path}/*/_SUCCESS")]
    return {r[0] for r in spark.read.text(done).collect()} if done else set()


def note(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Leave lines for later runs, after the work that they stand for."""
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{path}/{uuid.uuid4().hex}")


def market_panel(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every listing on every crawl day with its page price and its details as known on that day.

    The panel in ``out`` is partitioned by search date. Only days that it lacks are added, so that what was known
    on an earlier day stays as it was."""
    out = out_dir(spark, "market_panel", out)
    scraped, done = analysis.all_scraped(spark, tables), noted(spark, f"{out}/days")
    new = scraped.where(~F.col("search_date").cast("string").isin(list(done))) if done else scraped
    panel = trends.market_panel(new, trends.dated_states(flat_raw(spark, tables), analysis.current_rows(spark, tables))).checkpoint()
    days = [str(r[0]) for r in panel.select("search_date").distinct().collect()]
    if days:
        # A day that an interrupted run has begun is replaced.
        panel.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("search_date").parquet(f"{out}/panel")
        note(spark, f"{out}/days", days)
    return spark.read.schema(panel.schema).parquet(f"{out}/panel").select(*panel.columns) if done or days else panel


def time_to_delisting(spark: SparkSession, tables: str) -> DataFrame:
    """How long listings stay on the portal, per city, with those still online counted as not yet finished."""
    return trends.time_to_delisting(analysis.days_on_market(spark, tables), scanned_pages(spark, tables))


def asking_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """How asking prices of like properties move from date to date."""
    return trends.asking_price_index(flat_raw(spark, tables), analysis.relisting_groups(spark, tables))


def update_price_summaries(spark: SparkSession, tables: str, out: str) -> str:
    """Bring the daily price summaries in ``out`` up to date; returns their folder.

    Only days with documents uploaded since the last run are summarised anew."""
    path, raw = f"{out}/daily_prices", read_table(spark, tables, "raw_documents", spread_text=False)
    seen = max(noted(spark, f"{out}/uploads"), default="")
    late = raw.where(F.col("uploaded_at").cast("string") > seen).groupBy("search_date").agg(F.max("uploaded_at").cast("string").alias("upto")).collect()
    if late:
        days = [r["search_date"] for r in late]
        summaries = levels.daily_price_summaries(flat_raw(spark, tables, dates=days))
        # A row without prices for each day replaces what a day held that has none left.
        empty = spark.createDataFrame([(d,) for d in days], "search_date date")
        (summaries.unionByName(empty, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("search_date").parquet(path))
        note(spark, f"{out}/uploads", [max(r["upto"] for r in late)])
    return path


def price_levels_by_place(spark: SparkSession, tables: str, date_from: dt.date = dt.date(2026, 4, 3), date_to: dt.date = dt.date(2026, 4, 10),
                          out: str | None = None) -> DataFrame:
    """Prices per square metre over a period for the whole market and by city, postal code and locality.

    The answer comes from daily summaries, which are kept in ``out``."""
    path = update_price_summaries(spark, tables, out_dir(spark, "price_levels_by_place", out))
    days = spark.read.parquet(path).where(F.col("search_date").between(date_from, date_to) & F.col("prices").isNotNull())
    return levels.price_levels_by_place(days)


def listing_field_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every field that changed in a listing from one detail document to the next, with both values."""
    return changes.listing_field_changes(changes.document_fields(documents.latest_uploads(read_table(spark, tables, "raw_documents"))))


def relisted_properties(spark: SparkSession, tables: str) -> DataFrame:
    """Listings that offer the same property as an earlier id, by place and size or by description."""
    latest = latest_per_key(flat_raw(spark, tables).where("propertyDetails_id is not null"), ["propertyDetails_id"],
                            [F.desc("search_date"), F.desc("doc_name")])
    return relisted.relisted_properties(latest)
