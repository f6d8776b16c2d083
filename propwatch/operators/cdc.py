"""Change detection: which scraped listings are new or re-priced against the stored table.

The design compares fingerprints ``<id>-<price>`` with a left anti join: a scraped
row survives unless the table holds the same id with the same (non-NULL) price.
The stored side is projected to two columns before the join, so the table scan
reads only ``propertyDetails_id`` and ``propertyDetails_normalizedPrice``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.functions import text as tx

ID = "propertyDetails_id"
PRICE = "propertyDetails_normalizedPrice"
CHANGE_COLUMNS = ["id", "fingerprint", "city", "radius", "last_normalized_price"]


def stored_fingerprints(store: DataFrame) -> DataFrame:
    """Distinct (id, fingerprint) pairs of the table; a NULL price gives a NULL fingerprint."""
    fp = tx.fingerprint(tx.plain_integer_text(F.col(ID)), tx.plain_integer_text(F.col(PRICE)))
    return store.where(F.col(ID).isNotNull()).select(ID, fp.alias("fingerprint")).distinct()


def stored_for_scraped(fingerprints: DataFrame, scraped: DataFrame) -> DataFrame:
    """Stored fingerprints of ids that were scraped (semi join instead of an id list)."""
    ids = scraped.select(F.col("id").alias("__id"))
    return (fingerprints.join(ids, tx.plain_integer_text(F.col(ID)) == F.col("__id"), "left_semi")
            .select(ID, "fingerprint"))


def stored_prices(store: DataFrame) -> DataFrame:
    """Distinct (id text, price text) of stored rows that can match a scraped listing.

    Deduplicating first (partially, map-side) keeps repeated stored rows of one id
    from becoming a hot key on the join's build side.
    """
    return (store.where(F.col(ID).isNotNull() & F.col(PRICE).isNotNull())
            .select(tx.plain_integer_text(F.col(ID)).alias("__sid"),
                    tx.plain_integer_text(F.col(PRICE)).alias("__sprice")).distinct())


def new_or_changed(scraped: DataFrame, store: DataFrame | None) -> DataFrame:
    """Scraped rows with no stored row of the same id and an equal price (anti join).

    With no stored table every scraped row is new.
    """
    if store is None:
        return scraped.select(*CHANGE_COLUMNS)
    s = stored_prices(store)
    cond = (F.col("id") == F.col("__sid")) & (F.col("last_normalized_price") == F.col("__sprice"))
    return scraped.join(s, cond, "left_anti").select(*CHANGE_COLUMNS)


def new_or_changed_by_id(scraped: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """The id-joined comparison: one row per stored fingerprint of the id that is NULL
    or differs, and one row for ids the table does not hold."""
    right = fingerprints.select(tx.plain_integer_text(F.col(ID)).alias("__sid"),
                                F.col("fingerprint").alias("stored_fingerprint"),
                                F.lit(True).alias("__paired"))
    j = scraped.join(right, F.col("id") == F.col("__sid"), "left")
    keep = (F.col("__paired").isNull() | F.col("stored_fingerprint").isNull()
            | (F.col("stored_fingerprint") != F.col("fingerprint")))
    return j.where(keep).select(*CHANGE_COLUMNS, "stored_fingerprint")


def changed_id_list(changes: DataFrame) -> DataFrame:
    """Per search, the count of changes and all changed ids sorted and joined with ', '."""
    return (changes.groupBy("city", "radius")
            .agg(F.count(F.lit(1)).alias("n_changed"),
                 F.array_join(F.array_sort(F.collect_list("id")), ", ").alias("id_list")))


def detail_requests(changes: DataFrame, endpoint: str, run_date: dt.date) -> DataFrame:
    """One request per changed listing, addressed at ``endpoint + id``."""
    return changes.select("id", F.concat(F.lit(endpoint), F.col("id")).alias("url"),
                          "city", "radius", "last_normalized_price",
                          F.lit(run_date).cast("date").alias("run_date"))
