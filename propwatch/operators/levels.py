"""Price levels by place for any period, from daily summaries.

A day's summary holds, for every locality and offer type, a sketch of its prices per square metre. Sketches of
several days and places merge into one, so that a period at any level of place is answered without the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.functions import text as tx

PLACES = ["city", "postal_code", "locality"]
LEVELS = {"all": 0, "city": 1, "postal_code": 2, "locality": 3}
SKETCH_SIZE = 1600     # keeps ranks within 0.2 % of the number of values; fewer values than that are exact


def daily_price_summaries(flat: DataFrame) -> DataFrame:
    """(search_date, city, postal_code, locality, offer_type, prices) with one sketch of prices per square metre each."""
    value = F.col("propertyDetails_normalizedPrice") / F.col("propertyDetails_livingArea")
    rows = flat.where("propertyDetails_normalizedPrice > 0 and propertyDetails_livingArea > 0").select(
        "search_date", F.col("propertyDetails_searchCity").alias("city"), F.col("propertyDetails_address_postalCode").alias("postal_code"),
        F.lower(tx.collapse_spaces(F.col("propertyDetails_address_locality"))).alias("locality"),
        F.col("propertyDetails_offerType").alias("offer_type"), value.alias("value"))
    return rows.groupBy("search_date", *PLACES, "offer_type").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("prices"))


def price_levels_by_place(summaries: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per level, place and offer type the number of prices and their quantiles, over all days of ``summaries``.

    Levels build on each other: each place's sketch is merged from those one level below."""
    merged = F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices")
    found, below = None, summaries.select(*PLACES, "offer_type", "prices")
    for level, n in reversed(LEVELS.items()):
        below = below.groupBy(*PLACES[:n], "offer_type").agg(merged)
        rows = below.select(F.lit(level).alias("level"), *[(F.col(p) if i < n else F.lit(None).cast("string")).alias(p) for i, p in enumerate(PLACES)],
                            "offer_type", "prices")
        found = rows if found is None else found.unionByName(rows)
    return found.select("level", *PLACES, "offer_type", F.kll_sketch_get_n_double("prices").alias("n"), *[
        F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(f"q{round(100 * q)}") for q in quantiles])
