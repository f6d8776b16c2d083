"""The market over time: the state of every listing on every crawl day, time to delisting, and a price index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.session import shared_dir

STATE = {"living_area": "double", "rooms": "double", "property_type": "string"}


def dated_states(flat: DataFrame, current: DataFrame) -> DataFrame:
    """(id, state_date, rank, doc_name, state columns) of each listing: its documents, and its row of the stored table.

    Of states of one date, documents rank above the stored row, and later names above earlier ones."""
    names = {"living_area": "propertyDetails_livingArea", "rooms": "propertyDetails_numberOfRooms", "property_type": "propertyDetails_propertyType"}
    own = lambda df, date, rank, name, columns: df.where(F.col("propertyDetails_id").isNotNull() & F.col(date).isNotNull()).select(
        tx.plain_integer_text(F.col("propertyDetails_id")).alias("id"), F.col(date).alias("state_date"), F.lit(rank).alias("rank"),
        name.alias("doc_name"), *[F.col(columns[c]).cast(t).alias(c) for c, t in STATE.items()])
    return own(flat, "search_date", 1, F.col("doc_name"), names).unionByName(
        own(current, "search_date", 0, F.lit(None).cast("string"), {c: c for c in STATE}))


def market_panel(scraped: DataFrame, states: DataFrame) -> DataFrame:
    """Every scraped listing with its page price and the latest of its ``states`` dated on or before that day.

    States and days of a listing are sorted into one line, along which the last state is carried on: one pass for all
    days, whatever their number."""
    state = F.struct("state_date", *STATE)
    days = scraped.select("id", F.col("search_date").alias("on"), F.lit(2).alias("rank"), F.lit(None).cast("string").alias("doc_name"),
                          "city", F.col("last_normalized_price").try_cast("bigint").alias("page_price"))
    line = days.unionByName(states.select("id", F.col("state_date").alias("on"), "rank", "doc_name", state.alias("state")), allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy("on", "rank", F.col("doc_name").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("state", F.last("state", ignorenulls=True).over(order)).where("rank = 2")
    return known.select(F.col("on").alias("search_date"), "id", "city", "page_price", "state.*", F.when(
        F.col("state.living_area") > 0, F.col("page_price") / F.col("state.living_area")).alias("page_price_per_m2"))


def time_to_delisting(spells: DataFrame, pages: DataFrame) -> DataFrame:
    """Per city and number of days, the share of listings still online after them (Kaplan-Meier estimate).

    ``spells`` holds each listing's city, last_seen and span_days. Listings seen on the last day on which their city
    was crawled are still online: they count as long as they have been watched, but not as gone."""
    last = pages.groupBy("city").agg(F.max("search_date").alias("last_crawl"))
    counts = spells.join(last, "city").groupBy("city", F.col("span_days").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_seen") < F.col("last_crawl")).alias("n_gone"))
    by_days = Window.partitionBy("city").orderBy("days")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("n_gone") / F.col("n_at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("share_online", stay).where("n_gone > 0").select("city", "days", "n_at_risk", "n_gone", "share_online")


def asking_price_index(flat: DataFrame, groups: DataFrame) -> DataFrame:
    """(search_date, n_docs, price_index) from properties for sale that are priced on several dates; the first date has 100.

    Log prices are explained by an effect of the property (all ids of a relisting group are one) and one of the date.
    Taking off each property's mean leaves equations between dates only. Every task adds up those of its properties,
    so that only a table of dates by dates reaches the driver. Dates that no chain of properties links to the first have
    no index."""
    spark = flat.sparkSession
    shared_dir(spark)
    own = flat.where("propertyDetails_id is not null and propertyDetails_offerType = 'buy' and propertyDetails_normalizedPrice > 0")
    priced = own.join(groups.select("propertyDetails_id", "group_id"), "propertyDetails_id", "left").groupBy(
        F.coalesce("group_id", "propertyDetails_id").alias("property"), "search_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.log("propertyDetails_normalizedPrice")).alias("y")).checkpoint()
    counts = priced.groupBy("search_date").agg(F.sum("n").alias("n")).orderBy("search_date").collect()
    if not counts:
        return spark.createDataFrame([], "search_date date, n_docs bigint, price_index double")
    dates = [r["search_date"] for r in counts]
    first, size = dates[0], len(dates)
    lines = priced.groupBy("property").agg(F.array_sort(F.collect_list(F.struct(
        F.datediff("search_date", F.lit(first)).alias("day"), "n", "y"))).alias("own")).where("size(own) > 1")
    days = np.array([(d - first).days for d in dates])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros((size, size + 1))              # the last column is the right-hand side
        for b in batches:
            for prices in b.column(0):
                day, n, y = (prices.values.field(i).to_numpy() for i in range(3))
                at, n = np.searchsorted(days, day), n.astype(float)
                left[np.ix_(at, at)] -= np.outer(n, n) / n.sum()
                left[at, at] += n
                left[at, size] += y - n * y.sum() / n.sum()
        row, column = np.nonzero(left)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(left[row, column])], ["row", "col", "value"])

    matrix = np.zeros((size, size + 1))
    for r in lines.select("own").mapInArrow(equations, "row bigint, col bigint, value double").groupBy("row", "col").agg(F.sum("value")).collect():
        matrix[r[0], r[1]] = r[2]
    linked = np.zeros(size, bool)
    linked[0] = True
    while (reached := linked | (np.abs(matrix[:, :size][linked]) > 0).any(axis=0)).sum() > linked.sum():
        linked = reached
    free = np.flatnonzero(linked)[1:]
    effect = np.zeros(size)
    effect[free] = np.linalg.solve(matrix[np.ix_(free, free)], matrix[free, size])
    return spark.createDataFrame([(d, r["n"], 100 * float(np.exp(e)) if known else None) for d, r, e, known in zip(dates, counts, effect, linked)],
                                 "search_date date, n_docs bigint, price_index double")
