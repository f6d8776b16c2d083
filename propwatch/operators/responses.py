"""Detail fetches: outcome per request, body validation, joining and stamping.

The fetcher itself runs outside Spark; these operators work on the table of its
attempts.  Bodies are parsed once into VARIANT values; the four search-context
fields are written into ``propertyDetails`` through a ``map<string,variant>``
view of the object, so every other field, NULLs included, survives unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.functions import json as js
from propwatch.functions import text as tx

STAMPED_FIELDS = ("propertyId", "searchCity", "searchRadius", "searchDate")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per (id, run_date): 'ok' when attempt 1 is below 400, 'ok_after_retry' when
    attempt 1 is a 503 and attempt 2 is below 400, else 'failed'.

    Within an attempt the latest ``fetched_at`` (then highest ``response_id``) counts,
    so exact repeats collapse.  ``max_by`` aggregates partially map-side.
    """
    def attempt(n: int) -> Column:
        order = F.when(F.col("attempt") == n, F.struct("fetched_at", "response_id"))
        return F.max_by(F.struct("status_code", "body"), order)

    g = responses.groupBy("id", "run_date").agg(attempt(1).alias("a1"), attempt(2).alias("a2"))
    s1, s2 = F.col("a1.status_code"), F.col("a2.status_code")
    outcome = (F.when(s1 < 400, "ok")
               .when((s1 == 503) & (s2 < 400), "ok_after_retry")
               .otherwise("failed"))
    body = (F.when(F.col("outcome") == "ok", F.col("a1.body"))
            .when(F.col("outcome") == "ok_after_retry", F.col("a2.body")))
    return (g.withColumn("outcome", outcome)
            .select("id", "run_date", "outcome", s1.alias("status_1"), s2.alias("status_2"),
                    body.alias("body")))


def accepted_bodies(outcomes: DataFrame) -> DataFrame:
    """Validate bodies: 'fetch_failed', 'unparsable' (not exactly one JSON object) or
    'no_property_details' (absent, NULL or not an object); accepted when no reason."""
    v = F.col("__v")
    reason = (F.when(F.col("outcome") == "failed", "fetch_failed")
              .when(v.isNull(), "unparsable")
              .when(~js.is_object(v, "$.propertyDetails"), "no_property_details"))
    parsed = outcomes.withColumn("__v", F.when(F.col("outcome") != "failed", js.parse_object(F.col("body"))))
    return (parsed.withColumn("reason", reason)
            .select("id", "run_date", "outcome", F.col("reason").isNull().alias("accepted"),
                    "reason", "body"))


def attach_details(changes: DataFrame, accepted: DataFrame, run_date: dt.date) -> DataFrame:
    """Changed listings joined to their accepted body of ``run_date``."""
    ok = (accepted.where(F.col("accepted") & (F.col("run_date") == F.lit(run_date)))
          .select("id", "outcome", "body"))
    return (changes.join(ok, "id")
            .select("id", "city", "radius", "last_normalized_price", "outcome", "body"))


def stamp_document(body: Column, listing_id: Column, city: Column, radius: Column,
                   date_text: Column, parsed: Column | None = None) -> Column:
    """The body as JSON text with the four search-context fields set in propertyDetails.

    ``parsed`` may pass the body already parsed as a VARIANT.
    """
    v = F.try_parse_json(body) if parsed is None else parsed
    doc = F.try_variant_get(v, "$", "map<string,variant>")
    details = F.try_variant_get(v, "$.propertyDetails", "map<string,variant>")
    stamps = F.create_map(
        F.lit("propertyId"), listing_id.cast("variant"),
        F.lit("searchCity"), city.cast("variant"),
        F.lit("searchRadius"), radius.cast("variant"),
        F.lit("searchDate"), date_text.cast("variant"))
    stamped = F.map_concat(F.map_filter(details, lambda k, _: ~k.isin(*STAMPED_FIELDS)), stamps)
    out = F.map_concat(F.map_filter(doc, lambda k, _: k != "propertyDetails"),
                       F.create_map(F.lit("propertyDetails"), F.to_variant_object(stamped)))
    return F.to_json(F.to_variant_object(out))


def stamp_search_context(attached: DataFrame, run_date: dt.date) -> DataFrame:
    """Attached rows with the stamped document and the four stamped values."""
    date_text = tx.date_stamp(F.lit(run_date).cast("date"))
    return attached.select(
        "id", F.col("city").alias("search_city"), F.col("radius").alias("search_radius"),
        date_text.alias("search_date_text"),
        stamp_document(F.col("body"), F.col("id"), F.col("city"), F.col("radius"), date_text).alias("document"))


def detail_documents(attached: DataFrame, run_date: dt.date) -> DataFrame:
    """Named raw-zone documents for attached rows: ``{id}_{yyMMdd}_{city}_{radius}km.gz``."""
    d = F.lit(run_date).cast("date")
    v = F.col("__v")
    price = js.typed_value(v, T.LongType(), "$.propertyDetails.normalizedPrice")
    return attached.withColumn("__v", F.try_parse_json(F.col("body"))).select(
        tx.detail_file_name(F.col("id"), d, F.col("city"), F.col("radius")).alias("doc_name"),
        d.alias("search_date"), "id", "city", "radius", price.alias("normalized_price"),
        stamp_document(F.col("body"), F.col("id"), F.col("city"), F.col("radius"),
                       tx.date_stamp(d), parsed=v).alias("document"))


def fetch_failure_summary(outcomes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per run: requested, ok, retried, failed (by cause) and unusable bodies."""
    o = outcomes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "ok_after_retry").alias("n_ok_after_retry"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
        F.count_if(F.col("status_1") == 404).alias("n_not_found"),
        F.count_if((F.col("outcome") == "failed") & (F.col("status_1") == 503)).alias("n_retry_failed"))
    b = accepted.groupBy("run_date").agg(
        F.count_if(F.col("reason") == "unparsable").alias("n_unparsable"),
        F.count_if(F.col("reason") == "no_property_details").alias("n_no_property_details"))
    return o.join(b, "run_date", "left").fillna(0, ["n_unparsable", "n_no_property_details"])


def retry_queue(changes: DataFrame, attached: DataFrame, accepted: DataFrame,
                run_date: dt.date) -> DataFrame:
    """Changed listings without an attached body, with the reason to ask again."""
    todo = changes.join(attached.select("id"), "id", "left_anti")
    why = accepted.where(F.col("run_date") == F.lit(run_date)).select("id", "reason")
    return (todo.join(why, "id", "left")
            .select("id", "city", "radius", "last_normalized_price",
                    F.coalesce("reason", F.lit("not_requested")).alias("reason")))


def page_vs_detail_price_gap(attached: DataFrame) -> DataFrame:
    """Attached listings whose page price and API price differ (NULLs compare equal)."""
    page = F.when(F.col("last_normalized_price") != "", F.col("last_normalized_price").try_cast("bigint"))
    api = js.typed_value(F.try_parse_json(F.col("body")), T.LongType(), "$.propertyDetails.normalizedPrice")
    return (attached.select("id", "city", page.alias("page_price"), api.alias("api_price"))
            .where(~F.col("page_price").eqNullSafe(F.col("api_price")))
            .withColumn("gap", F.col("api_price") - F.col("page_price")))
