"""What changed in a listing from one detail document to the next, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions import json as js
from propwatch.operators import leaves

ID = "propertyDetails_id"
# Fields that are written into documents when they are stored.
STAMPED = ("propertyId", "searchCity", "searchRadius", "searchDate")
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_TEXT = r'"(?:[^"\\]|\\.)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*"


def document_fields(docs: DataFrame, body: str = "body") -> DataFrame:
    """(id, doc_name, search_date, fields) of each document that is one JSON object with an integer id.

    ``fields`` holds every value except non-empty objects as JSON text, by its path; lists stay whole. Of a repeated
    key the last value counts."""
    spark = docs.sparkSession
    before = spark.conf.get(DUPLICATE_KEYS, None)
    spark.conf.set(DUPLICATE_KEYS, "true")
    try:                                                # documents are parsed in here, not later
        parsed = docs.select("doc_name", "search_date", js.parse_object(F.col(body)).alias("fields"))
        own = parsed.withColumn(ID, js.typed_value(F.col("fields"), js.DOCUMENT_SCHEMA["propertyDetails"].dataType["id"].dataType,
                                                   "$.propertyDetails.id"))
        found = leaves.unfolded(own, "fields", keep=lambda value, held: F.to_json(value)).where(F.col(ID).isNotNull())
    finally:
        spark.conf.unset(DUPLICATE_KEYS) if before is None else spark.conf.set(DUPLICATE_KEYS, before)
    stamped = f"^/propertyDetails/({'|'.join(STAMPED)})(/|$)"
    return found.withColumn("fields", F.map_from_entries(F.filter("fields", lambda e: ~e["name"].rlike(stamped))))


def same_json(a: Column, b: Column) -> Column:
    """Whether two JSON texts, keys in the same order, mean the same: numbers compare by value."""
    shape = lambda t: F.regexp_replace(t, f"({_TEXT})|{_NUMBER}", "$1#")
    numbers = lambda t: F.regexp_extract_all(F.regexp_replace(t, _TEXT, ""), F.lit(_NUMBER), 0)
    exact = lambda x: x.try_cast("decimal(38,12)")
    equal = lambda x, y: (x == y) | F.coalesce(exact(x) == exact(y), x.try_cast("double") == y.try_cast("double"))
    return (a == b) | ((shape(a) == shape(b)) & F.forall(F.zip_with(numbers(a), numbers(b), equal), lambda same: same))


def listing_field_changes(fields: DataFrame) -> DataFrame:
    """One row per document and path whose value differs from that in the listing's previous document, or which only one
    of them has. ``fields`` are those of :func:`document_fields`."""
    order = Window.partitionBy(ID).orderBy("search_date", "doc_name")
    pairs = fields.withColumn("before", F.lag("fields").over(order)).where(F.col("before").isNotNull())
    both = F.map_zip_with("before", "fields", lambda path, old, new: F.struct(old.alias("old_value"), new.alias("new_value")))
    changed = F.filter(F.map_entries(both), lambda e: ~e["value"]["old_value"].eqNullSafe(e["value"]["new_value"]))
    rows = pairs.select(ID, "doc_name", "search_date", F.explode(changed).alias("e")).select(
        ID, "doc_name", "search_date", F.col("e.key").alias("path"), "e.value.*")
    return rows.where(~F.coalesce(same_json(F.col("old_value"), F.col("new_value")), F.lit(False)))
