"""Detail documents: latest upload per name, typed parsing, flattening and schema drift.

Flattening walks the schema on the driver (schema only, no data) and emits one
``select``, so Catalyst sees a single projection and prunes nested fields that
later steps never read.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.functions import json as js
from propwatch.operators import leaves
from propwatch.operators.keys import latest_per_key

log = logging.getLogger("propwatch")

BULKY_COLUMNS = (
    "propertyDetails_images",
    "propertyDetails_pdfs",
    "propertyDetails_commuteTimes_defaultPois_transportations",
    "viewData_viewDataWeb_webView_structuredData",
)
TRANSIT_COLUMN = "propertyDetails_commuteTimes_defaultPois_transportations"


def latest_uploads(raw: DataFrame) -> DataFrame:
    """The raw zone after all publish runs: per doc_name the upload with the latest uploaded_at."""
    return latest_per_key(raw, ["doc_name"], [F.col("uploaded_at").desc()]).select(
        "doc_name", "search_date", "uploaded_at", "body")


def parse_documents(df: DataFrame, body_col: str = "body",
                    schema: T.StructType = js.DOCUMENT_SCHEMA, keep: Sequence[str] = ("doc_name",)) -> DataFrame:
    """Read each body with ``schema``: one struct column per top-level field.

    A value of another JSON kind, or a fraction in an integer field, reads as NULL.
    """
    v = F.try_parse_json(F.col(body_col))
    parsed = df.select(*keep, v.alias("__v"))
    return parsed.select(*keep, *[js.typed_value(F.col("__v"), f.dataType, js.key_path(f.name)).alias(f.name)
                                  for f in schema.fields])


PLAIN_TYPES = {("integer",): T.LongType(), ("number",): T.DoubleType(), ("integer", "number"): T.DoubleType(),
               ("string",): T.StringType(), ("boolean",): T.BooleanType()}


def schema_with_new_fields(raw: DataFrame, most: int = 1000) -> T.StructType:
    """The document schema and, after its own fields, the plain ones of ``propertyDetails`` that it lacks.

    A field's type follows from all values it takes. Objects, lists and fields of mixed kinds need a schema
    written by hand; they are logged. More than ``most`` new fields are an error: then keys hold data."""
    known = js.DOCUMENT_SCHEMA["propertyDetails"].dataType
    details = F.try_variant_get(js.parse_object(F.col("body")), "$.propertyDetails", "map<string,variant>")
    fields = (raw.select(F.explode(details).alias("name", "value"))
              .where(~F.lower("name").isin([n.lower() for n in known.names]))
              .select("name", js.kind_name(F.col("value")).alias("kind")).where("kind <> 'null'")
              .groupBy("name").agg(F.array_sort(F.collect_set("kind")).alias("kinds")).limit(most + 1).collect())
    if len(fields) > most:
        raise ValueError(f"documents have more than {most} fields outside the schema")
    kinds = {r["name"]: tuple(r["kinds"]) for r in sorted(fields)}
    if left := [n for n, k in kinds.items() if k not in PLAIN_TYPES]:
        log.warning("new fields that are not plain values: %s", ", ".join(left))
    added = [T.StructField(n, PLAIN_TYPES[k]) for n, k in kinds.items() if k in PLAIN_TYPES]
    return T.StructType([T.StructField(f.name, T.StructType(known.fields + added)) if f.name == "propertyDetails" else f
                         for f in js.DOCUMENT_SCHEMA.fields])


def column_name(parent: Column, key: Column) -> Column:
    """The keys from the top joined with ``_``, a dot in a key becoming ``_``."""
    return F.concat_ws("_", F.nullif(parent, F.lit("")), F.replace(key, F.lit("."), F.lit("_")))


def with_unknown_fields(flat: DataFrame, known: Sequence[str], body: str = "body", most: int = 2000) -> DataFrame:
    """``flat`` with its ``body`` replaced by a VARIANT column for each field in it that is not among ``known``.

    The fields are found in all documents, so one that a single document holds counts like any other.
    Two fields of a document that come to the same name are an error, as are more than ``most`` new
    columns: then keys hold data."""
    all_fields = leaves.unfolded(flat.withColumn(body, F.try_parse_json(F.col(body))), body, column_name).withColumn(
        body, F.filter(body, lambda e: (e["name"] != "") & ~js.kind_name(e["value"]).isin("null", "object")))
    names = F.transform(body, lambda e: F.lower(e["name"]))
    all_fields = all_fields.withColumn("__twice", F.when(F.size(names) > F.size(F.array_distinct(names)), names))
    rows = all_fields.withColumn(body, F.filter(body, lambda e: ~F.lower(e["name"]).isin([k.lower() for k in known]))).checkpoint()
    if twice := rows.where(F.col("__twice").isNotNull()).select("doc_name", "__twice").first():
        again = sorted({n for n in twice["__twice"] if twice["__twice"].count(n) > 1})
        raise ValueError(f"document {twice['doc_name']} has several fields for column {', '.join(again)}")
    found = sorted(r[0] for r in rows.select(F.explode(F.transform(body, lambda e: e["name"]))).distinct().limit(most + 1).collect())
    if len(found) > most:
        raise ValueError(f"documents have more than {most} fields that the table lacks")
    if len({n.lower() for n in found}) < len(found):
        raise ValueError("documents have fields whose names differ only in case: " + ", ".join(
            n for n in found if [m.lower() for m in found].count(n.lower()) > 1))
    value = F.map_from_entries(F.col(body))
    return rows.select(*[c for c in flat.columns if c != body], *[F.try_element_at(value, F.lit(n)).alias(n) for n in found])


def flatten_plan(schema: T.StructType, sep: str = "_") -> list[Column]:
    """Columns that replace, again and again, the first struct column by its children
    (named ``parent + sep + child``, dots in a child name becoming ``sep``) appended
    at the end, until no struct is left.  Arrays stay whole.
    """
    cols: list[tuple[str, Column, T.DataType]] = [(f.name, F.col(f"`{f.name}`"), f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, c in enumerate(cols) if isinstance(c[2], T.StructType)), None)
        if idx is None:
            break
        name, expr, dtype = cols.pop(idx)
        for f in dtype.fields:
            cols.append((name + sep + f.name.replace(".", sep), expr.getField(f.name), f.dataType))
    seen: dict[str, str] = {}
    for name, _, _ in cols:
        low = name.lower()
        if low in seen:
            raise ValueError(f"flattened column {name!r} collides with {seen[low]!r}")
        seen[low] = name
    return [expr.alias(name) for name, expr, _ in cols]


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every struct becomes ``parent_child`` columns; arrays stay; row count unchanged."""
    return df.select(*flatten_plan(df.schema, sep))


def drop_bulky_columns(df: DataFrame, names: Sequence[str] = BULKY_COLUMNS) -> DataFrame:
    """Drop the bulky flattened columns; absent names are ignored."""
    return df.drop(*names)


def flat_documents(raw: DataFrame, schema: T.StructType = js.DOCUMENT_SCHEMA, keep: Sequence[str] = ("doc_name",)) -> DataFrame:
    """Typed and flattened documents, of each name the latest upload.

    Fields are read before the latest is chosen: only those that a query uses are shuffled then, not whole bodies."""
    uploads = parse_documents(raw, schema=schema, keep=("doc_name", "uploaded_at", *[c for c in keep if c not in ("doc_name", "uploaded_at")]))
    flat = latest_per_key(flatten_structs(uploads), ["doc_name"], [F.col("uploaded_at").desc()])
    return flat.select(*keep, *[f"`{c}`" for c in flat.columns if c not in uploads.columns])


def flatten_explode(flat: DataFrame, array_col: str = TRANSIT_COLUMN) -> DataFrame:
    """One row per element of the transit list (pos 0-based); a document with an empty
    or NULL list keeps one row with NULL element columns."""
    e = flat.select("doc_name", "propertyDetails_id", F.posexplode_outer(array_col).alias("pos", "t"))
    return e.select("doc_name", "propertyDetails_id", "pos",
                    F.col("t.minutes").alias("transit_minutes"), F.col("t.name").alias("transit_name"),
                    F.col("t.transportType").alias("transit_type"))


def detail_document_scan(raw: DataFrame) -> DataFrame:
    """Every upload as a typed row; unreadable bodies stay visible with parsed = false."""
    v = js.parse_object(F.col("body"))
    pd = js.DOCUMENT_SCHEMA["propertyDetails"].dataType
    got = raw.select("doc_name", "uploaded_at", v.alias("__v"))
    return got.select(
        "doc_name", "uploaded_at", F.col("__v").isNotNull().alias("parsed"),
        js.typed_value(F.col("__v"), pd["id"].dataType, "$.propertyDetails.id").alias("listing_id"),
        js.typed_value(F.col("__v"), T.StringType(), "$.propertyDetails.propertyId").alias("property_id"),
        js.typed_value(F.col("__v"), pd["normalizedPrice"].dataType,
                       "$.propertyDetails.normalizedPrice").alias("normalized_price"),
        js.typed_value(F.col("__v"), T.DoubleType(), "$.propertyDetails.livingArea").alias("living_area"),
        F.when(F.col("__v").isNotNull(), js.is_object(F.col("__v"), "$.viewData")).alias("has_view"))


def drift_path(parent: Column, key: Column) -> Column:
    """The keys from the top joined with ``/``, the elements of a list all being ``[]``."""
    return F.concat_ws("/", F.nullif(parent, F.lit("")), F.coalesce(key, F.lit("[]")))


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Per (path, kind): uploads showing it and the first and last search_date.

    Each upload names a path and kind once, so that one aggregation, partial in every task, counts them."""
    parsed = raw.select("search_date", js.parse_object(F.col("body")).alias("v"))
    seen = leaves.unfolded(parsed, "v", drift_path, lists=True, inner=True, keep=leaves.kind)
    # Texts are told apart by hashing, structs one by one.
    kinds = F.array_distinct(F.transform(F.filter("v", lambda e: e["name"] != ""), lambda e: F.concat(e["value"], F.lit(":"), e["name"])))
    each = seen.select("search_date", F.explode(kinds).alias("k")).groupBy("k").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min("search_date").alias("first_date"), F.max("search_date").alias("last_date"))
    kind = F.substring_index("k", ":", 1)
    return each.select(F.col("k").substr(F.length(kind) + 2, F.length("k")).alias("path"), kind.alias("kind"), "n_docs", "first_date", "last_date")
