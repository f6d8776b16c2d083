"""JSON helpers built on Spark's VARIANT type.

Detail bodies are parsed once with ``try_parse_json``; fields are then read with a
strict kind check, so a value of another JSON kind (a number where text is expected,
text where a number is expected, a fraction in an integer field) reads as NULL
instead of being coerced.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant types of numbers written without '.', 'e' or 'E'.  A number written with a
# fraction part becomes DECIMAL even when the fraction is zero ("1000.0" -> DECIMAL(4,0)).
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The detail document as the property table expects it; field order is the order
# JSON schema inference produces (sorted by name), which fixes the flattened column order.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("propertyDetails", T.StructType([
        T.StructField("address", T.StructType([
            T.StructField("locality", T.StringType()),
            T.StructField("postalCode", T.StringType()),
            T.StructField("street", T.StringType()),
        ])),
        T.StructField("commuteTimes", T.StructType([
            T.StructField("defaultPois", T.StructType([
                T.StructField("transportations", T.ArrayType(T.StructType([
                    T.StructField("minutes", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("transportType", T.StringType()),
                ]))),
            ])),
        ])),
        T.StructField("description", T.StringType()),
        T.StructField("energy.label", T.StringType()),
        T.StructField("floorLevel", T.LongType()),
        T.StructField("geoCoordinates", T.StructType([
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ])),
        T.StructField("id", T.LongType()),
        T.StructField("images", T.ArrayType(T.StructType([
            T.StructField("height", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("width", T.LongType()),
        ]))),
        T.StructField("lastUpdated", T.StringType()),
        T.StructField("livingArea", T.DoubleType()),
        T.StructField("normalizedPrice", T.LongType()),
        T.StructField("numberOfRooms", T.DoubleType()),
        T.StructField("offerType", T.StringType()),
        T.StructField("pdfs", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
        T.StructField("propertyId", T.StringType()),
        T.StructField("propertyType", T.StringType()),
        T.StructField("searchCity", T.StringType()),
        T.StructField("searchDate", T.StringType()),
        T.StructField("searchRadius", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("yearBuilt", T.LongType()),
    ])),
    T.StructField("viewData", T.StructType([
        T.StructField("viewDataWeb", T.StructType([
            T.StructField("webView", T.StructType([
                T.StructField("structuredData", T.StringType()),
                T.StructField("title", T.StringType()),
            ])),
        ])),
    ])),
])


def parse_object(body: Column) -> Column:
    """Parse text as a VARIANT holding exactly one JSON object; NULL otherwise.

    ``try_parse_json`` ignores text after the first value. Inside a list and inside an object such text
    is an error, except for a further list element in the one and a further field in the other.
    """
    v = F.try_parse_json(body)
    is_obj = F.substring_index(F.schema_of_variant(v), "<", 1) == "OBJECT"
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    return F.when(v.isNotNull() & is_obj & alone, v)


def key_path(*keys: str) -> str:
    """A variant path from object keys; keys with dots or quotes use bracket form."""
    out = "$"
    for k in keys:
        if k.replace("_", "a").isalnum():
            out += "." + k
        else:
            out += "['" + k.replace("'", "\\'") + "']"
    return out


def kind_name(v: Column) -> Column:
    """The JSON kind of a variant value: object, array, string, boolean, null,
    integer (written without '.', 'e' or 'E') or number; NULL for a missing value."""
    s = F.schema_of_variant(v)
    head = F.substring_index(s, "<", 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(head == "OBJECT", "object")
            .when(head == "ARRAY", "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .when(s.isin(*INTEGER_KINDS), "integer")
            # Longer integers are decimals; only their text tells them from fractions.
            .when(s.startswith("DECIMAL") & F.to_json(v).rlike("^-?[0-9]{19,}$"), "integer")
            .otherwise("number"))


def _leaf(v: Column, path: str, dtype: T.DataType) -> Column:
    node = F.try_variant_get(v, path, "variant") if path != "$" else v
    s = F.schema_of_variant(node)
    if isinstance(dtype, T.LongType):
        return F.when(s.isin(*INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))
    if isinstance(dtype, T.DoubleType):
        ok = s.isin(*INTEGER_KINDS) | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT")
        return F.when(ok, F.try_variant_get(v, path, "double"))
    if isinstance(dtype, T.StringType):
        return F.when(s == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(s == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    raise TypeError(f"unsupported leaf type {dtype.simpleString()}")


def is_object(v: Column, path: str = "$") -> Column:
    """True when ``path`` of ``v`` holds a JSON object (a map cast succeeds only then)."""
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def typed_value(v: Column, dtype: T.DataType, path: str = "$") -> Column:
    """Read ``path`` of variant ``v`` as ``dtype`` with strict JSON kind checks.

    Structs are built from their children, so a missing or non-object parent gives
    NULL children; arrays map each element with the element type.
    """
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            child = path + key_path(f.name)[1:]
            fields.append(typed_value(v, f.dataType, child).alias(f.name))
        return F.struct(*fields)
    if isinstance(dtype, T.ArrayType):
        elems = F.try_variant_get(v, path, "array<variant>")
        return F.transform(elems, lambda e: typed_value(e, dtype.elementType, "$"))
    return _leaf(v, path, dtype)
