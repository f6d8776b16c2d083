"""Keyed merge of a flat batch into the property table, without a transactional format.

``upsert`` is a left anti join of the target against the source keys followed by a
union with the (deduplicated) source: every matching target row is replaced, new
keys are inserted and nothing is deleted.  Both sides are hash-partitioned on the
key by the anti join; AQE may turn it into a broadcast when the day's batch is
small.  Writing the result is left to :mod:`propwatch.sources.zones`, which never
writes over the path being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.operators.keys import latest_per_key

KEY = "propertyDetails_id"
# Fields that the detail API added over time, in the order in which the table took them up.
ADDED_COLUMNS = ("propertyDetails_floorLevel", "propertyDetails_energy_label")


def source_order() -> list[Column]:
    """Order that picks the source row kept per key: latest searchDate, then highest doc_name."""
    return [F.col("propertyDetails_searchDate").desc_nulls_last(), F.col("doc_name").desc_nulls_last()]


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def split_source(source: DataFrame, key: str = KEY, order: Sequence[Column] | None = None,
                 materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): one source row per non-NULL key, the first in ``order``;
    rows with a NULL key are rejected.

    With ``materialize`` the kept rows are checkpointed (written once to the shared
    checkpoint folder), so a merge that reads them twice does not recompute the
    source's lineage.
    """
    rejected = source.where(F.col(key).isNull())
    kept = latest_per_key(source.where(F.col(key).isNotNull()), [key], order or source_order())
    return (kept.checkpoint() if materialize else kept), rejected


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both sides can be written as: equal types stay, numbers widen to the
    wider number (integer and fraction meet at double), anything else becomes string."""
    if a == b:
        return a
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        frac = (T.FloatType, T.DoubleType, T.DecimalType)
        if isinstance(a, frac) or isinstance(b, frac):
            return T.DoubleType()
        return T.LongType()
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def _replace_matches(target: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    keys = kept.select(F.col(key).alias("__k"))
    return target.join(keys, target[key] == keys["__k"], "left_anti")


def upsert(target: DataFrame, source: DataFrame, key: str = KEY,
           order: Sequence[Column] | None = None, materialize: bool = True) -> DataFrame:
    """Fixed-schema merge: the output has exactly the target's columns and types.

    Source columns the target lacks are ignored; a target column missing from the
    source is an error.  Values are converted to the target type (a fractional
    number into an integer column is truncated toward zero).
    """
    missing = [f.name for f in target.schema.fields if f.name not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}; use upsert_evolving to let them through")
    kept, _ = split_source(source, key, order, materialize)
    aligned = kept.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                            for f in target.schema.fields])
    return _replace_matches(target, kept, key).unionByName(aligned)


def evolved_columns(target: T.StructType, source: T.StructType,
                    exclude: Sequence[str] = ("doc_name",)) -> list[tuple[str, T.DataType]]:
    """Target columns in order, then source columns the target lacks, with widened types: first those of
    ``ADDED_COLUMNS``, then the others as the source has them.
    """
    src = {f.name: f.dataType for f in source.fields if f.name not in exclude}
    out = [(f.name, wider_type(f.dataType, src[f.name]) if f.name in src else f.dataType)
           for f in target.fields]
    names = {f.name for f in target.fields}
    added = [(n, t) for n, t in src.items() if n not in names]
    rank = {n: i for i, n in enumerate(ADDED_COLUMNS)}
    return out + sorted(added, key=lambda c: rank.get(c[0], len(rank)))


def aligned(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """``df`` with exactly these columns and types; those it lacks are NULL."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{n}`").try_cast(t) if n in present else F.lit(None).cast(t)).alias(n)
                       for n, t in columns])


def upsert_evolving(target: DataFrame, source: DataFrame, key: str = KEY,
                    order: Sequence[Column] | None = None,
                    materialize: bool = True) -> DataFrame:
    """Merge that widens the schema: new source columns are appended, mixed number
    types become double, a column one side lacks is NULL in that side's rows."""
    kept, _ = split_source(source, key, order, materialize)
    cols = evolved_columns(target.schema, source.schema)
    return aligned(_replace_matches(target, kept, key), cols).unionByName(aligned(kept, cols))


def unmerged(target: DataFrame, source: DataFrame, key: str = KEY, date: str = "propertyDetails_searchDate") -> DataFrame:
    """Source rows that never reached ``target``, with ``kind`` and ``stored_date``.

    Of each key the row counts that a merge would keep. It is 'missing' if the target lacks the key, and 'stale' if it is
    later than all rows that the target has of it; dates are yyMMdd text."""
    kept, _ = split_source(source, key)
    stored = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(date).alias("stored_date"), F.lit(True).alias("__stored"))
    kind = F.when(F.col("__stored").isNull(), "missing").when(F.col(date) > F.col("stored_date"), "stale")
    return kept.join(stored, key, "left").withColumn("kind", kind).where(F.col("kind").isNotNull()).drop("__stored")


def overwrite(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of ``source`` only, in the union of both schemas (old columns first)."""
    return aligned(source, evolved_columns(target.schema, source.schema))


STORE_RENAMES = [
    ("propertyDetails_id", "propertyDetails_id"), ("propertyDetails_normalizedPrice", "price"),
    ("propertyDetails_livingArea", "living_area"), ("propertyDetails_numberOfRooms", "rooms"),
    ("propertyDetails_propertyType", "property_type"), ("propertyDetails_offerType", "offer_type"),
    ("propertyDetails_searchCity", "city"), ("propertyDetails_searchRadius", "radius"),
    ("search_date", "search_date"), ("propertyDetails_address_street", "street"),
    ("propertyDetails_address_postalCode", "postal_code"), ("propertyDetails_address_locality", "locality"),
    ("propertyDetails_geoCoordinates_latitude", "latitude"),
    ("propertyDetails_geoCoordinates_longitude", "longitude"),
    ("viewData_viewDataWeb_webView_title", "title"), ("propertyDetails_tags", "tags"),
]


def store_current_rows(store: DataFrame) -> DataFrame:
    """One current row per id: latest searchDate, then highest price, living area and
    lastUpdated, then the smallest description; NULLs lowest throughout."""
    d = F.try_to_date(F.concat(F.lit("20"), F.col("propertyDetails_searchDate")), "yyyyMMdd")
    rows = store.where(F.col(KEY).isNotNull()).withColumn("search_date", d)
    order = [F.col("search_date").desc_nulls_last(), F.col("propertyDetails_normalizedPrice").desc_nulls_last(),
             F.col("propertyDetails_livingArea").desc_nulls_last(),
             F.col("propertyDetails_lastUpdated").desc_nulls_last(),
             F.col("propertyDetails_description").asc_nulls_first()]
    one = latest_per_key(rows, [KEY], order)
    return one.select(*[F.col(a).alias(b) for a, b in STORE_RENAMES])


def store_key_audit(store: DataFrame) -> DataFrame:
    """Key groups that are NULL or repeated, with distinct rows, prices and NULL prices."""
    row = F.struct(*[F.col(f"`{c}`") for c in store.columns])
    g = store.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(row).alias("n_distinct_rows"),
        F.count_distinct("propertyDetails_normalizedPrice").alias("n_distinct_prices"),
        F.count_if(F.col("propertyDetails_normalizedPrice").isNull()).alias("n_null_prices"))
    return g.where(F.col(KEY).isNull() | (F.col("n_rows") >= 2))


def event_latest_state(events: DataFrame) -> DataFrame:
    """Latest event per non-NULL user_id by ts, ties broken by the highest event_id.

    ``max_by`` over a struct aggregates partially on each map task, so a user with a
    large share of the events is reduced before the shuffle.
    """
    best = F.max_by(F.struct("event_id", "ts", "event_type", "value", "props"), F.struct("ts", "event_id"))
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(best.alias("b"))
            .select("user_id", "b.event_id", "b.ts", "b.event_type", "b.value", "b.props"))
