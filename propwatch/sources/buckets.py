"""A keyed table in hash buckets, of which a merge writes anew only those that it touches.

The store is a folder. ``data`` holds one folder per bucket and merge, ``versions`` one small file per merge that names
the current folder of every bucket. A version is written last, so that readers see a merge as a whole or not at all,
a stopped merge leaves nothing behind but unused files, and a merge that is named in a version is never done again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.operators import merge as mg
from propwatch.plans.common import log, matching_paths

BUCKET = "__bucket"


@dataclass(frozen=True)
class Version:
    """State of a store after a merge: ``folders`` by bucket and, by name, the folder of what each merge logged."""

    number: int
    buckets: int
    schema: T.StructType
    folders: dict[int, str] = field(default_factory=dict)
    merges: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"number": self.number, "buckets": self.buckets, "schema": self.schema.jsonValue(),
                           "folders": {str(k): v for k, v in self.folders.items()}, "merges": self.merges})

    @classmethod
    def from_json(cls, text: str) -> Version:
        d = json.loads(text)
        return cls(d["number"], d["buckets"], T.StructType.fromJson(d["schema"]), {int(k): v for k, v in d["folders"].items()}, d["merges"])


def latest(spark: SparkSession, store: str) -> Version | None:
    """The store's current version; None before it is created."""
    done = matching_paths(spark, f"{store}/versions/*/_SUCCESS")
    return _version(spark, done[-1].rsplit("/", 1)[0]) if done else None


def _version(spark: SparkSession, path: str) -> Version:
    return Version.from_json(spark.read.text(path, wholetext=True).first()[0])


def _commit(spark: SparkSession, store: str, version: Version) -> Version:
    """Make ``version`` the current one. Of two merges at once the later fails: its number is taken."""
    (spark.createDataFrame([(version.to_json(),)], "value string").coalesce(1).write.mode("errorifexists")
     .text(f"{store}/versions/{version.number:010d}"))
    return version


def bucket_of(df: DataFrame, buckets: int, key: str) -> Column:
    """A row's bucket by its key. Rows without a key never match anything; their other values spread them."""
    plain = (T.StringType, T.NumericType, T.BooleanType, T.DateType)
    rest = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name != key and isinstance(f.dataType, plain)]
    own = F.when(F.col(key).isNull(), F.xxhash64(*rest)) if rest else F.lit(None)
    return F.pmod(F.coalesce(own, F.xxhash64(F.col(key).cast("string"))), F.lit(buckets)).cast("int")


def _write(df: DataFrame, store: str, buckets: int, key: str) -> dict[int, str]:
    """Write rows into a new folder per bucket; returns the folders."""
    path = f"{store}/data/{uuid.uuid4().hex}"
    df.withColumn(BUCKET, bucket_of(df, buckets, key)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
    return {int(p.rsplit("=", 1)[1]): p for p in matching_paths(df.sparkSession, f"{path}/{BUCKET}=*")}


def read(spark: SparkSession, version: Version, buckets: Iterable[int] | None = None) -> DataFrame:
    """The table of a version, or only some of its buckets. Columns that came after a bucket was written are NULL."""
    own = [version.folders[b] for b in (version.folders if buckets is None else buckets) if b in version.folders]
    return spark.read.schema(version.schema).parquet(*own) if own else spark.createDataFrame([], version.schema)


def create(spark: SparkSession, store: str, table: DataFrame, buckets: int, key: str = mg.KEY) -> Version:
    """Start a store with the rows of ``table``, repeats and rows without a key included.

    A merge writes at least one bucket per changed key that stands alone, so there should be many more buckets than a
    day has changes, each of at least some megabytes."""
    return _commit(spark, store, Version(0, buckets, table.schema, _write(table, store, buckets, key)))


def merge(spark: SparkSession, store: str, source: DataFrame, name: str, key: str = mg.KEY) -> Version:
    """Merge a flat batch as :func:`propwatch.operators.merge.upsert_evolving` does, writing only the buckets of its keys.

    ``name`` says which merge this is; one that the store has seen already changes nothing. Each merge logs the
    merged keys with the number of rows that they replaced. New columns leave other buckets as they are; a column
    that needs another type has the whole table written once."""
    before = latest(spark, store)
    if name in before.merges:
        return before
    kept, _ = mg.split_source(source, key, materialize=True)
    columns = mg.evolved_columns(before.schema, kept.schema)
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    retyped = any(f.dataType != schema[f.name].dataType for f in before.schema.fields)
    touched = sorted(before.folders) if retyped else sorted(
        r[0] for r in kept.select(bucket_of(kept, before.buckets, key)).distinct().collect())
    old = read(spark, before, touched)
    merged = mg.upsert_evolving(old, kept, key, materialize=False)
    folders = _write(merged, store, before.buckets, key)
    removed = old.select(key).join(kept.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("n_removed"))
    logged = f"{store}/merges/{uuid.uuid4().hex}"
    kept.join(removed, key, "left").withColumn("n_removed", F.coalesce("n_removed", F.lit(0).cast("bigint"))).write.parquet(logged)
    log.info("merge %s: %d of %d buckets written", name, len(folders), before.buckets)
    return _commit(spark, store, replace(before, number=before.number + 1, schema=schema, folders=before.folders | folders,
                                         merges=before.merges | {name: logged}))


def register(spark: SparkSession, store: str, database: str, name: str) -> str:
    """Point the catalog table ``database.name`` at the store's current version, its buckets being partitions.

    If the catalog shows an earlier version with the same columns, only partitions that a merge has moved since are
    repointed, so that the table can be read all the while."""
    full, new = f"`{database}`.`{name}`", latest(spark, store)
    place = lambda b: f"'{new.folders[b]}'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"{database}.{name}"):
        known = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        old = _version(spark, f"{store}/versions/{int(known['version']):010d}") if known.get("store") == store else None
        if old is None or old.schema != new.schema:
            spark.sql(f"DROP TABLE {full}")
    else:
        old = None
    if old is None or old.schema != new.schema:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema.fields)
        spark.sql(f"CREATE TABLE {full} ({fields}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{store}/data'")
        old = replace(new, folders={})
    added = [f"PARTITION ({BUCKET} = {b}) LOCATION {place(b)}" for b in new.folders if b not in old.folders]
    if added:
        spark.sql(f"ALTER TABLE {full} ADD {' '.join(added)}")
    for b in new.folders:
        if b in old.folders and old.folders[b] != new.folders[b]:
            spark.sql(f"ALTER TABLE {full} PARTITION ({BUCKET} = {b}) SET LOCATION {place(b)}")
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('store' = '{store}', 'version' = '{new.number}')")
    return f"{database}.{name}"
