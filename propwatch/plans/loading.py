"""Jobs that flatten detail documents and load them into the property table, plus
snapshots rebuilt from the dated raw zone and audits of the stored table."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.functions.json import DOCUMENT_SCHEMA
from propwatch.operators import documents as dc
from propwatch.operators import history as hs
from propwatch.operators import merge as mg
from propwatch.plans import details, discovery
from propwatch.plans.common import log, mark_stage, out_dir, stage_folder, write_counted
from propwatch.sources import buckets, zones
from propwatch.sources.tables import read_table, read_table_or_none, table_path

LOAD_DATE = dt.date(2026, 4, 12)
DATABASE, TABLE = "propwatch", "property"


def flat_raw(spark: SparkSession, tables: str, search_date: dt.date | None = None,
             keep: tuple[str, ...] = ("doc_name", "search_date"), up_to: dt.date | None = None,
             schema: T.StructType = DOCUMENT_SCHEMA, dates: list[dt.date] | None = None) -> DataFrame:
    """Latest upload per doc_name, typed and flattened; optionally of one search date, some ``dates``, or those ``up_to`` one."""
    wanted = (F.col("search_date") == F.lit(search_date) if search_date is not None
              else F.col("search_date").isin(dates) if dates is not None
              else F.col("search_date") <= F.lit(up_to) if up_to is not None else None)
    return dc.flat_documents(read_table(spark, tables, "raw_documents", wanted), schema, keep)


def flatten_structs(spark: SparkSession, tables: str) -> DataFrame:
    """Latest raw documents, typed and flattened into parent_child columns."""
    return flat_raw(spark, tables, keep=("doc_name",))


def drop_bulky_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened documents without the four bulky columns."""
    return dc.drop_bulky_columns(flat_raw(spark, tables, keep=("doc_name",)))


def flatten_explode(spark: SparkSession, tables: str) -> DataFrame:
    """One row per public-transport stop of each document, documents without stops kept."""
    return dc.flatten_explode(flat_raw(spark, tables, keep=("doc_name",)))


def detail_document_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw upload as a typed row, unreadable ones kept visible."""
    return dc.detail_document_scan(read_table(spark, tables, "raw_documents"))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every JSON path of the raw documents with the kinds it takes and when."""
    return dc.schema_drift_report(read_table(spark, tables, "raw_documents"))


def day_source(spark: SparkSession, tables: str, run_date: dt.date | None,
               schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Flattened, trimmed documents of one search date (all dates when None)."""
    return dc.drop_bulky_columns(flat_raw(spark, tables, run_date, keep=("doc_name",), schema=schema))


def upsert(spark: SparkSession, tables: str, run_date: dt.date = LOAD_DATE, out: str | None = None) -> DataFrame:
    """Fixed-schema merge of one day's documents, written to a new table version."""
    out = out_dir(spark, "upsert", out)
    merged = mg.upsert(read_table(spark, tables, "property_store"), day_source(spark, tables, run_date))
    path = zones.write_version(merged, f"{out}/table")
    return spark.read.parquet(path)


def upsert_evolving(spark: SparkSession, tables: str, out: str | None = None,
                    schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Backfill from the whole raw zone with schema evolution; written and registered.

    Fields of the documents outside ``schema`` are left out."""
    out = out_dir(spark, "upsert_evolving", out)
    target, source = read_table(spark, tables, "property_store"), day_source(spark, tables, None, schema)
    merged = mg.upsert_evolving(target, source)
    path = zones.write_version(merged, f"{out}/table")
    zones.register_table(spark, DATABASE, TABLE, path)
    return spark.read.parquet(path)


def upsert_new_fields(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The same backfill with every plain field that the API has added, whether or not the schema knows it."""
    raw = read_table(spark, tables, "raw_documents")
    return upsert_evolving(spark, tables, out, dc.schema_with_new_fields(raw))


def load_new_api_fields(spark: SparkSession, tables: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """The backfill with every field that the documents hold, of any kind and at any depth.

    Fields that the stored table (``store``, by default ``property_store``) lacks become VARIANT columns after
    its own. Returns what they hold: a row (id, column, value as JSON text) per merged id and such column."""
    out, target = out_dir(spark, "load_new_api_fields", out), stored_before(spark, tables, store)
    raw = dc.latest_uploads(read_table(spark, tables, "raw_documents"))
    flat = dc.drop_bulky_columns(dc.flatten_structs(dc.parse_documents(raw, keep=("doc_name", "body"))))
    types = {f.name: f.dataType for f in (flat if target is None else target).schema.fields}
    own = [c for c in flat.columns if c in ("doc_name", "body") or not isinstance(types.get(c, T.VariantType()), T.VariantType)]
    source = dc.with_unknown_fields(flat.select(*own), [*own, *dc.BULKY_COLUMNS])
    # A field that the table took up earlier with a type of its own keeps it.
    source = source.withColumns({c: F.try_variant_get(F.col(f"`{c}`"), "$", types[c].simpleString()) for c in source.columns
                                 if c not in own and not isinstance(types.get(c, T.VariantType()), T.VariantType)})
    path = load_source(spark, source, source.drop("doc_name").limit(0) if target is None else target, out)
    merged = spark.read.parquet(path)
    new = [f.name for f in merged.schema.fields if isinstance(f.dataType, T.VariantType)]
    values = [F.struct(F.lit(c).alias("column_name"), F.to_json(F.col(f"`{c}`")).alias("value")) for c in new]
    values = F.array(*values) if new else F.array().cast("array<struct<column_name:string,value:string>>")
    return merged.select("propertyDetails_id", F.inline(values)).where(F.col("value").isNotNull())


def load_source(spark: SparkSession, source: DataFrame, target: DataFrame, out: str,
                evolve: bool = True) -> str:
    """Merge a flat batch into ``target``: NULL-id rows written apart, the merged table
    written to a new version folder and registered as the current table.  Returns
    the version folder."""
    _, rejected = mg.split_source(source)
    write_counted(rejected, f"{out}/rejected_source", "rejected_source_rows")
    # The source was written by the caller, so reading it twice is a cheap scan.
    merged = (mg.upsert_evolving(target, source, materialize=False) if evolve
              else mg.upsert(target, source, materialize=False))
    path = zones.write_version(merged, f"{out}/table")
    zones.register_table(spark, DATABASE, TABLE, path)
    log.info("merged table at %s", path)
    return path


def load_day_upsert(spark: SparkSession, tables: str, run_date: dt.date = LOAD_DATE,
                    out: str | None = None) -> DataFrame:
    """One day's staged documents merged into the stored table with schema evolution."""
    out = out_dir(spark, "load_day_upsert", out)
    raw = read_table(spark, tables, "raw_documents").where(F.col("search_date") == F.lit(run_date))
    log.info("rows read for %s: %d", run_date, raw.count())
    source = day_source(spark, tables, run_date)
    write_counted(source, f"{out}/flattened", "rows_flattened")
    source, target = spark.read.parquet(f"{out}/flattened"), read_table(spark, tables, "property_store")
    path = load_source(spark, source, target, out)
    return spark.read.parquet(path)


def load_day_overwrite(spark: SparkSession, tables: str, run_date: dt.date = LOAD_DATE,
                       out: str | None = None) -> DataFrame:
    """Rebuild the table from one day's documents, keeping the old columns in the schema."""
    out = out_dir(spark, "load_day_overwrite", out)
    target, source = read_table(spark, tables, "property_store"), day_source(spark, tables, run_date)
    rebuilt = mg.overwrite(target, source)
    path = zones.write_version(rebuilt, f"{out}/table")
    zones.register_table(spark, DATABASE, TABLE, path)
    table = spark.read.parquet(path)
    log.info("table rebuilt at %s", path)
    return table


def stored_before(spark: SparkSession, tables: str, store: str | None) -> DataFrame | None:
    """The stored table that a day starts from; None before the first load."""
    if store and "/" not in store:
        return spark.table(store) if spark.catalog.tableExists(store) else None
    return read_table_or_none(spark, store or table_path(tables, "property_store"))


def land_day(spark: SparkSession, tables: str, run_date: dt.date, out: str, stored: DataFrame | None) -> tuple[str, str]:
    """Change set and requests of a day, then its documents in the raw zone and in staging.

    Returns the folders of both stages. The raw zone ``out/raw`` lasts from day to day; all else is a day's own.
    Completed stages are skipped."""
    detect, done = stage_folder(spark, out, f"{run_date}/detect")
    if not done:
        discovery.write_change_detection(spark, tables, run_date, detect, stored)
        mark_stage(spark, out, f"{run_date}/detect", detect)
    land, done = stage_folder(spark, out, f"{run_date}/land")
    if not done:
        changes = spark.read.parquet(f"{detect}/changes")
        checked = details.checked_once(spark, tables, run_date, land)
        attached = details.rs.attach_details(changes, checked, run_date)
        details.land_documents(spark, details.rs.detail_documents(attached, run_date), checked, run_date,
                               f"{out}/raw", f"{land}/staging", land)
        mark_stage(spark, out, f"{run_date}/land", land)
    return detect, land


def staged_source(spark: SparkSession, land: str, load: str) -> DataFrame:
    """The staged documents of a day, flattened and written once."""
    staged = zones.read_zone(spark, f"{land}/staging")
    source = dc.drop_bulky_columns(dc.flatten_structs(dc.parse_documents(staged, body_col="document")))
    write_counted(source, f"{load}/flattened", "rows_flattened")
    return spark.read.parquet(f"{load}/flattened")


def write_run_counts(spark: SparkSession, detect: str, land: str, load: str) -> None:
    """The counts of a day's stages."""
    rd = spark.read.parquet
    counts = details.counts_by_stage(
        rd(f"{detect}/pages"), rd(f"{detect}/rejected_pages"), rd(f"{detect}/listings"), rd(f"{detect}/changes"),
        rd(f"{land}/checked"), rd(f"{land}/documents"))
    write_counted(counts, f"{load}/run_counts", "run_counts")


def refreshed_table(spark: SparkSession, tables: str, run_date: dt.date, out: str, store: str | None) -> str:
    """Do the work of :func:`daily_refresh`; returns the folder of the merged table."""
    stored = stored_before(spark, tables, store)
    detect, land = land_day(spark, tables, run_date, out, stored)
    load, done = stage_folder(spark, out, f"{run_date}/load")
    if not done:
        source = staged_source(spark, land, load)
        path = load_source(spark, source, source.drop("doc_name").limit(0) if stored is None else stored, load)
        spark.createDataFrame([(path,)], "value string").coalesce(1).write.text(f"{load}/table_path")
        write_run_counts(spark, detect, land, load)
        mark_stage(spark, out, f"{run_date}/load", load)
    return spark.read.text(f"{load}/table_path").first()[0]


def daily_refresh(spark: SparkSession, tables: str, run_date: dt.date = discovery.RUN_DATE,
                  out: str | None = None, store: str | None = None) -> DataFrame:
    """The whole day: change set and requests, documents into raw and staging, merge.

    ``store`` is the table that the day before left behind, as a Parquet folder or a catalog table
    (``database.table``); by default it is the ``property_store`` among ``tables``. Without a stored table
    every listing is new, and the day's documents make the first one.

    Several days can share ``out``: the raw zone in it lasts, and each day has stages of its own. Each
    stage writes into its own attempt folder and is marked done afterwards; a rerun skips completed stages
    and starts an interrupted one afresh in a new folder, so a restart resumes without duplicating or
    deleting anything.
    """
    return spark.read.parquet(refreshed_table(spark, tables, run_date, out_dir(spark, "daily_refresh", out), store))


def catch_up_refresh(spark: SparkSession, tables: str,
                     run_dates: tuple[dt.date, ...] = (dt.date(2026, 4, 13), dt.date(2026, 4, 14)),
                     out: str | None = None, store: str | None = None) -> DataFrame:
    """The daily refresh for several missed days in order, each on the table the day before left behind.

    All days go to one raw zone, each as its own partition. A rerun into the same ``out`` goes on with the first
    day that is not complete."""
    out = out_dir(spark, "catch_up_refresh", out)
    for day in sorted(run_dates):
        store = refreshed_table(spark, tables, day, out, store)
    return spark.read.parquet(store)


def bucket_store(spark: SparkSession, tables: str, out: str, store: str | None = None, n_buckets: int = 64) -> str:
    """The folder of the bucketed property table in ``out``, made from ``store`` (see :func:`stored_before`) if it isn't there."""
    path = f"{out}/store"
    if buckets.latest(spark, path) is None:
        stored = stored_before(spark, tables, store)
        stored = spark.createDataFrame([], T.StructType()) if stored is None else stored
        # With the columns and types of today's documents, later merges needn't write the whole table for them.
        buckets.create(spark, path, mg.aligned(stored, mg.evolved_columns(stored.schema, flat_schema(spark))), n_buckets)
    return path


def repair_stored_table(spark: SparkSession, tables: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Listings whose latest raw document never reached the stored table, which this job merges into it.

    The table lies in ``out`` in hash buckets, as in :func:`incremental_refresh`, so that a run after a daily one repairs
    the table that it left. Only the listed documents are merged; a second run finds nothing."""
    out = out_dir(spark, "repair_stored_table", out)
    path, run = bucket_store(spark, tables, out, store), f"{out}/repairs/{uuid.uuid4().hex}"
    left = mg.unmerged(buckets.read(spark, buckets.latest(spark, path)), day_source(spark, tables, None))
    write_counted(left, run, "documents_to_repair")
    left = spark.read.parquet(run)
    if not left.isEmpty():
        buckets.merge(spark, path, left.drop("kind", "stored_date"), run)
        buckets.register(spark, path, DATABASE, f"{TABLE}_by_bucket")
    return left.select(mg.KEY, "kind", "stored_date", F.col("propertyDetails_searchDate").alias("document_date"), "doc_name")


def incremental_refresh(spark: SparkSession, tables: str,
                        run_dates: tuple[dt.date, ...] = (dt.date(2026, 4, 13), dt.date(2026, 4, 14)),
                        out: str | None = None, store: str | None = None, n_buckets: int = 64) -> DataFrame:
    """The daily refresh on one stored table that lasts, at a cost that follows the changes of each day.

    The table lies in ``out`` in hash buckets (see :mod:`propwatch.sources.buckets`), of which a day writes only those
    with a merged listing. It starts from ``store`` (by default ``property_store``) when it is first made. Dates that are
    merged already are skipped, and a stopped run goes on with the first that isn't. Returns what was merged: run
    date, id, the number of rows replaced, and price."""
    out = out_dir(spark, "incremental_refresh", out)
    table = bucket_store(spark, tables, out, store, n_buckets)
    for day in sorted(run_dates):
        now = buckets.latest(spark, table)
        if str(day) not in now.merges:
            detect, land = land_day(spark, tables, day, out, buckets.read(spark, now))
            load, _ = stage_folder(spark, out, f"{day}/load")
            buckets.merge(spark, table, staged_source(spark, land, load), str(day))
            write_run_counts(spark, detect, land, load)
            buckets.register(spark, table, DATABASE, f"{TABLE}_by_bucket")
    merges = buckets.latest(spark, table).merges
    logs = [spark.read.parquet(merges[str(day)]).select(
        F.lit(day).alias("run_date"), mg.KEY, "n_removed", F.col("propertyDetails_normalizedPrice").alias("normalized_price"))
        for day in sorted(run_dates)]
    return reduce(DataFrame.unionByName, logs)


def flat_schema(spark: SparkSession) -> T.StructType:
    """Columns and types of flattened documents without the bulky ones."""
    empty = spark.createDataFrame([], "doc_name string, body string")
    return dc.drop_bulky_columns(dc.flatten_structs(dc.parse_documents(empty))).schema


def snapshot_as_of(spark: SparkSession, tables: str, as_of: dt.date = dt.date(2026, 4, 8)) -> DataFrame:
    """The listings as they stood on an earlier date, rebuilt from the raw zone."""
    return hs.snapshot_as_of(flat_raw(spark, tables, up_to=as_of), as_of)


def snapshot_diff(spark: SparkSession, tables: str, before: dt.date = dt.date(2026, 4, 5),
                  after: dt.date = dt.date(2026, 4, 12)) -> DataFrame:
    """Listings added or re-priced between two past dates."""
    flat = flat_raw(spark, tables, up_to=max(before, after))
    return hs.snapshot_diff(hs.snapshot_as_of(flat, before), hs.snapshot_as_of(flat, after))


def store_current_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per listing of the stored table."""
    return mg.store_current_rows(read_table(spark, tables, "property_store"))


def store_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """NULL and repeated merge keys of the stored table and how their rows differ."""
    return mg.store_key_audit(read_table(spark, tables, "property_store"))


def event_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """The latest event per user, the same keep-latest rule as the table merge."""
    return mg.event_latest_state(read_table(spark, tables, "events"))
