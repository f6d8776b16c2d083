"""Streaming jobs: page changes, fetch outcomes and the raw zone's latest documents.

The registered jobs read the crawl's tables as file streams and run them to completion with ``availableNow``; in
production the same functions take the landing folders and run continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.operators import cdc
from propwatch.operators import pages as pg
from propwatch.operators import responses as rs
from propwatch.plans.common import is_file, out_dir, path_exists
from propwatch.plans.discovery import stored_table
from propwatch.sources.tables import spread, table_path
from propwatch.operators.keys import latest_per_key
from propwatch.sources.partitions import merge_into_partitions, touched_values


BACKLOG_BATCHES = 4


def table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table read as a file stream, be it one file or a folder of part files.

    The files that are there come in at most ``BACKLOG_BATCHES`` micro-batches: each may touch all dates, whose
    state is then written anew, so that a batch for each file would cost the square of a long backlog."""
    path = table_path(tables, name)
    table = spark.read.parquet(path)
    schema = table.schema
    if is_file(spark, path):  # streams read folders, so a table in one file is picked out of the folder around it
        return folder_stream(spark, tables, schema, glob=f"{name}.parquet")
    return folder_stream(spark, path, schema, files_per_batch=max(-(-len(table.inputFiles()) // BACKLOG_BATCHES), 1))


def folder_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1, glob: str = "*") -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", glob).load(folder))


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


CHANGES_SCHEMA = ("search_date date, id string, fingerprint string, city string, radius string, "
                  "last_normalized_price string, batch_id bigint")


def page_changes_sink(spark: SparkSession, store: DataFrame | None, out: str,
                      lateness: dt.timedelta = dt.timedelta(days=2)):
    """foreachBatch sink for landed result pages.

    Each batch extracts only its own pages.  Their ids and prices, without the HTML, are
    merged into a table of the current landing per file, partitioned by search date (a
    replayed batch changes nothing).  The change set of every date the batch touched is
    then recomputed from that table.

    A date is complete once pages have landed ``lateness`` past the end of that day;
    its change set is then (re)written to ``final``.  A page landing even later for
    a final date rewrites that date's final change set.
    """
    landings_path = f"{out}/landings"
    changes_path, touched_path = f"{out}/changes", f"{out}/touched"
    final_path, progress_path = f"{out}/final", f"{out}/progress"

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed = pg.page_scan(spread(batch), keep_page_id=True, extract=True).drop("hrefs", "headings").checkpoint()
        dates = merge_into_partitions(spark, landed, landings_path, "search_date", ["file_path"],
                                      [F.col("landed_at").desc(), F.col("page_id").desc()])
        if not dates:
            return
        current = spark.read.parquet(landings_path).where(F.col("search_date").isin(dates))
        scraped = pg.scraped_listings(pg.latest_price_per_id(pg.pairs_of(current)))
        changes = _changes_with_date(scraped, store).withColumn("batch_id", F.lit(batch_id))
        (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes_path))
        (spark.createDataFrame([(d,) for d in dates], "search_date date").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(touched_path))
        seen = batch.agg(F.max("landed_at").alias("m")).withColumn("batch_id", F.lit(batch_id))
        (seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(progress_path))
        landed_up_to = spark.read.parquet(progress_path).agg(F.max("m")).first()[0]
        if landed_up_to is None:
            return
        horizon = (landed_up_to - lateness).date() - dt.timedelta(days=1)
        current_changes = current_page_changes(spark, out).where(F.col("search_date") <= F.lit(horizon))
        emitted = (spark.read.parquet(f"{final_path}/dates").select("search_date").distinct()
                   if path_exists(spark, f"{final_path}/dates") else None)
        due = current_changes.select("search_date").distinct()
        if emitted is not None:
            due = due.join(emitted, "search_date", "left_anti")
        due_dates = set(touched_values(due, "search_date")) | {d for d in dates if d <= horizon}
        if due_dates:
            # Written under the batch with the dates it covers, so that a date left without changes loses its old ones.
            for part, rows in (("changes", current_changes.where(F.col("search_date").isin(list(due_dates)))),
                               ("dates", spark.createDataFrame([(d,) for d in sorted(due_dates)], "search_date date"))):
                (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{final_path}/{part}"))

    return sink


def _changes_with_date(scraped: DataFrame, store: DataFrame | None) -> DataFrame:
    """Change detection per search date: a scraped row survives unless the table holds
    its id with the same non-NULL price."""
    if store is None:
        return scraped.select("search_date", *cdc.CHANGE_COLUMNS)
    s = cdc.stored_prices(store)
    cond = (F.col("id") == F.col("__sid")) & (F.col("last_normalized_price") == F.col("__sprice"))
    return scraped.join(s, cond, "left_anti").select("search_date", *cdc.CHANGE_COLUMNS)


def _latest_changes(spark: SparkSession, dates: str, changes: str) -> DataFrame:
    """Per search date, the changes of the latest batch that lists it; a batch may have found none."""
    last = spark.read.parquet(dates).groupBy("search_date").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(CHANGES_SCHEMA).parquet(changes)
    return rows.join(last, ["search_date", "batch_id"]).select("search_date", *cdc.CHANGE_COLUMNS)


def current_page_changes(spark: SparkSession, out: str) -> DataFrame:
    """Per search date, the change set written by the latest batch that touched it."""
    return _latest_changes(spark, f"{out}/touched", f"{out}/changes")


def final_page_changes(spark: SparkSession, out: str) -> DataFrame:
    """The change sets of complete search dates."""
    return _latest_changes(spark, f"{out}/final/dates", f"{out}/final/changes")


def streaming_page_changes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """New and re-priced listings per search date, detected as page files land."""
    out = out_dir(spark, "streaming_page_changes", out)
    store = stored_table(spark, tables)
    run_to_end(table_stream(spark, tables, "result_pages"), page_changes_sink(spark, store, out),
               f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/touched"):
        return spark.createDataFrame([], CHANGES_SCHEMA).drop("batch_id")
    return current_page_changes(spark, out)


def response_outcomes_sink(spark: SparkSession, out: str):
    """foreachBatch sink for fetch attempts.

    Attempts are appended per batch (a replayed batch overwrites its own partitions);
    the outcomes of the (id, run_date) keys the batch touched are recomputed from all
    their attempts and written under the batch, so nothing older is rewritten.
    """
    attempts_path, outcomes_path = f"{out}/attempts", f"{out}/outcomes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        dates = touched_values(batch, "run_date")
        if not dates:
            return
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "batch_id").parquet(attempts_path))
        keys = batch.select("id", "run_date").distinct()
        attempts = (spark.read.parquet(attempts_path).where(F.col("run_date").isin(dates)).drop("batch_id")
                    .join(keys, ["id", "run_date"], "left_semi"))
        (rs.response_outcomes(attempts).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(outcomes_path))

    return sink


OUTCOME_COLUMNS = ["id", "run_date", "outcome", "status_1", "status_2", "body"]


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Per (id, run_date), the outcome written by the latest batch that touched it."""
    written = spark.read.parquet(f"{out}/outcomes")
    return latest_per_key(written, ["id", "run_date"], [F.col("batch_id").desc()]).select(*OUTCOME_COLUMNS)


def streaming_response_outcomes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Fetch outcomes decided as attempts arrive."""
    out = out_dir(spark, "streaming_response_outcomes", out)
    run_to_end(table_stream(spark, tables, "detail_responses"), response_outcomes_sink(spark, out),
               f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/outcomes"):
        return spark.createDataFrame([], "id string, run_date date, outcome string, status_1 int, status_2 int, "
                                         "body string")
    return current_outcomes(spark, out)


def raw_latest_sink(spark: SparkSession, out: str):
    """foreachBatch sink: keep the latest upload per doc_name in the raw zone."""
    zone = f"{out}/raw"

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(spark, batch.select("doc_name", "search_date", "uploaded_at", "body"), zone,
                              "search_date", ["doc_name"], [F.col("uploaded_at").desc()])

    return sink


def streaming_raw_latest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The raw zone's latest document per name, kept up to date as uploads arrive."""
    out = out_dir(spark, "streaming_raw_latest", out)
    run_to_end(table_stream(spark, tables, "raw_documents"), raw_latest_sink(spark, out), f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/raw"):
        return spark.createDataFrame([], "doc_name string, search_date date, uploaded_at timestamp_ntz, body string")
    return spark.read.parquet(f"{out}/raw").select("doc_name", "search_date", "uploaded_at", "body")
