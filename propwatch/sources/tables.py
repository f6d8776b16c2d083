"""Read the crawl's tables by path.

Tables are Parquet; reads are lazy, so column pruning and filter pushdown reach
the scan through whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

TABLES = ("searches", "result_pages", "detail_responses", "raw_documents", "property_store", "file_manifest")


def table_path(folder: str, name: str) -> str:
    """The Parquet path of a table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows carry whole pages or documents; per-row work on them is CPU-heavy.
TEXT_TABLES = ("result_pages", "raw_documents", "detail_responses", "pages")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out over the session's cores when the scan yields fewer partitions than that.

    A file with one large row group is read by one task, and heavy work on its rows would run
    serially, the more so the larger the file."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, folder: str, name: str, where: Column | None = None,
               spread_text: bool = True) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``, only the rows that pass ``where``.

    With ``spread_text``, tables of whole pages or documents are dealt out over all cores (see
    :func:`spread`) if their files don't already do that."""
    df = spark.read.parquet(table_path(folder, name))
    df = df if where is None else df.where(where)
    return spread(df) if spread_text and name in TEXT_TABLES else df


def read_table_or_none(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A Parquet table at ``path``, or None when there is none (e.g. before the first load)."""
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except Exception as e:  # an absent path raises an analysis error
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
