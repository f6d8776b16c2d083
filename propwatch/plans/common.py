"""Small shared pieces of the jobs: run folders, stage markers and count logging."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from propwatch.session import run_dir

log = logging.getLogger("propwatch")


def out_dir(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh run folder for ``job`` under the shared folder."""
    return out.rstrip("/") if out else run_dir(spark, job)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file and not a folder, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def stage_done(spark: SparkSession, path: str) -> bool:
    """A stage is complete when its output folder holds the writer's _SUCCESS marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on its file system, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(str(st.getPath().toString()) for st in (found or []))


def stage_folder(spark: SparkSession, base: str, name: str) -> tuple[str, bool]:
    """(folder, done) of a resumable stage under ``base``.

    A completed stage is named by a marker written after its outputs; otherwise a
    fresh attempt folder is returned, so a restart never writes over (or deletes)
    the outputs of an interrupted attempt.
    """
    markers = matching_paths(spark, f"{base}/{name}.done-*/_SUCCESS")
    if markers:
        return spark.read.text(markers[0].rsplit("/", 1)[0]).first()[0], True
    return f"{base}/{name}/attempt-{uuid.uuid4().hex}", False


def mark_stage(spark: SparkSession, base: str, name: str, folder: str) -> None:
    """Record ``folder`` as the completed attempt of stage ``name``."""
    (spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("errorifexists")
     .text(f"{base}/{name}.done-{uuid.uuid4().hex}"))


def write_counted(df: DataFrame, path: str, label: str, partition_by: str | None = None,
                  mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and log its row count, observed during the write itself."""
    obs = Observation(label)
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    n = int(obs.get.get("rows", 0))
    log.info("%s: %d rows written to %s", label, n, path)
    return n
