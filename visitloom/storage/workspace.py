"""The shared folder that holds intermediate results and, by default, job output."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from visitloom.storage.files import escape_glob, temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# On a mounted folder, Hadoop would write a checksum file next to every data file, and may spawn a
# process per file to set permissions. Parquet page checksums are verified instead.
_SCRATCH_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
}

type Keep = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which every executor can access.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="visitloom-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, target: str | None, name: str) -> str:
    """Return a job's output path: ``<target>/<name>``, or a new path in the shared folder."""
    if target is None:
        target = f"{get_shared_folder(spark)}/visitloom-output/{uuid4().hex}"
    return f"{str(target).rstrip('/')}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics, so the result is broadcast only if it is small.
    """
    return _materialize_to_parquet(rows, _get_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Any result needed afterward must be saved with ``materialize`` inside the context.
    """
    with temporary_folder(spark, _get_scratch_folder(spark)) as folder:
        yield lambda rows: _materialize_to_parquet(rows, folder)


def _get_scratch_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/visitloom-scratch/{spark.sparkContext.applicationId}"


def _materialize_to_parquet(rows: DataFrame, parent_folder: str) -> DataFrame:
    spark = rows.sparkSession
    folder = f"{parent_folder}/{uuid4().hex}"
    # The shuffle files are never read again after the write, so Spark can delete them immediately.
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.options(**_SCRATCH_OPTIONS).parquet(folder, compression="zstd")
    return (
        spark.read.options(**_SCRATCH_OPTIONS)
        .schema(rows.schema)
        .parquet(escape_glob(folder))
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
