"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tokensieve.sources.folders import TemporaryFolder, literally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_get_local_folder().name}"


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="tokensieve-", ignore_cleanup_errors=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, so it is computed only once.

    Besides truncating the lineage, this enables column pruning in later scans and gives the planner an actual size
    for choosing broadcast joins.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    # Dictionary encoding takes a third of the write time, which is not worth it for short-lived files.
    df.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        folder.path
    )
    return spark.read.schema(df.schema).parquet(literally(folder.path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that it does not accumulate in a long-running job."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
