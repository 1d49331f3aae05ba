"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder, ManagedPaths


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(Folder(spark, configured_dir).uri):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet for use within this context.

    Suited to wide rows whose readers benefit from column pruning. The data may identify customers,
    so the files are deleted on exit. Column names passed after the DataFrame partition the output
    to enable partition pruning; these columns come last in the result.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    managed_paths = ManagedPaths(shared_dir)
    dir_name = managed_paths.new("staging-")

    def stage(frame: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{shared_dir.path}/{dir_name}/{uuid.uuid4().hex}"
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield stage
    finally:
        managed_paths.remove_if_own(dir_name)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within this context. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
