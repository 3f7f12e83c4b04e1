"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meshwatch.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset.

    It then gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meshwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused path under the checkpoint directory."""
    return files.unused_path(
        spark, f"{get_checkpoint_dir(spark)}/meshwatch", purpose
    ).path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    temp_dir = files.unused_path(
        spark, f"{get_checkpoint_dir(spark)}/meshwatch", purpose
    )
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so Spark has accurate size statistics for join planning."""
    return _written(rows, new_run_dir(rows.sparkSession, "table"))


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the files on exit.

    Used instead of caching because self-joins on parsed JSON miss the cache.
    """
    with scratch_folder(rows.sparkSession, "table") as path:
        yield _written(rows, path)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
