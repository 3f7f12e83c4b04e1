"""Spark session setup, configuration, and distribution of this package to executors."""

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meshwatch.sources import files
from meshwatch.workspace import new_run_dir

Result = TypeVar("Result")

# Config keys for size limits that can be overridden per session.
TASK_ROWS = "spark.meshwatch.taskRows"
RANGE_ROWS = "spark.meshwatch.rangeRows"
RESIDENT_ROWS = "spark.meshwatch.residentRows"
BATCH_ROWS = "spark.meshwatch.batchRows"
BATCH_BYTES = "spark.meshwatch.batchBytes"
_DEFAULT_SIZE_LIMITS = {
    TASK_ROWS: 1_000_000,
    RANGE_ROWS: 50_000,
    RESIDENT_ROWS: 8_000_000,
    BATCH_ROWS: 0,
    BATCH_BYTES: 64 << 30,
}

# Config key for the minimum fraction of a forest's training rows required in a leaf.
MIN_LEAF_SHARE = "spark.meshwatch.minLeafShare"

_MAX_CONCURRENT_JOBS = 16
_shipped = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("meshwatch")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (conf or {})).getOrCreate()


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the size limit configured for ``key``, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_SIZE_LIMITS[key])))


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_barrier_slots(spark: SparkSession) -> int:
    """Return the task limit for a barrier stage, reserving 10% of slots in case of executor loss."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_sc = spark.sparkContext._jsc.sc()
    slots = jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )
    return slots - slots // 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a full-table shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores(spark))


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Choose one partition per core, adjusted for the rows-per-partition bounds, and at least two."""
    return max(
        min(math.ceil(row_count / min_rows), cores(spark)),
        math.ceil(row_count / max_rows),
        2,
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work."""
    target_partitions = cores(df.sparkSession)
    return (
        df.repartition(target_partitions)
        if 2 * df.rdd.getNumPartitions() < target_partitions
        else df
    )


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc in _shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_run_dir(spark, 'package')}/meshwatch-tasks.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped.add(sc)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
