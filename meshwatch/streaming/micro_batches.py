"""Utilities for idempotent micro-batch processing with ``foreachBatch``.

After a failure, Spark replays the last micro-batch. Output and state are therefore versioned by
batch ID: existing output is never rewritten, and state is always loaded from the version that
precedes the batch.
"""

import json
import math
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meshwatch import topics
from meshwatch.session import BATCH_ROWS, get_size_limit
from meshwatch.sources import files
from meshwatch.sources.tables import SENSOR_MESSAGES, read_output, create_small_df
from meshwatch.workspace import cached, scratch_folder, scratch_table

BatchHandler = Callable[[DataFrame, int], object]

_AQE_CONF = "spark.sql.adaptive.enabled"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BY_TOPIC_MARKER = "_by_topic"
_FOLDER_NAME_LENGTH = 200
_start_lock = threading.Lock()


def subscribe(
    spark: SparkSession, message_log: str, pattern: str, in_order: bool = True
) -> DataFrame:
    """Stream all topics matching the pattern, including new ones, from their earliest message.

    For logs created by ``init_topic_log``, file listing is pruned to partitions matching the pattern's prefixes.
    """
    if (prefixes := topics.extract_prefixes(pattern)) and files.exists(
        spark, f"{message_log}/{_BY_TOPIC_MARKER}"
    ):
        alternatives = ",".join(prefix[:_FOLDER_NAME_LENGTH] for prefix in prefixes)
        message_log = f"{message_log}/batch=*/topic_folder={{{alternatives}}}*"
    return SENSOR_MESSAGES.stream(spark, message_log, in_order).where(
        topics.matches_pattern(pattern)
    )


def create_stream_writer(
    rows: DataFrame, output: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers at an interval such as "5 seconds", or runs until caught up."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return rows.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )


def start(
    rows: DataFrame, output: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` on a message stream without stateful operators.

    Files per trigger cannot be limited, because IDs are interleaved across the files of one delivery. If the
    session sets ``BATCH_ROWS``, a backlog is instead staged once in ``message_id`` ranges of about that many
    rows. Each range is processed as a separate batch, so a retry skips the ranges that already completed.
    """
    spark = rows.sparkSession
    row_limit = get_size_limit(spark, BATCH_ROWS) if "message_id" in rows.columns else 0
    range_state = StateValue(spark, f"{output}/_ranges")
    commit_state = StateValue(spark, f"{output}/_handled")

    def process_in_ranges(batch_df: DataFrame, trigger_id: int) -> None:
        with ExitStack() as stack:
            if row_limit:
                batch_df = stack.enter_context(scratch_table(batch_df))
            prev_id, prev_bounds = range_state.load(trigger_id, (trigger_id - 1, []))
            range_state.save(
                trigger_id,
                (
                    prev_id + len(prev_bounds) + 1,
                    _get_range_boundaries(batch_df, row_limit) if row_limit else [],
                ),
            )
            first_id, bounds = range_state.load(trigger_id + 1)
            if not bounds:
                handler(batch_df, first_id)
                return
            staging_path = stack.enter_context(scratch_folder(spark, "backlog"))
            preceding_bounds = F.filter(
                lit(bounds), lambda bound: bound < col("message_id")
            )
            assigned_df = batch_df.withColumn(
                "batch", first_id + size(preceding_bounds)
            )
            assigned_df.hint("rebalance", "batch").write.partitionBy("batch").parquet(
                staging_path
            )
            backlog_df = spark.read.schema(assigned_df.schema).parquet(staging_path)
            for batch_id in range(
                max(commit_state.load(default=-1) + 1, first_id),
                first_id + len(bounds) + 1,
            ):
                handler(
                    backlog_df.where(col("batch") == batch_id).drop("batch"), batch_id
                )
                commit_state.save(batch_id, batch_id)

    return (
        create_stream_writer(rows, output, every)
        .foreachBatch(process_in_ranges)
        .start()
    )


def _get_range_boundaries(batch_df: DataFrame, row_limit: int) -> list[int]:
    """Return the inclusive upper ``message_id`` bound of each range except the last."""
    num_ranges = math.ceil(batch_df.count() / row_limit)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        sorted(
            set(
                map(
                    int,
                    batch_df.approxQuantile("message_id", quantiles, 0.05 / num_ranges),
                )
            )
        )
        if quantiles
        else []
    )


def start_stateful(
    rows: DataFrame,
    output: str,
    handler: BatchHandler,
    every: str | None,
    mode: str = "update",
    reads_whole: Callable[[int], bool] = lambda _: False,
) -> StreamingQuery:
    """Like ``start``, but for aggregations and deduplication. The batch passed to the handler is cached.

    State is kept off-heap in RocksDB unless the session configures another state store. Each batch is counted
    first and skipped if empty, unless ``reads_whole(batch_id)`` guarantees that the handler fully consumes it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark commits the new state only once the whole batch has been read.
            if reads_whole(batch_id) or batch_df.count():
                # Stateful streams disable AQE, but handlers need it to split skewed partitions.
                with _temporary_conf(batch_df.sparkSession, _AQE_CONF, "true"):
                    handler(batch_df, batch_id)

    writer = (
        create_stream_writer(rows, output, every)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )
    spark = rows.sparkSession
    with _start_lock, _temporary_conf(
        spark, _STATE_STORE_CONF, spark.conf.get(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    ):
        return writer.start()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    prev_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if prev_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, prev_value)


def write_batch(
    rows: DataFrame, folder: str, batch_id: int, *partition_by: str
) -> None:
    """Write a micro-batch to a folder atomically and idempotently."""
    files.create_once(
        rows.sparkSession,
        f"{folder}/batch={batch_id}",
        lambda path: rows.write.parquet(path, partitionBy=list(partition_by) or None),
    )


def is_batch_written(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Return whether the micro-batch is already written, in which case ``write_batch`` won't evaluate its rows."""
    return files.exists(spark, f"{folder}/batch={batch_id}")


def write_and_read_batch(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Call ``write_batch`` and read the result back. A retried batch returns the originally written rows."""
    write_batch(rows, folder, batch_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/batch={batch_id}"
    )


def init_topic_log(spark: SparkSession, folder: str) -> None:
    """Create a log and mark it as partitioned by topic for readers. Only ``write_by_topic`` may append to it."""
    files.make_folder(spark, f"{folder}/{_BY_TOPIC_MARKER}")


def write_by_topic(messages_df: DataFrame, folder: str, batch_id: int) -> None:
    """Like ``write_batch``, but partitioned by topic. Skewed topics are split across tasks."""
    topic = col("topic")
    sanitized = regexp_replace(left(topic, lit(_FOLDER_NAME_LENGTH)), r"[^\w.-]", "_")
    folder_name = when(sanitized == topic, topic).otherwise(
        concat_ws("-", sanitized, F.hex(xxhash64(topic)))
    )
    rebalanced_df = messages_df.withColumn("topic_folder", folder_name).hint(
        "rebalance", "topic_folder"
    )
    write_batch(rebalanced_df, folder, batch_id, "topic_folder")


def onward(messages_df: DataFrame, topic: str, *extra_cols: Column | str) -> DataFrame:
    """Format messages for forwarding to another topic, keeping the original topic in ``source_topic``."""
    return messages_df.select(
        "message_id",
        lit(topic).alias("topic"),
        "appended_at",
        "message_key",
        "payload",
        col("topic").alias("source_topic"),
        *extra_cols,
    )


class _VersionedState:
    """Base class for state versioned by micro-batch ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._written: list[files.OwnedPath] = []

    def _before(self, batch_id: int | None) -> str | None:
        versions = [
            int(name.partition("=")[2])
            for name in files.children(self._spark, self._folder)
        ]
        prev_versions = [
            version for version in versions if batch_id is None or version < batch_id
        ]
        return f"{self._folder}/batch={max(prev_versions)}" if prev_versions else None

    def _save(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        if created_path := files.create_once(
            self._spark, f"{self._folder}/batch={batch_id}", write_fn
        ):
            self._written.append(created_path)
        # Retrying this batch requires the previous version, so only older ones can be deleted.
        while len(self._written) > 2:
            self._written.pop(0).remove()


class StateValue(_VersionedState):
    """Small, fixed-size state stored as JSON."""

    def load(self, batch_id: int | None = None, default=None):
        """Load the last value saved before ``batch_id``, or the latest value if no ID is given."""
        path = self._before(batch_id)
        return json.loads(files.read_bytes(self._spark, path)) if path else default

    def save(self, batch_id: int, value) -> None:
        """Save the value as the state after ``batch_id``."""
        content = json.dumps(value).encode()
        self._save(batch_id, lambda path: files.write_bytes(self._spark, path, content))


class StateTable(_VersionedState):
    """State that grows with the number of keys, stored as Parquet."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self._schema = schema

    def load(self, batch_id: int | None = None) -> DataFrame:
        """Load the last version saved before ``batch_id``, or the latest version if no ID is given."""
        if path := self._before(batch_id):
            return read_output(self._spark, path, self._schema)
        return create_small_df(self._spark, [], self._schema)

    def save(self, batch_id: int, rows: DataFrame) -> None:
        """Save the rows as the state after ``batch_id``."""
        self._save(batch_id, rows.write.parquet)
