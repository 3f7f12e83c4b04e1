"""Partial aggregates computed with NumPy per partition and merged by Spark.

Scatter matrices, histograms and network weights are passed between tasks as a DataFrame with one
serialised object per row.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meshwatch.session import ship_package
from meshwatch.sources.tables import large_row_writer

_FAN_IN = 64
_MAX_COLLECTED = 8
_SCHEMA = "object binary"
_CODEC = "zstd"


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix; nulls become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable],
    barrier: bool = False,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches and serialise each result as a row."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not gc.get_freeze_count():
            # Workers run garbage collection after every task, and traversing all imported modules
            # each time would take longer than a short task itself.
            gc.freeze()
        for result in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch({"object": [_serialize(result)]})

    return df.mapInArrow(process_partition, _SCHEMA, barrier)


def map_partitions_keyed(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` yields (integer key, object) pairs; ``address`` holds the key."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, result in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {"object": [_serialize(result)], "address": pa.array([key], pa.int32())}
            )

    return df.mapInArrow(process_partition, f"{_SCHEMA}, address int")


def transform(
    partials_df: DataFrame, func: Callable[[Iterator], Iterable], barrier: bool = False
) -> DataFrame:
    """Apply ``func`` to each partition's deserialised objects and serialise each result as a row."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable:
        return func(_deserialize(blob) for batch in batches for blob in batch[0])

    return map_partitions(partials_df, process_partition, barrier)


def write(partials_df: DataFrame, path: str) -> None:
    """Write serialised objects to a new Parquet directory."""
    large_row_writer(partials_df).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the serialised objects saved by ``write``."""
    return spark.read.schema(_SCHEMA).parquet(path)


def collect(partials_df: DataFrame) -> list:
    """Collect and deserialise objects on the driver. The caller must bound their number and size."""
    return [_deserialize(blob) for blob in partials_df.toArrow()["object"]]


def parallelize_batches(
    spark: SparkSession, batches: Iterable[pa.RecordBatch], schema: str
) -> DataFrame:
    """Create a DataFrame from one or more large Arrow batches, kept compressed until a task reads them."""
    ship_package(spark)
    compressed_table = pa.Table.from_batches(
        [pa.record_batch({"object": [_serialize(batch)]}) for batch in batches]
    )

    def deserialize_batches(
        compressed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_deserialize(blob) for batch in compressed_batches for blob in batch[0])

    return spark.createDataFrame(compressed_table, _SCHEMA).mapInArrow(
        deserialize_batches, schema
    )


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect one or more large rows as an Arrow table, keeping them compressed in the driver JVM."""
    return pa.Table.from_batches(collect(map_partitions(df, iter)))


def fold(objects: Iterable, combine: Callable[[Any, Any], Any]) -> Iterator:
    """Reduce the objects with ``combine`` and yield the result, or nothing if the input is empty."""
    objects = iter(objects)
    for first in objects:
        yield reduce(combine, objects, first)


def merge(
    partials_df: DataFrame, num_partitions: int, combine: Callable[[Any, Any], Any]
) -> Any:
    """Tree-reduce one object per partition into a single result; return None if there are no objects."""
    while num_partitions > _MAX_COLLECTED:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = transform(
            partials_df.repartition(num_partitions),
            lambda objects: fold(objects, combine),
        )
    return next(fold(collect(partials_df), combine), None)


def add_by_key(left: dict, right: dict) -> dict:
    """Merge two dictionaries, adding the values of shared keys."""
    return left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }


def _serialize(value: Any) -> bytes:
    """Pickle a value, compressing it because histograms of deep tree levels are mostly zeros."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, _CODEC) as stream:
        pickle.dump(value, stream, pickle.HIGHEST_PROTOCOL)
    return sink.getvalue().to_pybytes()


def _deserialize(blob: pa.BinaryScalar) -> Any:
    with pa.CompressedInputStream(pa.BufferReader(blob.as_buffer()), _CODEC) as stream:
        return pickle.load(stream)
