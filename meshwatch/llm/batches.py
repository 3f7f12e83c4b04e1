"""Helpers for processing Arrow batches in Python tasks and representing text as flat NumPy arrays."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meshwatch.llm.frames import quoted_col, utf8_bytes
from meshwatch.llm.workers import task_scope
from meshwatch.session import repartition_to_cores, ship_package
from meshwatch.sources.tables import arrow_schema

Columns = Mapping[str, object]

SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, (columns[name] for name in schema.names))
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches and return the resulting rows.

    The JVM and Python both buffer batches off-heap, so the session's batch size is set to 8 MB if unset.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "8m"))
    batch_schema = (
        arrow_schema(schema) if isinstance(schema, str) else to_arrow_schema(schema)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with task_scope():
            for columns in func(batch for batch in batches if batch.num_rows):
                yield to_record_batch(columns, batch_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_size`` bytes of ``text``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(
                func,
                split_batch(
                    batch, pc.binary_length(batch["text"]).to_numpy(), slice_size
                ),
            )

    return map_batches(df, process_partition, schema)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, nesting the rest in ``others`` to avoid name collisions."""
    passthrough_cols = [
        isnull("text").alias("text") if name == "text" else quoted_col(name)
        for name in docs.columns
    ]
    return docs.select(
        "doc_id",
        utf8_bytes("text").alias("text"),
        struct(*passthrough_cols).alias("others"),
    )


def rewrite_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], extra_schema: str
) -> DataFrame:
    """Map wrapped rows to a ``document`` struct plus ``func``'s new columns. ``func`` may replace ``text``."""
    schema = StructType(
        [
            *df.select("text", "others").schema.toNullable(),
            *StructType.fromDDL(extra_schema),
        ]
    )
    result_df = map_texts(
        df,
        lambda batch: {"text": batch["text"], "others": batch["others"], **func(batch)},
        schema,
    )
    text = when(~col("others.text"), col("text").cast("string"))
    return result_df.select(
        col("others").withField("text", text).alias("document"), *schema.names[2:]
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a table of a few small files across all cores. Spark already splits larger inputs."""
    is_plain_scan = (
        docs._jdf.queryExecution().executedPlan().nodeName() != "AdaptiveSparkPlan"
    )
    return repartition_to_cores(docs) if is_plain_scan else docs


def split_batch(
    batch: pa.RecordBatch, weights: np.ndarray, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total weight exceeds ``slice_size`` by at most one row's weight."""
    boundaries = [
        *np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // slice_size)),
        batch.num_rows,
    ]
    return (
        batch.slice(start, end - start) for start, end in itertools.pairwise(boundaries)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
