"""Build training sequences by vector bin packing, with limits on tokens, segments and loss tokens."""

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from meshwatch.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    ranges,
    repartition_small_input,
)
from meshwatch.llm.frames import valid_utf8_bytes
from meshwatch.llm.vocabularies import ENCODE_BATCH_BYTES, JsonTokenizer, VocabularyFile
from meshwatch.session import ship_package
from meshwatch.workspace import materialize_as_parquet


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, segments and tokens that contribute to the loss."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"all limits must be positive: {self}")


def tokenize_and_split(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    end_id: int,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples into segments, splitting any example that exceeds the sequence limits.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then
    ``end_id``. Prompt tokens are excluded from the loss. A null or empty text contributes only
    ``end_id``. Each row is a separate example, even if its ``doc_id`` is duplicated or null.

    Each segment has ``doc_id``, ``start``, ``length``, ``loss_tokens`` (the number of trailing tokens
    that contribute to the loss), ``doc_tokens`` and ``ids`` (little-endian 32-bit integers).
    """
    vocabulary = VocabularyFile(examples.sparkSession, tokenizer_path)
    prompts = valid_utf8_bytes(prompt) if prompt else lit(b"")
    texts = examples.select(
        "doc_id", valid_utf8_bytes("text").alias("text"), prompts.alias("prompt")
    )
    schema = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
    return map_texts(
        repartition_small_input(texts),
        partial(_tokenize_and_split_batch, vocabulary, limits, end_id),
        schema,
        ENCODE_BATCH_BYTES,
    )


def pack(
    segments: DataFrame, limits: SequenceLimits, pool_size: int = 16_384
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to segments from ``tokenize_and_split``. ``ids`` is optional.

    Segments are hash-partitioned into pools of about ``pool_size``, which mixes sources and makes the
    result independent of the input layout. Each pool is packed with the dot-product heuristic of
    Panigrahy et al. (2011). Sequence ids are unique but not consecutive. A segment that exceeds the
    limits raises an error.
    """
    ship_package(segments.sparkSession)
    materialized = materialize_as_parquet(segments.drop("sequence_id", "offset"))
    num_pools = max(math.ceil(materialized.count() / pool_size), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                (name, "ascending")
                for name in ("doc_id", "start", "length", "loss_tokens")
            ]
        )
        lengths = pool["length"].to_numpy()
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        sequence_ids, offsets = fill_sequences(demands, np.array(astuple(limits)))
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids * num_pools + key[0].as_py()]
        )
        return packed.append_column("offset", [offsets])

    pooled = materialized.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "start"), lit(num_pools))
    )
    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and ``segments`` for building attention and loss masks."""
    fields = "offset", "length", "loss_tokens", "doc_id", "start"
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct(*fields, "ids"))).alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, 4 * limits.tokens, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "segments"
        ),
    )


def fill_sequences(
    demands: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and token offset assigned to each row of ``demands``.

    Sequences are filled one at a time. Among the segments that fit, each step picks the one whose demand
    has the largest dot product with the remaining capacity. Dimensions are weighted by mean demand.
    """
    if (demands > limits).any():
        raise ValueError(f"a piece exceeds the limits {limits.tolist()}")
    unique_demands, group_ids, remaining_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(group_ids, kind="stable")
    group_ends = np.cumsum(remaining_counts)
    weighted_demands = unique_demands * (
        demands.mean(axis=0) / limits.astype(float) ** 3
    )
    demands_by_dim = unique_demands.T.copy()
    sequence_ids, offsets = np.zeros((2, len(demands)), np.int64)
    sequence_id, capacity = 0, limits.copy()
    for _ in range(len(demands)):
        if (
            not capacity.all()
            or not (
                fits := (remaining_counts > 0)
                & (demands_by_dim <= capacity[:, None]).all(axis=0)
            ).any()
        ):
            sequence_id = sequence_id + 1
            capacity = limits.copy()
            fits = remaining_counts > 0
        best_group = np.where(fits, weighted_demands @ capacity, -1).argmax()
        segment = order[group_ends[best_group] - remaining_counts[best_group]]
        sequence_ids[segment], offsets[segment] = sequence_id, limits[0] - capacity[0]
        remaining_counts[best_group] -= 1
        capacity -= unique_demands[best_group]
    return sequence_ids, offsets


def _tokenize_and_split_batch(
    vocabulary: VocabularyFile,
    limits: SequenceLimits,
    end_id: int,
    batch: pa.RecordBatch,
) -> Columns:
    tokenizer = vocabulary.load(JsonTokenizer)
    prompts = tokenizer.encode(batch["prompt"])
    completions = tokenizer.encode(batch["text"])
    end_token, separator = (
        pa.scalar(value, pa.large_binary())
        for value in (end_id.to_bytes(4, "little"), b"")
    )
    token_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            binary_array(*prompts), binary_array(*completions), end_token, separator
        )
    )
    total_lengths = np.diff(offsets) // 4
    prompt_lengths = np.diff(prompts[1])
    strides = np.where(
        total_lengths - prompt_lengths > limits.loss_tokens,
        min(limits.tokens, limits.loss_tokens),
        limits.tokens,
    )
    segment_counts = -(-total_lengths // strides)
    example_idx = np.repeat(np.arange(len(total_lengths)), segment_counts)
    starts = (
        ranges(np.zeros_like(segment_counts), segment_counts) * strides[example_idx]
    )
    lengths = np.minimum(strides[example_idx], total_lengths[example_idx] - starts)
    return {
        "doc_id": batch["doc_id"].take(example_idx),
        "start": starts,
        "length": lengths,
        "loss_tokens": np.clip(
            starts + lengths - prompt_lengths[example_idx], 0, lengths
        ),
        "doc_tokens": total_lengths[example_idx],
        "ids": binary_array(token_bytes, 4 * lengths_to_offsets(lengths)),
    }
