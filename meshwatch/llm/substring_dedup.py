"""Substring deduplication: remove passages found in an earlier document using super-k-mer partitioning."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, length, struct

from meshwatch.llm.batches import (
    Columns,
    to_record_batch,
    binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    rewrite_texts,
    repartition_small_input,
    sums,
    wrap_documents,
)
from meshwatch.llm.frames import split_by_bloom_filter, utf8_bytes
from meshwatch.llm.super_kmers import SuperKmers, gram_hashes
from meshwatch.llm.words import Words
from meshwatch.session import get_shuffle_partitions
from meshwatch.sources.tables import arrow_schema
from meshwatch.workspace import materialize_as_parquet

_SPANS_DDL = "doc_id long, start int, end int"
_SLICE_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20
_COMPACTION_INTERVAL_BYTES = 32 << 20
_MAX_FREQUENT_GRAMS = 1 << 20
_MIN_SLICE_FREQUENCY = 3


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, frequency_threshold: int = 256
) -> DataFrame:
    """Return ``doc_id`` and the word ``spans`` covered by windows that also occur under a smaller id.

    A window is ``window`` consecutive words of one document. Spans have ``start`` and ``end`` and may
    overlap. Consecutive windows with the same minimiser are shuffled to its bucket as one string, then
    compared word by word using a sort, so hashes affect only partitioning.

    Two measures limit bucket skew from common passages. Identical strings are deduplicated both before
    and after the shuffle. N-grams seen more than ``frequency_threshold`` times are used as minimisers only
    as a last resort, so windows extending past a common passage are bucketed by their other words.

    Duplicates within one id are ignored. Texts shorter than ``window`` and rows with a null id are skipped.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    ).where("doc_id IS NOT NULL")
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        2 * get_shuffle_partitions(spark),
    )
    texts = repartition_small_input(texts)
    demoted = spark.sparkContext.broadcast(
        _find_frequent_grams(texts, window, frequency_threshold)
    )
    bundles = map_texts(
        texts,
        partial(_bucket_super_kmers, window, demoted, buckets),
        "bucket long, bundle binary",
        _SLICE_BYTES,
    )
    schema = arrow_schema(_SPANS_DDL)

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        incoming_runs = (
            SuperKmers.unpack(bundle.as_py())
            for batch in batches
            for bundle in batch["bundle"]
        )
        for duplicates in _find_bucket_duplicates(incoming_runs, window):
            doc_ids, starts, window_counts = (
                duplicates.heads[name].copy() for name in ("doc_id", "start", "windows")
            )
            yield to_record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "end": starts + window_counts + window - 1,
                },
                schema,
            )

    spans = bundles.groupBy("bucket").applyInArrow(find_bucket_spans, _SPANS_DDL)
    return materialize_as_parquet(
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages, returning ``document``, ``n_words`` and ``n_removed`` for each input row.

    Words are removed with their trailing whitespace. Everything else, including null texts, is unchanged.
    Only documents that may contain duplicate spans are shuffled.
    """
    duplicate_spans = find_duplicate_spans(docs, window)
    candidates, unaffected = split_by_bloom_filter(
        wrap_documents(docs), duplicate_spans
    )
    docs_with_spans = candidates.join(duplicate_spans, "doc_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return rewrite_texts(docs_with_spans, _remove_spans, "n_words long, n_removed long")


def _find_frequent_grams(
    texts: DataFrame, window: int, frequency_threshold: int
) -> np.ndarray:
    """Return the sorted hashes of the most frequent n-grams, up to a limit. They affect only partitioning."""

    def count_grams(batch: pa.RecordBatch) -> Columns:
        grams, counts = np.unique(
            gram_hashes(Words.of(*flatten_bytes(batch["text"])), window),
            return_counts=True,
        )
        return {
            "gram": grams[counts >= _MIN_SLICE_FREQUENCY],
            "seen": counts[counts >= _MIN_SLICE_FREQUENCY],
        }

    partial_counts = map_texts(texts, count_grams, "gram long, seen long", _SLICE_BYTES)
    counts = partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen"))
    top_grams = (
        counts.where(col("seen") > frequency_threshold)
        .orderBy(desc("seen"), "gram")
        .limit(_MAX_FREQUENT_GRAMS)
    )
    return np.sort(top_grams.toArrow()["gram"].to_numpy().astype(np.uint64))


def _bucket_super_kmers(
    window: int, demoted: Broadcast, buckets: int, batch: pa.RecordBatch
) -> Columns:
    runs = SuperKmers.cut(
        batch["doc_id"].to_numpy(),
        Words.of(*flatten_bytes(batch["text"])),
        window,
        demoted.value,
    )
    bundles = dict(SuperKmers.join(runs.settle_copies()).bundles(buckets))
    return {"bucket": list(bundles), "bundle": list(bundles.values())}


def _find_bucket_duplicates(
    incoming_runs: Iterator[SuperKmers], window: int
) -> Iterator[SuperKmers]:
    buffered, bytes_since_compaction = [], 0
    for runs in incoming_runs:
        buffered.append(runs)
        bytes_since_compaction += runs.strings.nbytes + runs.heads.nbytes
        if bytes_since_compaction > _COMPACTION_INTERVAL_BYTES:
            unresolved, duplicates = SuperKmers.join(buffered).settle_copies()
            buffered, bytes_since_compaction = [unresolved], 0
            yield duplicates
    unresolved, duplicates = SuperKmers.join(buffered).settle_copies()
    yield duplicates
    yield unresolved.repeated_windows(window)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    words = Words.of(data, offsets)
    doc_indices = batch["spans"].value_parent_indices().to_numpy()
    spans = batch["spans"].flatten()
    start_counts, end_counts = (
        np.bincount(
            words.offsets[doc_indices]
            + np.minimum(spans.field(bound), words.counts[doc_indices]),
            minlength=len(words) + 1,
        )
        for bound in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    removed_indices = np.flatnonzero(is_removed)
    starts = words.starts[removed_indices]
    ends = np.minimum(
        np.append(words.starts, len(data))[removed_indices + 1],
        offsets[np.searchsorted(offsets, starts, "right")],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    bytes_removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return {
        "text": binary_array(data[keep_mask], offsets - bytes_removed_before),
        "n_words": words.counts,
        "n_removed": sums(is_removed, words.offsets),
    }
