"""Exact token counting that splits large documents across tasks and realigns the overlapping chunks."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    substring,
    when,
)

from meshwatch.llm.batches import Columns, map_texts, repartition_small_input
from meshwatch.llm.frames import (
    Store,
    explode_chunk_indices,
    scratch_tables,
    valid_utf8_bytes,
)
from meshwatch.llm.vocabularies import ENCODE_BATCH_BYTES, JsonTokenizer, VocabularyFile
from meshwatch.session import get_shuffle_partitions
from meshwatch.workspace import materialize_as_parquet

_COUNTS_DDL = "doc_id long, n_bytes long, n_tokens long"
_SEGMENTS_DDL = "row_no long, doc_id long, n_bytes long, start long, head long, tail long, n_tokens long"
_OVERLAP_GROWTH_FACTOR = 8
# Matches where two adjacent characters guarantee a token boundary; see JsonTokenizer for the reasoning.
_STABLE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=[\p{L}\p{N}\p{P}\p{S}\p{M}])[ \t\r\n]|(?<=\p{L})[\p{N}\p{P}]|(?<=\p{N})[\p{L}\p{P}]"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1 << 15, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, as if its text were encoded whole.

    Texts longer than ``chunk_bytes`` are split into chunks that overlap the next by ``overlap`` bytes.
    The chunks are distributed across the cluster and encoded with offsets. Adjacent chunks are aligned
    at their first shared token boundary that is guaranteed to be context-independent. If the overlap
    has no such boundary, the chunk is retried with eight times the overlap, up to the end of the text
    if necessary. Texts are not chunked for tokenizers that offer no such guarantee.

    Null and empty texts have no tokens. Rows are counted independently, even with duplicate or null ids.
    """
    vocabulary = VocabularyFile(docs.sparkSession, tokenizer_path)
    tokenizer = vocabulary.load(JsonTokenizer)
    texts = docs.select(
        col("doc_id").cast("long"), valid_utf8_bytes("text").alias("text")
    )
    needs_chunking = lit(tokenizer.splits_locally) & (length("text") > chunk_bytes)
    with scratch_tables() as store:
        large_docs = store(
            texts.where(needs_chunking).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        overlap = max(overlap, 3 * _edge_margin_bytes(tokenizer))
        chunked_counts = materialize_as_parquet(
            _sum_segment_counts(
                _count_aligned_segments(
                    large_docs, vocabulary, chunk_bytes, overlap, store
                )
            )
        )
    unchunked_docs = repartition_small_input(texts.where(~needs_chunking))
    unchunked_counts = map_texts(
        unchunked_docs,
        partial(_count_unchunked, vocabulary),
        _COUNTS_DDL,
        ENCODE_BATCH_BYTES,
    )
    return unchunked_counts.unionByName(chunked_counts)


def _count_unchunked(vocabulary: VocabularyFile, batch: pa.RecordBatch) -> Columns:
    _, offsets = vocabulary.load(JsonTokenizer).encode(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_tokens": np.diff(offsets),
    }


def _count_aligned_segments(
    large_docs: DataFrame,
    vocabulary: VocabularyFile,
    chunk_bytes: int,
    overlap: int,
    store: Store,
) -> DataFrame:
    """Count the tokens from each chunk's first stable boundary to the first one in a later chunk."""
    pending = large_docs.withColumn(
        "chunk_no", explode_chunk_indices("text", chunk_bytes)
    )
    completed = []
    while True:
        start = col("chunk_no") * chunk_bytes
        chunk_length = least(lit(chunk_bytes + overlap), length("text") - start).cast(
            "int"
        )
        chunks = pending.select(
            "row_no",
            "doc_id",
            length("text").alias("n_bytes"),
            start.alias("start"),
            substring("text", start + 1, chunk_length).alias("text"),
        ).repartition(
            get_shuffle_partitions(large_docs.sparkSession), "row_no", "start"
        )
        encoded = map_texts(
            chunks, partial(_encode_chunks, vocabulary, chunk_bytes), _SEGMENTS_DDL
        )
        segments = store(encoded.where("head IS NOT NULL"))
        completed.append(segments.where("tail IS NOT NULL"))
        failed = segments.where("tail IS NULL")
        if failed.isEmpty():
            return reduce(DataFrame.union, completed)
        retry_chunks = failed.groupBy("row_no").agg(
            collect_list((col("start") / chunk_bytes).cast("int")).alias("chunks")
        )
        pending = large_docs.join(retry_chunks, "row_no").withColumn(
            "chunk_no", explode("chunks")
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _sum_segment_counts(segments: DataFrame) -> DataFrame:
    """Sum segment token counts per text, raising an error if the segments are not contiguous."""
    next_head = coalesce(
        lead("head").over(Window.partitionBy("row_no").orderBy("start")), "n_bytes"
    )
    alignment_error = raise_error(
        format_string("the chunks of document %s do not meet", "doc_id")
    )
    validated = segments.withColumn(
        "n_tokens",
        when(col("tail") == next_head, col("n_tokens")).otherwise(alignment_error),
    )
    return (
        validated.groupBy("row_no", "doc_id", "n_bytes")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .drop("row_no")
    )


def _encode_chunks(
    vocabulary: VocabularyFile, chunk_bytes: int, batch: pa.RecordBatch
) -> Columns:
    tokenizer = vocabulary.load(JsonTokenizer)
    chunks = batch.to_pydict()
    measure = partial(_measure_segment, tokenizer, chunk_bytes)
    segments = map(measure, chunks["text"], chunks["start"], chunks["n_bytes"])
    return chunks | dict(zip(("head", "tail", "n_tokens"), zip(*segments)))


def _edge_margin_bytes(tokenizer: JsonTokenizer) -> int:
    """Return how many bytes at a chunk's edge may belong to a truncated character or special token."""
    return 4 + max(
        (len(special.encode()) for special in tokenizer.special_strings), default=0
    )


def _measure_segment(
    tokenizer: JsonTokenizer, chunk_bytes: int, chunk: bytes, start: int, n_bytes: int
) -> tuple:
    """Return the start offset, end offset and token count of a chunk's aligned segment.

    The start is None if the chunk has no stable boundary before its overlap, in which case an earlier
    chunk must cover those bytes. The end is None if the overlap has no stable boundary.
    """
    margin = _edge_margin_bytes(tokenizer)
    is_last = start + len(chunk) == n_bytes
    body = chunk.lstrip(_CONTINUATION_BYTES)
    skipped_bytes = len(chunk) - len(body)
    text = body.decode(errors="ignore")
    encoding = tokenizer.library.encode(text, add_special_tokens=False)

    def find_next_boundary(position: int) -> tuple[int, int] | None:
        prefix = body[: position + margin - skipped_bytes].decode(errors="replace")
        for match in _STABLE_BOUNDARY_PATTERN.finditer(text, len(prefix)):
            byte_offset = skipped_bytes + len(text[: match.start()].encode())
            if not is_last and byte_offset > len(chunk) - margin:
                break
            if encoding.char_to_word(match.start() - 1) != encoding.char_to_word(
                match.start()
            ):
                return start + byte_offset, encoding.char_to_token(match.start())
        return (n_bytes, len(encoding)) if is_last else None

    head = find_next_boundary(0) if start else (0, 0)
    if head is None or head[0] >= min(start + chunk_bytes + margin, n_bytes):
        return None, None, None
    tail = find_next_boundary(chunk_bytes)
    return (head[0], tail[0], tail[1] - head[1]) if tail else (head[0], None, None)
