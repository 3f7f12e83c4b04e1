"""Read and write web archives as a chunk table, with one row per record id and chunk number.

Payloads of any size are streamed through tasks in chunks, and their digests are computed incrementally.
Every row repeats its record's WARC and HTTP headers, so filtering on them keeps or drops whole records.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    when,
)

from meshwatch.llm.batches import Columns, map_batches
from meshwatch.llm.exact_dedup import find_exact_duplicates
from meshwatch.llm.frames import (
    explode_chunk_indices,
    salted_join,
    split_by_bloom_filter,
    utf8_bytes,
)
from meshwatch.llm.warc_files import Chunk, field_pattern, read_archive, write_files
from meshwatch.sources import files
from meshwatch.workspace import materialize_as_parquet

CHUNK_BYTES = 1 << 16

_CHUNKS_DDL = (
    "record_id string, chunk_no int, is_last boolean, warc_head string, http_head binary, data binary, "
    "payload_bytes long, payload_digest string"
)
_WRITE_COLUMNS = Chunk._fields[:6]
_INDEX_DDL = "record_id string, file string, offset long, length long"
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4_096
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header(name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    return nullif(regexp_extract("warc_head", field_pattern(name), 1), lit(""))


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime,
    min_revisit_bytes: int = 1_000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record for each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response, and the others become revisit records that refer to it and have no payload. A null ``html``
    becomes an empty payload, a null ``url`` becomes ``about:blank``, and spaces and control characters in
    URLs become ``%20``. Duplicate rows produce identical records. Rows with a null id are responses.
    """
    payloads = pages.select(
        col("page_id").cast("long").alias("doc_id"),
        "url",
        utf8_bytes("html").alias("payload"),
    )
    duplicates = find_exact_duplicates(
        payloads.where(length("payload") >= min_revisit_bytes),
        col("payload"),
        bitwise_not("doc_id"),
    )
    revisits = duplicates.where("doc_id != keep_id").drop("group_size")
    candidates, responses = split_by_bloom_filter(payloads, revisits)
    records = candidates.join(revisits, "doc_id", "left").unionByName(
        responses, allowMissingColumns=True
    )

    is_revisit = col("keep_id").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    records = records.withColumns(
        {
            "record_id": _record_id(
                coalesce(
                    col("doc_id").cast("string"), concat_ws(" ", "url", sha1("payload"))
                )
            ),
            "http_head": _format_header("HTTP/1.1 200 OK", http_fields).cast("binary"),
            "body": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit("about:blank")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("keep_id").cast("string")),
        "Page-ID": col("doc_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head").cast("long") + length("body"),
    }
    warc_df = records.select(
        "record_id",
        _format_header("WARC/1.1", warc_fields).alias("warc_head"),
        "http_head",
        "body",
    )
    start = col("chunk_no") * chunk_bytes
    chunk_columns = {
        "data": substring("body", start + 1, lit(chunk_bytes)),
        "is_last": length("body") - start <= chunk_bytes,
    }
    exploded_df = warc_df.withColumn(
        "chunk_no", explode_chunk_indices("body", chunk_bytes)
    )
    return exploded_df.withColumns(chunk_columns).select(*_WRITE_COLUMNS)


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    file_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Add ``.warc.gz`` files to a directory and return each record's ``file``, ``offset`` and ``length``.

    Chunks are first repartitioned by record, deduplicated and sorted. Set ``in_order`` to skip this if
    they are still ordered as ``build_page_chunks`` or ``read_archives`` produced them. The job fails if a
    record has a missing chunk or its payload does not match the declared length and digest. Empty input
    writes no files.
    """
    spark = chunks.sparkSession
    files.make_folder(spark, output_dir)
    prefix = f"{files.to_arrow_uri(spark, output_dir)}/{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        chunk_iter = (chunk for values in columns for chunk in map(Chunk, *values))
        index_rows = write_files(
            chunk_iter,
            f"{prefix}-{TaskContext.get().partitionId():06}",
            file_bytes,
            gzip_level,
        )
        return _iter_column_batches(
            ((row, 0) for row in index_rows), ("record_id", "file", "offset", "length")
        )

    chunks = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        key_columns = ["record_id", "chunk_no"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(key_columns)
            .sortWithinPartitions(key_columns)
        )
    return materialize_as_parquet(map_batches(chunks, write_partition, _INDEX_DDL))


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into a chunk table. A corrupt file fails the job.

    ``payload_bytes`` and ``payload_digest`` are cumulative: in a record's last chunk they cover the
    whole payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        chunks = (
            chunk
            for path in paths
            for chunk in read_archive(files.encode_as_uri(path), chunk_bytes)
        )
        return _iter_column_batches(
            (
                (chunk, len(chunk.data) + len(chunk.warc_head) + len(chunk.http_head))
                for chunk in chunks
            ),
            Chunk._fields,
        )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_batches(
        reader.load(input_dir).select("path"), read_partition, _CHUNKS_DDL
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    For a revisit, the payload columns and ``refers_to`` (a page id) come from the referenced response,
    and are null if that response is missing.
    """
    page_id = header("Page-ID").try_cast("long").alias("page_id")
    record_type = header("WARC-Type").alias("record_type")
    target = header("WARC-Refers-To").alias("target")
    records = materialize_as_parquet(
        chunks.where("is_last").select(
            page_id, "payload_bytes", "payload_digest", record_type, "record_id", target
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).drop("target")
    renamed_df = originals.withColumnsRenamed(
        {"record_id": "target", "page_id": "refers_to"}
    )
    targets = renamed_df.drop("record_type").distinct()
    revisits = salted_join(
        records.where(is_revisit).select("page_id", "record_type", "target"),
        targets,
        "target",
        "page_id",
        "left",
    )
    return originals.drop("record_id").unionByName(
        revisits.drop("target"), allowMissingColumns=True
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(name: Column) -> Column:
    """Build a version 3 UUID, so that the same page always gets the same record id."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_column_batches(
    sized_rows: Iterable[tuple[tuple, int]], column_names: tuple[str, ...]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        buffered_bytes += size
        if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
            yield dict(zip(column_names, zip(*rows)))
            rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))
