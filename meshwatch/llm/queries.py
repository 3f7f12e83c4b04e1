"""Queries with the signature ``(spark, data_dir)`` that run each corpus operator on a directory of tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from meshwatch.llm import packing, quality, warc
from meshwatch.llm.crf import LineCrf
from meshwatch.llm.exact_dedup import find_exact_duplicates, with_dedup_columns
from meshwatch.llm.frames import WHITESPACE, utf8_bytes
from meshwatch.llm.minhash import SimilarityConfig
from meshwatch.llm.near_dedup import cluster_near_duplicates
from meshwatch.llm.sentence_pieces import encode_pieces
from meshwatch.llm.sharding import assign_shards
from meshwatch.llm.substring_dedup import cut_repeats
from meshwatch.llm.token_counts import count_tokens
from meshwatch.llm.top_k import quantize, top_k
from meshwatch.llm.vocabularies import resolve_tokenizer_path
from meshwatch.sources.tables import Table
from meshwatch.workspace import new_run_dir

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
PAGES = Table("pages", "page_id bigint, url string, html string")

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDS = 8
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024, segments=128, loss_tokens=1024)
END_ID = 0


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than 512 tokens."""
    counts = count_tokens(
        DOCUMENTS.load(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating exact duplicates."""
    docs = DOCUMENTS.load(spark, data_dir)
    links = find_exact_duplicates(docs).select(
        "doc_id", col("keep_id").alias("neighbour")
    )
    doc_sizes = docs.select(
        "doc_id",
        (length(utf8_bytes("text")) + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, links, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        DOCUMENTS.load(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, then read back and summarise them."""
    output_dir = new_run_dir(spark, "warc")
    warc.write_archives(
        warc.build_page_chunks(PAGES.load(spark, data_dir), datetime.now(UTC)),
        output_dir,
        in_order=True,
    )
    return warc.describe_pages(warc.read_archives(spark, output_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document segments into 1,024-token sequences and return each segment's position."""
    segments = tokenize_documents(DOCUMENTS.load(spark, data_dir)).drop("ids")
    return packing.pack(segments, SEQUENCE_LIMITS).drop("loss_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 80% of their four-word shingles."""
    return cluster_near_duplicates(
        DOCUMENTS.load(spark, data_dir), SimilarityConfig(words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-word passages and return per-document word counts and a hash of the remaining words."""
    normalized_text = trim(
        regexp_replace(
            utf8_bytes("document.text").cast("string"),
            rf"{WHITESPACE}{{2,}}|[\x09-\x0D]",
            " ",
        )
    )
    deduplicated = cut_repeats(DOCUMENTS.load(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document with a quality model trained without the held-out labels."""
    scored = quality.score_quality(
        DOCUMENTS.load(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= quality.DEFAULT_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the longest document with the same text, ignoring whitespace."""
    docs = DOCUMENTS.load(spark, data_dir)
    text = utf8_bytes("text").cast("string")
    dedup_key = regexp_replace(text, WHITESPACE, "").cast("binary")
    digests = docs.select("doc_id", sha2(dedup_key, 256).alias("text_sha256"))
    annotated = with_dedup_columns(
        digests, find_exact_duplicates(docs, dedup_key, rank=-length(text))
    )
    return annotated.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five others by integer inner product."""
    vectors = quantize(
        spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"),
        "embedding",
        256,
    )
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def train_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the quality model on the documents in ``data_dir``, holding out a quarter of the labels."""
    return quality.fit_quality(
        DOCUMENTS.load(spark, data_dir),
        LABELS.load(spark, data_dir).where(~_is_held_out()),
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into segments that fit in a sequence, each with a checksum of its token ids."""
    segments = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LIMITS, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens", "ids"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
