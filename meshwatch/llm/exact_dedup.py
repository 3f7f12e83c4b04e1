"""Exact deduplication by 128-bit hash, verified byte by byte. No Python runs on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unhex

from meshwatch.llm.frames import (
    filter_by_ids,
    scratch_tables,
    split_by_bloom_filter,
    utf8_bytes,
    with_group_leaders,
)
from meshwatch.workspace import materialize_as_parquet


def md5(content: Column) -> Column:
    """Return the 128-bit MD5 hash as 16 bytes."""
    return unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    rank: Column | None = None,
    digest: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for each document with duplicated content.

    ``content`` is the deduplication key. It defaults to the text, with null treated as empty. Each
    duplicate group keeps the document with the lowest ``rank``, breaking ties by smallest id.

    The first step shuffles only ids and hashes. The second compares the contents of documents that share
    a hash, so hash collisions never cause false matches. Both steps use salting to split large groups.

    Repeated rows count towards ``group_size`` but are returned once. An id with several different
    contents gets the smallest of their ``keep_id`` values. Rows with a null id are ignored.
    """
    groups_df = _group_by_content(
        docs, utf8_bytes("text") if content is None else content, rank, digest
    )
    duplicates_df = groups_df.groupBy("doc_id").agg(
        F.min(struct("keep_id", "group_size")).alias("group")
    )
    return materialize_as_parquet(duplicates_df.select("doc_id", "group.*"))


def with_dedup_columns(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Set ``keep_id``, ``group_size`` and ``kept`` on every row from ``find_exact_duplicates`` output."""
    joined_df = df.drop("keep_id", "group_size").join(duplicates_df, "doc_id", "left")
    keep_id = coalesce("keep_id", "doc_id")
    return joined_df.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def drop_copies(
    docs: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Keep one row per distinct content, chosen as in ``find_exact_duplicates``, plus all null-id rows.

    Rows are matched on both id and content, so no content is lost when an id is reused.
    """
    content = utf8_bytes("text") if content is None else content
    duplicates_df = _group_by_content(docs, content, rank, md5)
    candidates_df, unmatched_df = split_by_bloom_filter(docs, duplicates_df)
    keyed_df = candidates_df.select(
        "doc_id", md5(content).alias("digest"), struct("*").alias("row")
    )
    retained_df = keyed_df.join(duplicates_df, ["doc_id", "digest"], "left").where(
        "doc_id = coalesce(keep_id, doc_id)"
    )
    return unmatched_df.union(
        retained_df.dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def _group_by_content(
    docs: DataFrame,
    content: Column,
    rank: Column | None,
    digest: Callable[[Column], Column],
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each (``doc_id``, ``digest``) with duplicated content."""
    valid_df = docs.where(col("doc_id").isNotNull())
    hashes_df = valid_df.select("doc_id", digest(content).alias("digest"))
    with scratch_tables() as store:
        candidates_df = store(
            with_group_leaders(hashes_df, ["digest"])
            .where("group_size > 1")
            .select("doc_id")
        )
        contents_df = filter_by_ids(valid_df, candidates_df).select(
            "doc_id",
            content.alias("content"),
            (lit(0) if rank is None else rank).alias("rank"),
        )
        keyed_df = contents_df.withColumns(
            dict.fromkeys(["digest", "own_digest"], digest(col("content")))
        )
        groups_df = with_group_leaders(
            keyed_df, ["digest", "content"], col("rank")
        ).where("group_size > 1")
        duplicates_df = groups_df.selectExpr(
            "doc_id", "own_digest AS digest", "leader AS keep_id", "group_size"
        )
        return materialize_as_parquet(duplicates_df.distinct())
