"""Ingestion queries: requests, messages, payload keys and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from meshwatch import topics
from meshwatch.functions.clock import format_utc_timestamp
from meshwatch.operators import envelopes, payload_keys
from meshwatch.sources.tables import (
    INGEST_REQUESTS,
    SENSOR_ARCHIVE,
    SENSOR_MESSAGES,
    read_output,
)
from meshwatch.streaming import archive, ingestion
from meshwatch.workspace import new_run_dir


def ingest_sensor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return the topic, key and envelope published for each accepted request."""
    output_dir = new_run_dir(spark, "ingest")
    ingestion.ingest_requests(
        spark, INGEST_REQUESTS.path(data_dir), output_dir
    ).awaitTermination()
    return read_output(spark, f"{output_dir}/messages", envelopes.ENVELOPE_DDL).select(
        col("message_id").alias("request_id"),
        "topic",
        format_utc_timestamp("appended_at").alias("date_time"),
        "key_count",
        "message_key",
        "payload",
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rejected requests, each with its first validation failure."""
    validated = envelopes.validate_requests(INGEST_REQUESTS.load(spark, data_dir))
    return envelopes.get_rejected_requests(validated).distinct()


def parse_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all client-topic messages into typed records; values of the wrong type become null."""
    output_dir = new_run_dir(spark, "records")
    ingestion.parse_records(
        spark, SENSOR_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return spark.read.schema(envelopes.TYPED_RECORD_DDL).parquet(
        f"{output_dir}/records"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload schema: counts and first/last seen times per key and JSON type."""
    return payload_keys.profile_keys(SENSOR_MESSAGES.load(spark, data_dir))


def archive_sensor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append archive-topic messages to the archive and return all rows with their origin."""
    output_dir = new_run_dir(spark, "archive")
    archive.archive_messages(
        spark,
        SENSOR_MESSAGES.path(data_dir),
        output_dir,
        start_from=SENSOR_ARCHIVE.path(data_dir),
    ).awaitTermination()
    archive_df = archive.Archive(spark, output_dir).read()
    message_id = col(payload_keys.SOURCE_MESSAGE)
    return archive_df.select(
        when(message_id.isNull(), "archive").otherwise("stream").alias("origin"),
        coalesce(message_id, "archive_id").alias("source_id"),
        *payload_keys.BASE_COLUMNS,
    )


def archive_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that incoming messages would add to the archive, with message statistics."""
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(
        topics.matches_pattern(topics.ARCHIVE_PATTERN)
    )
    incoming = archive.with_client(messages).where(isnotnull("client_id"))
    return payload_keys.find_new_columns(incoming, SENSOR_ARCHIVE.load(spark, data_dir))


def archive_fill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one archive column per payload key and return the populated cells, unpivoted."""
    table = archive.Archive(spark, new_run_dir(spark, "archive"))
    table.create_if_missing(SENSOR_ARCHIVE.load(spark, data_dir))
    return payload_keys.unpivot_key_columns(table.read())
