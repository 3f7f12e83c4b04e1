"""Streaming jobs that deduplicate messages and detect late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, sha2, unhex, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from meshwatch.functions.json_fields import read_fields, timestamp_field
from meshwatch.operators.ordering import RANGE, Ordered
from meshwatch.records import TIME_KEY
from meshwatch.sources import files
from meshwatch.sources.tables import PREDICTION_MESSAGES, SENSOR_MESSAGES
from meshwatch.streaming import micro_batches
from meshwatch.workspace import cached

LATE_DDL = (
    "message_id bigint, topic string, event_time timestamp, watermark timestamp, "
    "seconds_late bigint"
)


def drop_resends(
    spark: SparkSession, prediction_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a log by payload text, writing each first occurrence to ``output/messages``.

    The state store maps each payload's SHA-256 digest to its first message id, so duplicates are
    detected no matter how late they arrive, and each micro-batch looks up only its own digests.
    """
    messages_dir = f"{output}/messages"
    files.make_folder(spark, messages_dir)
    messages_df = PREDICTION_MESSAGES.stream(spark, prediction_log).where(
        isnotnull("payload")
    )
    digest = unhex(sha2("payload", 256)).alias("digest")
    first_ids_df = (
        messages_df.groupBy(digest)
        .agg(F.min("message_id").alias("first_id"))
        .drop("digest")
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids_df = batch_df.where(isnotnull("first_id")).selectExpr(
            "first_id AS message_id"
        )
        micro_batches.write_batch(
            batch_df.drop("first_id").join(ids_df, "message_id", "semi"),
            messages_dir,
            batch_id,
        )

    combined_df = messages_df.unionByName(first_ids_df, allowMissingColumns=True)
    return micro_batches.start_stateful(combined_df, output, deduplicate_batch, every)


def find_late_messages(
    spark: SparkSession, message_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Write messages whose event time is behind their topic's watermark to ``output/late``.

    A topic's watermark is the maximum event time of its preceding messages.
    """
    parsed_df = read_fields(
        SENSOR_MESSAGES.stream(spark, message_log), event_time=timestamp_field(TIME_KEY)
    )
    events_df = parsed_df.select("message_id", "topic", "event_time").where(
        isnotnull("event_time")
    )
    watermarks = micro_batches.StateTable(
        spark, f"{output}/_watermarks", "topic string, event_time timestamp"
    )

    def write_late_messages(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            ordered_events = Ordered.by_id(batch_df, "message_id").after(
                watermarks.load(batch_id)
            )
            watermarked_df = ordered_events.running_max(
                ["topic"], "event_time", "watermark"
            ).drop(RANGE)
            delay = unix_seconds("watermark") - unix_seconds("event_time")
            late_df = watermarked_df.withColumn("seconds_late", delay).where(delay > 0)
            micro_batches.write_batch(late_df, f"{output}/late", batch_id)
            max_event_time = F.max("event_time").alias("event_time")
            watermarks.save(
                batch_id, ordered_events.rows.groupBy("topic").agg(max_event_time)
            )

    return micro_batches.start(events_df, output, write_late_messages, every)
