"""Import Kafka topics into the message logs used by the jobs, and export those logs to Kafka.

Requires Spark's Kafka connector, ``org.apache.spark:spark-sql-kafka-0-10``, on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from meshwatch.sources.tables import SENSOR_MESSAGES
from meshwatch.streaming import micro_batches
from meshwatch.workspace import cached


def import_topics(
    spark: SparkSession,
    servers: str,
    pattern: str,
    output: str,
    options: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Copy the matching Kafka topics, from their earliest offsets, to the log ``output/messages``.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger=1000000``.
    """
    kafka_options = connector_options(
        servers, options, subscribePattern=pattern, startingOffsets="earliest"
    )
    return start_message_log(
        spark.readStream.format("kafka").options(**kafka_options).load(), output, every
    )


def connector_options(
    servers: str, options: Sequence[str], **defaults: str
) -> dict[str, str]:
    """Build the Kafka connector options. ``name=value`` entries in ``options`` override the defaults."""
    return (
        {"kafka.bootstrap.servers": servers}
        | defaults
        | dict(option.split("=", 1) for option in options)
    )


def start_message_log(
    records_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Assign ids from a global sequence to streaming Kafka records and append them to ``output/messages``.

    Kafka only guarantees ordering within a partition. Ids preserve that order and the order of
    micro-batches. The output includes config log columns, so it can serve as a message or config log.
    """
    spark = records_df.sparkSession
    micro_batches.init_topic_log(spark, f"{output}/messages")
    last_id_state = micro_batches.StateValue(spark, f"{output}/_last_id")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_id = last_id_state.load(batch_id, 0)
        offset_aggs = F.max("offset").alias("last"), expr(
            "max(offset) - min(offset) + 1 AS span"
        )
        with cached(batch_df), cached(
            batch_df.groupBy("topic", "partition").agg(*offset_aggs)
        ) as ranges_df:
            # Map each partition's offsets to the id range after the previous partition's to avoid sorting records.
            end_id = (
                F.sum("span").over(Window.orderBy("topic", "partition"))
                + previous_max_id
            )
            shifts_df = ranges_df.select(
                "topic", "partition", (end_id - col("last")).alias("shift")
            )
            messages_df = batch_df.join(shifts_df, ["topic", "partition"]).selectExpr(
                "offset + shift AS message_id",
                "offset + shift AS config_id",
                "topic",
                "timestamp AS appended_at",
                "timestamp AS published_at",
                "string(key) AS message_key",
                "string(value) AS payload",
            )
            micro_batches.write_by_topic(messages_df, f"{output}/messages", batch_id)
            last_id_state.save(
                batch_id,
                previous_max_id + (ranges_df.agg(F.sum("span")).first()[0] or 0),
            )

    return micro_batches.start(records_df, output, append_batch, every)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages_df.selectExpr("topic", "message_key AS key", "payload AS value")


def export_log(
    spark: SparkSession,
    message_log: str,
    servers: str,
    output: str,
    options: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Publish a log's messages to their Kafka topics at least once, checkpointing to ``output``."""
    writer = micro_batches.create_stream_writer(
        to_kafka_records(SENSOR_MESSAGES.stream(spark, message_log)), output, every
    )
    return writer.format("kafka").options(**connector_options(servers, options)).start()
