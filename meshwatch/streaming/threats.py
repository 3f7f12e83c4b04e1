"""Threat monitoring queries: hourly threat counts, sensor status and pings to flagged IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, when
from pyspark.sql.streaming import StreamingQuery

from meshwatch.functions.clock import truncate_to_hour
from meshwatch.functions.json_fields import read_fields, text
from meshwatch.operators.envelopes import parse_predictions
from meshwatch.records import PINGED_KEY
from meshwatch.sources.tables import FLAGGED_IPS, PREDICTION_MESSAGES, SENSOR_MESSAGES
from meshwatch.streaming import micro_batches
from meshwatch.streaming.keyed_table import KeyedTable

HOURS_DDL = "client_id string, hour_start timestamp, scored bigint, flagged bigint"
SENSORS_DDL = (
    "sensor_id bigint, last_message_id bigint, last_seen timestamp, prediction int, "
    "scored bigint, flagged bigint, first_flagged timestamp"
)
PINGS_DDL = "message_id bigint, topic string, pinged_ip string"


def hours_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``count_by_hour``."""
    return KeyedTable(spark, f"{output}/hours", HOURS_DDL, ["client_id", "hour_start"])


def sensors_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``track_sensors``."""
    return KeyedTable(spark, f"{output}/sensors", SENSORS_DDL, ["sensor_id"])


def count_by_hour(
    spark: SparkSession, prediction_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert counts of scored and flagged readings per client and event-time hour into ``output/hours``.

    There is no watermark, so late-arriving messages always update their event-time hour.
    """
    hourly_counts_df = (
        parse_predictions(
            PREDICTION_MESSAGES.stream(spark, prediction_log, in_order=False),
            "client_id",
            "event_time",
        )
        .groupBy("client_id", truncate_to_hour("event_time").alias("hour_start"))
        .agg(count("*").alias("scored"), F.sum("prediction").alias("flagged"))
    )
    return micro_batches.start_stateful(
        hourly_counts_df, output, hours_table(spark, output).upsert, every
    )


def track_sensors(
    spark: SparkSession, prediction_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest prediction by event time and cumulative statistics into ``output/sensors``."""
    prediction_struct = struct(
        col("event_time").alias("last_seen"),
        col("message_id").alias("last_message_id"),
        "prediction",
    )
    status_df = (
        parse_predictions(
            PREDICTION_MESSAGES.stream(spark, prediction_log, in_order=False),
            "sensor_id",
            "event_time",
        )
        .groupBy("sensor_id")
        .agg(
            F.max(prediction_struct).alias("latest"),
            count("*").alias("scored"),
            F.sum("prediction").alias("flagged"),
            F.min(when(col("prediction") == 1, col("event_time"))).alias(
                "first_flagged"
            ),
        )
        .select("sensor_id", "latest.*", "scored", "flagged", "first_flagged")
    )
    return micro_batches.start_stateful(
        status_df, output, sensors_table(spark, output).upsert, every
    )


def screen_pings(
    spark: SparkSession,
    message_log: str,
    flagged_ips: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write messages that ping a flagged IP address to ``output/pings``.

    Addresses must match exactly. The IP list is reloaded for every micro-batch, and Spark broadcasts
    it only while it is small enough.
    """
    parsed_df = read_fields(
        SENSOR_MESSAGES.stream(spark, message_log, in_order=False),
        pinged=text(PINGED_KEY),
    )
    pings_df = parsed_df.select(
        "message_id", "topic", trim("pinged").alias("pinged_ip")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_ips_df = FLAGGED_IPS.read(spark, flagged_ips).select(
            trim("ip_address").alias("pinged_ip")
        )
        matched_df = batch_df.join(
            flagged_ips_df.where("pinged_ip != ''"), "pinged_ip", "semi"
        )
        micro_batches.write_batch(matched_df, f"{output}/pings", batch_id)

    return micro_batches.start(pings_df, output, process_batch, every)
