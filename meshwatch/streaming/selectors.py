"""Streaming queries for the four feature selectors: config tracking, topic merging and drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions.json_fields import number_array_field, read_fields
from meshwatch.functions.statistics import name_at
from meshwatch.operators import configs, drift
from meshwatch.operators.envelopes import mark_processed
from meshwatch.records import MEASURE_KEYS
from meshwatch.sources.tables import CONFIG_MESSAGES, SENSOR_MESSAGES
from meshwatch.streaming import micro_batches
from meshwatch.streaming.keyed_table import KeyedTable
from meshwatch.workspace import cached, scratch_folder

LATEST_CONFIGS_DDL = (
    "selector string, config_id bigint, published_at timestamp, features array<string>, "
    "mse double, accuracy double, versions bigint"
)
MERGED_DDL = (
    "message_id bigint, selector string, marked boolean, key_count int, payload string"
)
ALARMS_DDL = "topic string, feature string, message_id bigint, window_size bigint, window_mean double"


def track_configs(
    spark: SparkSession, config_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each selector's latest valid config into the ``output/configs`` table."""
    latest_df = configs.get_latest_configs(CONFIG_MESSAGES.stream(spark, config_log))
    selector_configs_df = latest_df.select(
        topics.get_config_selector().alias("selector"), *latest_df.columns[1:]
    )
    return micro_batches.start_stateful(
        selector_configs_df, output, configs_table(spark, output).upsert, every
    )


def configs_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``track_configs``."""
    return KeyedTable(spark, f"{output}/configs", LATEST_CONFIGS_DDL, ["selector"])


def merge_topics(
    spark: SparkSession,
    message_log: str,
    config_log: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the selectors' sensor topics into ``output/messages``.

    A message is marked as processed if its selector had published a valid config by the time it
    arrived; otherwise it passes through unchanged. A single query reads both logs so that each
    micro-batch sees configs and messages up to the same point in time.
    """
    readings_df = SENSOR_MESSAGES.stream(spark, message_log)
    readings_df = readings_df.where(col("topic").isin(*topics.SENSOR_TOPICS))
    valid_configs_df = configs.parse_valid_configs(
        CONFIG_MESSAGES.stream(spark, config_log), topics.CONFIG_TOPICS
    )
    config_events_df = valid_configs_df.select(
        topics.lookup_by_topic(
            dict(zip(topics.CONFIG_TOPICS, topics.SENSOR_TOPICS))
        ).alias("topic"),
        unix_micros("published_at").alias("configured_at"),
    )
    first_config_state = micro_batches.StateValue(spark, f"{output}/_first_configs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_config_ts = first_config_state.load(batch_id, {})
        with cached(batch_df):
            new_configs_df = (
                batch_df.where(isnotnull("configured_at"))
                .groupBy("topic")
                .min("configured_at")
            )
            for topic, configured_at in new_configs_df.collect():
                first_config_ts[topic] = min(
                    configured_at, first_config_ts.get(topic, configured_at)
                )
            has_config = coalesce(
                topics.lookup_by_topic(first_config_ts) <= unix_micros("appended_at"),
                lit(False),
            )
            extra_cols = {
                "selector": topics.get_message_selector(),
                "marked": has_config,
            }
            merged_df = mark_processed(read_fields(batch_df), has_config).withColumns(
                extra_cols
            )
            messages_df = micro_batches.onward(
                merged_df, topics.PROCESSED_TOPIC, *extra_cols, "key_count"
            )
            micro_batches.write_batch(messages_df, f"{output}/messages", batch_id)
        first_config_state.save(batch_id, first_config_ts)

    combined_df = readings_df.unionByName(config_events_df, allowMissingColumns=True)
    return micro_batches.start(combined_df, output, process_batch, every)


def watch_drift(
    spark: SparkSession,
    message_log: str,
    output: str,
    sensor_topics: Sequence[str] = topics.SENSOR_TOPICS,
    features: Sequence[str] = MEASURE_KEYS,
    every: str | None = None,
) -> StreamingQuery:
    """Write an alarm to ``output/alarms`` whenever a feature's mean drifts on one of the topics."""
    messages_df = SENSOR_MESSAGES.stream(spark, message_log).where(
        col("topic").isin(*sensor_topics)
    )
    features_df = read_fields(
        messages_df, features=number_array_field(features)
    ).select("topic", col("message_id").alias("row_id"), "features")
    detector_state = micro_batches.StateValue(spark, f"{output}/_detectors")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_windows = drift.windows_from_json(detector_state.load(batch_id, []))
        with cached(batch_df), scratch_folder(spark, "alarms") as folder:
            drift_df, updated_windows = drift.detect_drift(
                batch_df, prev_windows, jointly=False, folder=folder
            )
            alarms_df = drift_df.select(
                "topic",
                name_at(features, "series").alias("feature"),
                col("row_id").alias("message_id"),
                "window_size",
                col("means")[0].alias("window_mean"),
            )
            micro_batches.write_batch(alarms_df, f"{output}/alarms", batch_id)
        detector_state.save(batch_id, drift.windows_to_json(updated_windows))

    return micro_batches.start(features_df, output, process_batch, every)
