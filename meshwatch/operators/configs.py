"""Feature configs: the feature lists published by selectors and used for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from meshwatch import topics
from meshwatch.functions.clock import epoch_day
from meshwatch.functions.json_fields import number, read_fields, string_array_field
from meshwatch.session import get_shuffle_partitions

_CONFIG_COLUMNS = ("config_id", "published_at", "features", "mse", "accuracy")


def parse_valid_configs(messages: DataFrame, config_topics: Sequence[str]) -> DataFrame:
    """Parse configs on the given topics, keeping those whose ``features`` is a non-empty string array."""
    parsed_df = read_fields(
        messages.where(col("topic").isin(*config_topics)),
        features=string_array_field("features"),
        mse=number("mse"),
        accuracy=number("accuracy"),
    )
    return parsed_df.where(size("features") > 0).select("topic", *_CONFIG_COLUMNS)


def get_winning_config(messages: DataFrame) -> DataFrame:
    """Return the first valid config on the race topic, if any."""
    return (
        parse_valid_configs(messages, [topics.RACE_TOPIC]).orderBy("config_id").limit(1)
    )


def get_winning_features(messages: DataFrame) -> list[str]:
    """Return the winning config's features as published, or an empty list if there is no winner yet."""
    winner = get_winning_config(messages).first()
    return winner.features if winner else []


def get_latest_configs(
    messages: DataFrame, config_topics: Sequence[str] = topics.CONFIG_TOPICS
) -> DataFrame:
    """Return each topic's latest valid config and ``versions`` count. Supports streaming DataFrames."""
    latest_df = (
        parse_valid_configs(messages, config_topics)
        .groupBy("topic")
        .agg(
            max_by(struct(*_CONFIG_COLUMNS), "config_id").alias("last"),
            count("*").alias("versions"),
        )
    )
    return latest_df.select("topic", "last.*", "versions")


def collect_current_configs(
    messages: DataFrame,
    config_topics: Sequence[str] = topics.CONFIG_TOPICS,
    sensor_topics: Sequence[str] = topics.SENSOR_TOPICS,
) -> dict[str, Row]:
    """Map each sensor topic to the latest valid config on its config topic, omitting those without one."""
    latest_by_topic = {
        row.topic: row for row in get_latest_configs(messages, config_topics).collect()
    }
    topic_pairs = zip(sensor_topics, config_topics, strict=True)
    return {
        sensor: latest_by_topic[config]
        for sensor, config in topic_pairs
        if config in latest_by_topic
    }


def with_effective_config(messages: DataFrame, config_messages: DataFrame) -> DataFrame:
    """Add ``config_id`` and ``features`` from the selector's config as of each message's arrival time.

    The range join is bucketed by day: each config is exploded over the days on which it is effective,
    so a message is compared only with that day's configs, which also reduces skew from busy selectors.
    From the last config's publication day onward, all days share the same configs, so those messages
    are salted by hash across a fixed number of buckets.
    """
    configs = parse_valid_configs(config_messages, topics.CONFIG_TOPICS)
    last_day = lit(configs.agg(F.max(epoch_day("published_at"))).first()[0] or 0)
    version_window = Window.partitionBy("topic").orderBy("published_at", "config_id")
    num_salts = get_shuffle_partitions(messages.sparkSession)

    def to_day_bucket(timestamp_col: str, salt: Column | int) -> Column:
        return when(
            epoch_day(timestamp_col) < last_day, epoch_day(timestamp_col)
        ).otherwise(last_day + salt)

    day_buckets = sequence(
        epoch_day("published_at"), to_day_bucket("replaced_at", num_salts - 1)
    )
    config_intervals = configs.withColumn(
        "replaced_at", lead("published_at").over(version_window)
    ).select(
        topics.get_config_selector().alias("publisher"),
        explode(day_buckets).alias("day"),
        "published_at",
        "replaced_at",
        "config_id",
        "features",
    )
    join_conditions = [
        col("selector") == col("publisher"),
        to_day_bucket("appended_at", pmod(F.hash("message_id"), lit(num_salts)))
        == col("day"),
        expr(
            "published_at <= appended_at AND (replaced_at IS NULL OR appended_at < replaced_at)"
        ),
    ]
    return messages.join(config_intervals, join_conditions, "left").select(
        *messages.columns, "config_id", "features"
    )
