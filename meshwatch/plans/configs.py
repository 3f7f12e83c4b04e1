"""Queries for feature configs and for messages parsed with those configs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from meshwatch import topics
from meshwatch.functions.json_fields import with_fields
from meshwatch.functions.json_values import (
    has_no_nulls,
    filter_json_objects,
    extract_numbers,
)
from meshwatch.learning.examples import example_fields, is_valid_example
from meshwatch.operators import configs
from meshwatch.sources.tables import CONFIG_MESSAGES, SENSOR_MESSAGES, read_output
from meshwatch.streaming import selectors
from meshwatch.workspace import new_run_dir


def first_config_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first valid config on the race topic, in published order."""
    winning_config = configs.get_winning_config(CONFIG_MESSAGES.load(spark, data_dir))
    features = winning_config.select(
        "*", posexplode("features").alias("index", "feature")
    )
    return features.selectExpr(
        "index + 1 AS feature_no", "feature", "config_id", "published_at", "mse"
    )


def latest_config_per_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest config and the number of valid configs for each selector."""
    output_dir = new_run_dir(spark, "configs")
    selectors.track_configs(
        spark, CONFIG_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return selectors.configs_table(spark, output_dir).read()


def merge_selector_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four selector topics, flagging messages from each selector's first config onward."""
    output_dir = new_run_dir(spark, "merged")
    input_paths = SENSOR_MESSAGES.path(data_dir), CONFIG_MESSAGES.path(data_dir)
    selectors.merge_topics(spark, *input_paths, output_dir).awaitTermination()
    return read_output(spark, f"{output_dir}/messages", selectors.MERGED_DDL)


def features_by_config_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from each selector-topic message using the config in effect on arrival."""
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(
        col("topic").isin(*topics.SENSOR_TOPICS)
    )
    messages_with_config = configs.with_effective_config(
        messages.withColumn("selector", topics.get_message_selector()),
        CONFIG_MESSAGES.load(spark, data_dir),
    )
    feature_values = extract_numbers(col("entries"), col("features")).alias("features")
    return filter_json_objects(messages_with_config).select(
        "message_id", "selector", "config_id", feature_values
    )


def extract_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a feature vector and label from each training message using the winning config."""
    parsed = _parse_training_feed(spark, data_dir).where("readable")
    return parsed.select(
        "message_id", "features", "label", is_valid_example().alias("usable")
    )


def training_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's training messages: valid ones by class, invalid ones by reason."""
    outcome_conditions = {
        "unreadable": ~col("readable"),
        "bad_features": ~has_no_nulls("features"),
        "bad_label": isnull("label"),
        "benign": col("label") == 0,
        "malicious": col("label") == 1,
    }
    outcomes = _parse_training_feed(spark, data_dir).select(
        topics.extract_client_id(topics.TRAIN_PREFIX).alias("client_id"),
        coalesce(
            *(when(condition, name) for name, condition in outcome_conditions.items())
        ).alias("outcome"),
    )
    counts = (
        count_if(col("outcome") == name).alias(name) for name in outcome_conditions
    )
    return outcomes.groupBy("client_id").agg(count("*").alias("messages"), *counts)


def _parse_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all training messages with the winning config, or return no rows if there is none."""
    features = configs.get_winning_features(CONFIG_MESSAGES.load(spark, data_dir))
    predicate = topics.matches_pattern(topics.TRAIN_PATTERN) & lit(bool(features))
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(predicate)
    parsed = with_fields(messages, **example_fields(features))
    return parsed.withColumn("features", col("features").cast("array<double>"))
