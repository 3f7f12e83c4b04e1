"""Monitoring queries: model quality, threats, drift and message delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from meshwatch.functions import scores
from meshwatch.functions.clock import utc_date
from meshwatch.operators.envelopes import parse_predictions
from meshwatch.sources.tables import (
    FLAGGED_IPS,
    PREDICTION_MESSAGES,
    SENSOR_MESSAGES,
    read_output,
)
from meshwatch.streaming import delivery, quality, selectors, threats
from meshwatch.workspace import new_run_dir


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's weighted metrics per full window of 1,000 labelled predictions."""
    output_dir = new_run_dir(spark, "quality")
    quality.measure_windows(
        spark, PREDICTION_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return quality.read_finished_windows(spark, output_dir).select(
        "window_no", "first_message_id", "last_message_id", *scores.weighted_scores()
    )


def client_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted metrics per client and window of 1,000 predictions, including open windows."""
    output_dir = new_run_dir(spark, "quality")
    input_path = PREDICTION_MESSAGES.path(data_dir)
    quality.measure_windows(
        spark, input_path, output_dir, per_client=True
    ).awaitTermination()
    windows = quality.read_finished_windows(spark, output_dir).union(
        quality.read_open_windows(spark, output_dir)
    )
    return windows.select(
        "client_id",
        "window_no",
        scores.total_count().alias("messages"),
        "finished",
        "last_message_id",
        *scores.weighted_scores(),
    )


def weighted_metrics_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted metrics per client; messages without a client ID are grouped under null."""
    labelled = parse_predictions(
        PREDICTION_MESSAGES.load(spark, data_dir), "label", optional=("client_id",)
    )
    counts = labelled.groupBy("client_id").agg(*scores.confusion_counts())
    return counts.select(
        "client_id", scores.total_count().alias("messages"), *scores.weighted_scores()
    )


def binary_metrics_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily binary classification metrics. AUC is null unless the day has both classes."""
    labelled = parse_predictions(PREDICTION_MESSAGES.load(spark, data_dir), "label")
    counts = labelled.groupBy(utc_date("appended_at").alias("log_date")).agg(
        *scores.confusion_counts()
    )
    auc = when(expr("tp + fn > 0 AND tn + fp > 0"), scores.hard_label_auc())
    return counts.select("*", *scores.binary_scores(), auc.alias("auc"))


def flagged_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reporting sensors and flagged sensors per client and day.

    The counts are exact: messages are pre-aggregated by sensor before the first shuffle.
    """
    by_sensor = (
        parse_predictions(
            PREDICTION_MESSAGES.load(spark, data_dir), "client_id", "sensor_id"
        )
        .groupBy("client_id", utc_date("appended_at").alias("log_date"), "sensor_id")
        .agg(count("*").alias("messages"), F.max("prediction").alias("flagged"))
    )
    return by_sensor.groupBy("client_id", "log_date").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("sensors"),
        F.sum("flagged").alias("flagged_sensors"),
    )


def hourly_threat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and flagged readings per client and event-time hour."""
    output_dir = new_run_dir(spark, "hours")
    threats.count_by_hour(
        spark, PREDICTION_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return threats.hours_table(spark, output_dir).read()


def sensor_threat_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest prediction, flagged count and first flagged time."""
    output_dir = new_run_dir(spark, "sensors")
    threats.track_sensors(
        spark, PREDICTION_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return threats.sensors_table(spark, output_dir).read()


def screen_pinged_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose pinged IP is in the flagged IP table."""
    output_dir = new_run_dir(spark, "pings")
    input_paths = SENSOR_MESSAGES.path(data_dir), FLAGGED_IPS.path(data_dir)
    threats.screen_pings(spark, *input_paths, output_dir).awaitTermination()
    return read_output(spark, f"{output_dir}/pings", threats.PINGS_DDL)


def drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selector-topic messages at which drift in a measure's mean was detected."""
    output_dir = new_run_dir(spark, "drift")
    selectors.watch_drift(
        spark, SENSOR_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return read_output(spark, f"{output_dir}/alarms", selectors.ALARMS_DDL)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages older than their topic's watermark, with their lateness in seconds."""
    output_dir = new_run_dir(spark, "late")
    delivery.find_late_messages(
        spark, SENSOR_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return read_output(spark, f"{output_dir}/late", delivery.LATE_DDL)


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction log so that resent predictions are not counted twice."""
    output_dir = new_run_dir(spark, "resends")
    delivery.drop_resends(
        spark, PREDICTION_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return read_output(spark, f"{output_dir}/messages", PREDICTION_MESSAGES.schema)
