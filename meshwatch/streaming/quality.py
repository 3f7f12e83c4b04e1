"""Detection quality metrics over count-based tumbling windows of predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions import scores
from meshwatch.operators.envelopes import parse_predictions
from meshwatch.operators.ordering import CARRIED_RANGE, RANGE, Ordered
from meshwatch.sources.tables import PREDICTION_MESSAGES, read_output
from meshwatch.streaming import micro_batches
from meshwatch.workspace import cached

WINDOW_SIZE = 1000

# Metrics message keys, in the same order as the weighted scores.
_MESSAGE_KEYS = ("accuracy", "precision", "recall", "f1_score")
_WINDOWS_DDL = (
    "client_id string, window_no bigint, first_message_id bigint, last_message_id bigint, "
    f"appended_at timestamp, {scores.CONFUSION_DDL}, finished boolean"
)


def measure_windows(
    spark: SparkSession,
    prediction_log: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    per_client: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Publish weighted scores to ``output/messages`` after every ``window_size`` labelled predictions.

    With ``per_client``, each client has its own windows. State holds only the latest window's
    confusion counts, never its individual messages.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one message")
    messages_df = PREDICTION_MESSAGES.stream(spark, prediction_log)
    if per_client:
        predictions_df = parse_predictions(messages_df, "label", "client_id")
    else:
        predictions_df = parse_predictions(messages_df, "label").withColumn(
            "client_id", lit("")
        )
    state = _last_windows_state(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _aggregate_windows(batch_df, state.load(batch_id), window_size)
        ) as windows_df:
            metrics_df = _to_metric_messages(
                windows_df.where("finished AND has_news"), per_client
            )
            micro_batches.write_batch(metrics_df, f"{output}/messages", batch_id)
            state.save(batch_id, windows_df.where("is_last"))

    return micro_batches.start(predictions_df, output, process_batch, every)


def read_finished_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the bounds and confusion counts of all published windows."""
    return read_output(spark, f"{output}/messages", _WINDOWS_DDL)


def read_open_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the bounds and confusion counts of incomplete windows."""
    return _last_windows_state(spark, output).load().where("NOT finished")


def _last_windows_state(spark: SparkSession, output: str) -> micro_batches.StateTable:
    return micro_batches.StateTable(spark, f"{output}/_last_windows", _WINDOWS_DDL)


def _aggregate_windows(
    batch_df: DataFrame, last_windows_df: DataFrame, window_size: int
) -> DataFrame:
    """Aggregate a micro-batch into windows, merged with each client's latest window from earlier batches."""
    indicators_df = batch_df.select(
        "client_id",
        col("message_id").alias("first_message_id"),
        col("message_id").alias("last_message_id"),
        "appended_at",
        *scores.confusion_indicators(),
        lit(1).alias("stands_for"),
    )
    prev_df = last_windows_df.withColumn(
        "stands_for", (col("window_no") - 1) * window_size + scores.total_count()
    )
    ordered = Ordered.by_id(indicators_df, "last_message_id").after(
        prev_df.drop("window_no", "finished")
    )
    indexed_df = ordered.running_sums(["client_id"], position=col("stands_for"))
    windows_df = indexed_df.groupBy(
        "client_id", expr(f"(position - 1) DIV {window_size} + 1 AS window_no")
    ).agg(
        F.min("first_message_id").alias("first_message_id"),
        F.max("last_message_id").alias("last_message_id"),
        F.max("appended_at").alias("appended_at"),
        *(F.sum(col_name).alias(col_name) for col_name in scores.CONFUSION_COLUMNS),
        F.max(col(RANGE) != CARRIED_RANGE).alias("has_news"),
        F.max(expr("position = position_total")).alias("is_last"),
    )
    return windows_df.withColumn("finished", scores.total_count() == window_size)


def _to_metric_messages(windows_df: DataFrame, per_client: bool) -> DataFrame:
    metrics = (
        score.alias(key) for score, key in zip(scores.weighted_scores(), _MESSAGE_KEYS)
    )
    key_cols = ["client_id", "window_no"] if per_client else ["window_no"]
    return windows_df.drop("has_news", "is_last").withColumns(
        {
            "message_id": col("last_message_id"),
            "topic": lit(topics.METRICS_TOPIC),
            "message_key": to_json(struct(*key_cols)),
            "payload": to_json(struct(*metrics)),
        }
    )
