"""Streaming inference on each selector's sensor topic using its most recently retrained model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions.json_values import (
    has_no_nulls,
    extract_numbers,
    with_entries,
    zero_or_one,
)
from meshwatch.learning.ensemble import Ensemble, create_model_df
from meshwatch.learning.groups import score_by_group
from meshwatch.operators.ordering import Ordered
from meshwatch.records import LABEL_KEY, record_key
from meshwatch.sources.model_store import ModelStore
from meshwatch.sources.tables import create_small_df
from meshwatch.streaming import micro_batches, scoring
from meshwatch.streaming.retraining import Retrainer
from meshwatch.streaming.training import BUFFER_SIZE
from meshwatch.workspace import cached, scratch_table

SERVED_DDL = (
    "message_id bigint, source_topic string, epoch int, model_epoch int, model_name string, label int, "
    "prediction int"
)

# The model name and epoch assigned to the starting model.
STARTING_NAME, _STARTING_EPOCH = "Batch", -1

_SERVING_PERIOD_DDL = "topic string, epoch int, model_epoch int"
_MODEL_KEYS = ["topic", "model_epoch"]


def score_topics(
    spark: SparkSession,
    message_log: str,
    config_log: str,
    model_folder: str,
    starting_model: str,
    output: str,
    config_topics: Sequence[str] = topics.CONFIG_TOPICS,
    sensor_topics: Sequence[str] = topics.SENSOR_TOPICS,
    buffer_size: int = BUFFER_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Score each selector's sensor topic with its own model, retraining after drift.

    Each topic starts with the model stored as ``starting_model``. Epochs and training work as in
    ``retrain_on_drift``. Each epoch's best model is stored in ``model_folder`` and takes effect from the
    first message after the epoch's buffer fills, regardless of micro-batch boundaries.

    Payloads are written to ``output/messages`` with an integer ``prediction`` added. Messages that are
    malformed, lack a feature, or whose topic has no config are written to ``output/quarantine``.
    """
    store = ModelStore(spark, model_folder)
    starting_models_df = _replicate_model_per_topic(
        spark, store.load(starting_model), sensor_topics
    )
    retrainer = Retrainer(
        store,
        config_log,
        f"{output}/retraining",
        config_topics,
        sensor_topics,
        buffer_size,
    )
    serving_state = micro_batches.StateTable(
        spark, f"{output}/_serving", _SERVING_PERIOD_DDL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        configured_topics, progress_df = retrainer.handle(batch_df, batch_id)
        changes_df = _build_serving_periods(
            spark, serving_state.load(batch_id), progress_df, sensor_topics
        )
        with cached(batch_df), scratch_table(changes_df) as periods_df:
            min_model_epoch = topics.lookup_by_topic(
                dict(periods_df.groupBy("topic").min("model_epoch").collect())
            )
            retrained_df = store.serving_models().withColumnRenamed(
                "epoch", "model_epoch"
            )
            models_df = starting_models_df.unionByName(
                retrained_df.where(col("model_epoch") >= min_model_epoch)
            )
            metadata_df = models_df.selectExpr(
                *_MODEL_KEYS, "features AS keys", "model_name AS serving"
            ).distinct()
            assigned_df = _with_serving_epochs(batch_df, periods_df).join(
                metadata_df, _MODEL_KEYS
            )
            with scratch_table(
                _with_features(assigned_df, configured_topics)
            ) as parsed_df:
                scoring.publish(_verdicts(parsed_df, models_df), output, batch_id)
            latest_epochs = (
                F.max(name).alias(name) for name in ("epoch", "model_epoch")
            )
            serving_state.save(
                batch_id, periods_df.groupBy("topic").agg(*latest_epochs)
            )

    return micro_batches.start(
        retrainer.subscribe(message_log), output, process_batch, every
    )


def _verdicts(parsed_df: DataFrame, models_df: DataFrame) -> DataFrame:
    scored_df = score_by_group(
        parsed_df.where(isnull("reason")), models_df, _MODEL_KEYS
    )
    results_df = scored_df.unionByName(
        parsed_df.where(isnotnull("reason")), allowMissingColumns=True
    )
    model_cols = {
        "model_name": col("serving"),
        "model_epoch": nullif("model_epoch", lit(_STARTING_EPOCH)),
    }
    return scoring.as_verdicts(
        results_df.withColumns(model_cols), "epoch", "model_epoch"
    )


def _replicate_model_per_topic(
    spark: SparkSession, model: Ensemble, sensor_topics: Sequence[str]
) -> DataFrame:
    renamed_model = replace(
        model, model_name=STARTING_NAME, features=list(map(record_key, model.features))
    )
    return create_model_df(spark, renamed_model.to_rows()).select(
        "*",
        explode(lit(list(sensor_topics))).alias("topic"),
        lit(_STARTING_EPOCH).alias("model_epoch"),
        lit(0).alias("train_rows"),
    )


def _build_serving_periods(
    spark: SparkSession,
    state_df: DataFrame,
    progress_df: DataFrame,
    sensor_topics: Sequence[str],
) -> DataFrame:
    """Return each topic's active epoch and model epoch at every point where either changes.

    ``moment`` is the sort key. Message n maps to 2n, so changes can sort immediately before or after it.
    """
    initial_df = create_small_df(
        spark,
        [(topic, 0, _STARTING_EPOCH) for topic in sensor_topics],
        _SERVING_PERIOD_DDL,
    )
    changes_df = (
        initial_df.union(state_df)
        .withColumn("moment", lit(-(2**63)))
        .union(
            progress_df.selectExpr("topic", "epoch", "NULL", "2 * first_message_id - 1")
        )
        .union(
            progress_df.where("filled").selectExpr(
                "topic", "epoch", "epoch", "2 * filled_at + 1"
            )
        )
    )
    running_window = Window.partitionBy("topic").orderBy("moment")
    return changes_df.withColumns(
        {name: F.max(name).over(running_window) for name in ("epoch", "model_epoch")}
    )


def _with_serving_epochs(messages_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add the ``epoch`` and ``model_epoch`` active as of each message. Both are non-decreasing."""
    changes_df = periods_df.select(
        "topic", "moment", struct("epoch", "model_epoch").alias("change")
    )
    timeline_df = messages_df.withColumn("moment", 2 * col("message_id")).unionByName(
        changes_df, allowMissingColumns=True
    )
    forward_filled_df = Ordered.by_id(timeline_df, "moment").running_max(
        ["topic"], "change", "term"
    )
    return forward_filled_df.where(isnotnull("message_id")).select(
        *messages_df.columns, "term.*"
    )


def _with_features(
    messages_df: DataFrame, configured_topics: Sequence[str]
) -> DataFrame:
    """Replace the model's feature ``keys`` with their values, and add a quarantine ``reason`` to invalid messages."""
    entries = col("entries")
    example_cols = {
        "row_id": col("message_id"),
        "features": extract_numbers(entries, col("keys")),
        "label": zero_or_one(extract_numbers(entries, lit([LABEL_KEY]))[0]),
    }
    reason = (
        when(~col("topic").isin(list(configured_topics)), "no_config")
        .when(entries.isNull(), "unreadable")
        .when(~has_no_nulls("features"), "bad_features")
    )
    return (
        with_entries(messages_df)
        .withColumns(example_cols)
        .withColumn("reason", reason)
        .drop("entries", "keys")
    )
