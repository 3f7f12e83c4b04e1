"""Drift-triggered retraining of each selector's models.

A drift alarm starts a new epoch on its topic. The first examples of each epoch are buffered.
Once the buffer is full, new models are trained on it and replace the topic's current models.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions.json_fields import read_fields
from meshwatch.functions.scores import CONFUSION_DDL, WEIGHTED_SCORES, weighted_scores
from meshwatch.learning.examples import example_fields, select_valid_examples
from meshwatch.learning.groups import confusion_by_group, train_by_group
from meshwatch.learning.recipes import ENSEMBLES
from meshwatch.operators import drift
from meshwatch.operators.configs import collect_current_configs
from meshwatch.operators.envelopes import mark_processed
from meshwatch.operators.leaderboard import MEAN_SCORES, select_best_models
from meshwatch.operators.ordering import Ordered
from meshwatch.sources.model_store import ModelStore
from meshwatch.sources.tables import CONFIG_MESSAGES, SENSOR_MESSAGES, read_output
from meshwatch.streaming import micro_batches
from meshwatch.streaming.training import BUFFER_SIZE
from meshwatch.workspace import cached, scratch_folder, scratch_table

_EPOCH_KEYS = ["topic", "epoch"]
_BUFFER_DDL = (
    "topic string, epoch int, row_id bigint, features array<double>, label int"
)
_PROGRESS_DDL = (
    "topic string, epoch int, first_message_id bigint, usable bigint, filled boolean"
)
_SCORES_DDL = f"topic string, epoch int, model_name string, {CONFUSION_DDL}, training_seconds double"


def retrain_on_drift(
    spark: SparkSession,
    message_log: str,
    config_log: str,
    output: str,
    config_topics: Sequence[str] = topics.CONFIG_TOPICS,
    sensor_topics: Sequence[str] = topics.SENSOR_TOPICS,
    buffer_size: int = BUFFER_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Monitor each sensor topic for drift and retrain its five ensembles after every alarm.

    The n-th sensor topic takes its features from the latest valid config on the n-th config topic;
    a feature change also starts a new epoch. All topics are forwarded to ``output/messages``, marked as
    processed if they have a config. Models and their metrics are stored by topic in ``output``.
    """
    retrainer = Retrainer(
        ModelStore(spark, output),
        config_log,
        output,
        config_topics,
        sensor_topics,
        buffer_size,
    )
    return micro_batches.start(
        retrainer.subscribe(message_log), output, retrainer.handle, every
    )


def epoch_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the first message ID, example count and scores (if trained) per topic, epoch and model."""
    epochs_df = (
        read_output(spark, f"{output}/epochs", _PROGRESS_DDL)
        .groupBy(*_EPOCH_KEYS)
        .agg(
            F.min("first_message_id").alias("first_message_id"),
            F.max("usable").alias("usable"),
        )
        .withColumn("model_name", explode(lit(list(ENSEMBLES))))
    )
    confusion_df = read_output(spark, f"{output}/scores", _SCORES_DDL)
    scores_df = confusion_df.select(*_EPOCH_KEYS, "model_name", *weighted_scores())
    return epochs_df.join(scores_df, [*_EPOCH_KEYS, "model_name"], "left").select(
        *_EPOCH_KEYS, "model_name", "first_message_id", "usable", *WEIGHTED_SCORES
    )


@dataclass
class _OpenEpoch:
    """A topic's current epoch and its running count of valid examples."""

    features: list[str]
    number: int = 0
    usable: int = 0


class Retrainer:
    """Retrains models on drift, persisting detector, epoch and buffer state across micro-batches."""

    def __init__(
        self,
        store: ModelStore,
        config_log: str,
        output: str,
        config_topics: Sequence[str],
        sensor_topics: Sequence[str],
        buffer_size: int,
    ):
        self._spark = store.spark
        self._store = store
        self._output = output
        self._buffer_size = buffer_size
        self._config_log = config_log
        self._config_topics = config_topics
        self._sensor_topics = sensor_topics
        self._pinned = micro_batches.StateValue(store.spark, f"{output}/_features")
        self._state = micro_batches.StateValue(store.spark, f"{output}/_detectors")
        self._buffer = micro_batches.StateTable(
            store.spark, f"{output}/_buffer", _BUFFER_DDL
        )

    def subscribe(self, message_log: str) -> DataFrame:
        """Return a stream of messages from the monitored sensor topics."""
        messages_df = SENSOR_MESSAGES.stream(self._spark, message_log)
        return messages_df.where(col("topic").isin(*self._sensor_topics))

    def handle(self, batch_df: DataFrame, batch_id: int) -> tuple[list[str], DataFrame]:
        """Forward a micro-batch and retrain if needed. Return the configured topics and per-epoch progress."""
        config_messages_df = read_output(
            self._spark, self._config_log, CONFIG_MESSAGES.schema
        )
        configs = collect_current_configs(
            config_messages_df, self._config_topics, self._sensor_topics
        )
        # A retried batch must use the features from its first attempt, even if newer configs were published.
        self._pinned.save(
            batch_id, {topic: config.features for topic, config in configs.items()}
        )
        features = self._pinned.load(batch_id + 1)
        marked_df = mark_processed(
            read_fields(batch_df, **example_fields(features)), isnotnull("features")
        )
        messages_df = micro_batches.onward(
            marked_df, topics.PROCESSED_TOPIC, "features", "label"
        )
        stored_df = micro_batches.write_and_read_batch(
            messages_df, f"{self._output}/messages", batch_id
        )
        source_df = stored_df.withColumn("topic", col("source_topic"))
        return list(features), self._learn(
            select_valid_examples(source_df, "topic"), features, batch_id
        )

    def _learn(
        self, examples_df: DataFrame, features: dict[str, list[str]], batch_id: int
    ) -> DataFrame:
        """Split a micro-batch's examples into epochs and train on each buffer that becomes full."""
        epochs, windows = self._restore(features, batch_id)
        with scratch_folder(self._spark, "alarms") as folder:
            alarms_df, windows = drift.detect_drift(
                examples_df, windows, jointly=True, folder=folder
            )
            with cached(_assign_epochs(examples_df, alarms_df, epochs)) as indexed_df:
                progress_df = self._record_progress(indexed_df, batch_id)
                agg_exprs = F.max(struct("epoch", "usable")).alias("latest"), F.max(
                    "filled"
                ).alias("filled")
                topic_progress = progress_df.groupBy("topic").agg(*agg_exprs).collect()
                epochs |= {
                    row.topic: _OpenEpoch(features[row.topic], *row.latest)
                    for row in topic_progress
                }
                buffer_df = self._extend_buffer(indexed_df, epochs, batch_id)
                if any(row.filled for row in topic_progress):
                    self._train(
                        buffer_df.join(
                            progress_df.where("filled"), _EPOCH_KEYS, "semi"
                        ),
                        features,
                        batch_id,
                    )
        serialized_epochs = {topic: asdict(epoch) for topic, epoch in epochs.items()}
        self._state.save(
            batch_id,
            {"epochs": serialized_epochs, "windows": drift.windows_to_json(windows)},
        )
        return progress_df

    def _restore(
        self, features: dict, batch_id: int
    ) -> tuple[dict[str, _OpenEpoch], drift.Windows]:
        state = self._state.load(batch_id, {"epochs": {}, "windows": []})
        epochs = {
            topic: _OpenEpoch(**epoch) for topic, epoch in state["epochs"].items()
        }
        windows = drift.windows_from_json(state["windows"])
        for topic, feature_names in features.items():
            epoch = epochs.setdefault(topic, _OpenEpoch(feature_names))
            if epoch.features != feature_names:
                epochs[topic] = _OpenEpoch(
                    feature_names, epoch.number + (epoch.usable > 0)
                )
                windows.pop((topic, 0), None)
        return epochs, windows

    def _record_progress(self, indexed_df: DataFrame, batch_id: int) -> DataFrame:
        progress_df = indexed_df.groupBy(*_EPOCH_KEYS).agg(
            F.min("row_id").alias("first_message_id"),
            F.max("position").alias("usable"),
            F.max(col("position") == self._buffer_size).alias("filled"),
            F.max(when(col("position") == self._buffer_size, col("row_id"))).alias(
                "filled_at"
            ),
        )
        return micro_batches.write_and_read_batch(
            progress_df, f"{self._output}/epochs", batch_id
        )

    def _extend_buffer(
        self, indexed_df: DataFrame, epochs: dict[str, _OpenEpoch], batch_id: int
    ) -> DataFrame:
        """Return the buffer with new examples added. Only open epochs with incomplete buffers stay in state."""
        new_examples_df = indexed_df.where(col("position") <= self._buffer_size).drop(
            "position"
        )
        buffer_df = new_examples_df.unionByName(self._buffer.load(batch_id))
        pending_epochs = {
            topic: epoch.number
            for topic, epoch in epochs.items()
            if epoch.usable < self._buffer_size
        }
        self._buffer.save(
            batch_id,
            buffer_df.where(col("epoch") == topics.lookup_by_topic(pending_epochs)),
        )
        return buffer_df

    def _train(self, full_buffers_df: DataFrame, features: dict, batch_id: int) -> None:
        with scratch_table(full_buffers_df) as examples_df, scratch_folder(
            self._spark, "models"
        ) as folder:
            models_df = train_by_group(
                examples_df,
                _EPOCH_KEYS,
                lambda topic, _: features[topic],
                ENSEMBLES,
                folder,
            )
            confusion_df = confusion_by_group(examples_df, models_df, _EPOCH_KEYS)
            scores_df = micro_batches.write_and_read_batch(
                confusion_df, f"{self._output}/scores", batch_id
            )
            latest_epochs_df = scores_df.groupBy("topic").agg(
                F.max("epoch").alias("epoch")
            )
            latest_dfs = (
                df.join(latest_epochs_df, _EPOCH_KEYS, "semi")
                for df in (models_df, scores_df)
            )
            self._store.save_by_topic(*latest_dfs)
            means = (
                score.alias(name) for score, name in zip(weighted_scores(), MEAN_SCORES)
            )
            best_df = select_best_models(
                scores_df.select(
                    *_EPOCH_KEYS, "model_name", *means, "training_seconds"
                ),
                *_EPOCH_KEYS,
            )
            self._store.save_for_serving(
                models_df.join(best_df, [*_EPOCH_KEYS, "model_name"], "semi")
            )


def _assign_epochs(
    examples_df: DataFrame, alarms_df: DataFrame, epochs: dict[str, _OpenEpoch]
) -> DataFrame:
    """Add each example's ``epoch`` and ``position`` within that epoch, continuing from the open epochs."""
    ordered = Ordered.by_id(examples_df, "row_id")
    flagged_df = ordered.rows.join(
        alarms_df.select("row_id", lit(1).alias("alarm")), "row_id", "left"
    )
    alarm_counts_df = replace(ordered, rows=flagged_df).running_sums(
        ["topic"], alarms=zeroifnull("alarm")
    )
    first_epoch = topics.lookup_by_topic(
        {topic: epoch.number for topic, epoch in epochs.items()}
    )
    with_epoch_df = alarm_counts_df.withColumn(
        "epoch", (first_epoch + col("alarms")).cast("int")
    )
    indexed_df = replace(ordered, rows=with_epoch_df).running_sums(
        _EPOCH_KEYS, position=lit(1)
    )
    prev_count = topics.lookup_by_topic(
        {topic: epoch.usable for topic, epoch in epochs.items()}
    )
    position = col("position") + when(col("alarms") == 0, prev_count).otherwise(0)
    return indexed_df.select(
        *_EPOCH_KEYS, "row_id", "features", "label", position.alias("position")
    )
