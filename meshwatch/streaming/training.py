"""Training stream that forwards every message and trains once, after enough examples are buffered."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions.json_fields import read_fields
from meshwatch.learning.examples import Examples, example_fields, select_valid_examples
from meshwatch.learning.validation import validate_and_store
from meshwatch.operators import ordering
from meshwatch.operators.envelopes import mark_processed
from meshwatch.sources.config_log import await_winning_features
from meshwatch.sources.model_store import ModelStore
from meshwatch.sources.tables import read_output
from meshwatch.streaming import micro_batches
from meshwatch.workspace import cached

# Number of examples to buffer before training.
BUFFER_SIZE = 5000

BUFFER_DDL = "row_id bigint, features array<double>, label int, buffer_position int"
FORWARDED_DDL = "message_id bigint, source_topic string, key_count int, buffer_position int, payload string"


def forward_and_train(
    spark: SparkSession,
    message_log: str,
    config_log: str,
    output: str,
    model_folder: str | None = None,
    pattern: str = topics.TRAIN_PATTERN,
    buffer_size: int = BUFFER_SIZE,
    config_timeout: float | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Forward messages from the training topics, marked as processed, and train on the first valid examples.

    Blocks until the winning selector's features are available. Messages are written to ``output/messages``
    and examples to ``output/buffer``. Once the buffer is full, the five ensembles are cross-validated and
    stored in ``model_folder``, unless it is None or already contains trained models.
    """
    features = await_winning_features(spark, config_log, config_timeout)
    messages_df = micro_batches.subscribe(spark, message_log, pattern)
    marked_df = mark_processed(
        read_fields(messages_df, **example_fields(features)), lit(True)
    )
    buffer_path = f"{output}/buffer"
    count_state = micro_batches.StateValue(spark, f"{output}/_buffered")

    def publish(df: DataFrame, batch_id: int) -> None:
        forwarded_df = micro_batches.onward(
            df, topics.PROCESSED_TOPIC, "key_count", "buffer_position"
        )
        micro_batches.write_batch(forwarded_df, f"{output}/messages", batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_buffered = count_state.load(batch_id, 0)
        if num_buffered >= buffer_size:
            publish(
                batch_df.withColumn("buffer_position", lit(None).cast("int")), batch_id
            )
        else:
            with cached(batch_df):
                num_buffered, new_examples_df = _take_training_examples(
                    batch_df, num_buffered, buffer_size
                )
                stored_df = micro_batches.write_and_read_batch(
                    new_examples_df, buffer_path, batch_id
                )
                # Safe to broadcast: there are at most buffer_size rows.
                positions_df = broadcast(
                    stored_df.selectExpr("row_id AS message_id", "buffer_position")
                )
                publish(batch_df.join(positions_df, "message_id", "left"), batch_id)
            count_state.save(batch_id, num_buffered)
        if model_folder and num_buffered >= buffer_size:
            store = ModelStore(spark, model_folder)
            if not store.is_trained():
                examples = Examples(
                    read_output(spark, buffer_path, BUFFER_DDL), tuple(features)
                )
                validate_and_store(examples, store)

    return micro_batches.start(marked_df, output, process_batch, every)


def _take_training_examples(
    batch_df: DataFrame, num_buffered: int, buffer_size: int
) -> tuple[int, DataFrame]:
    """Return the updated buffer count and the batch's first valid examples, up to the remaining capacity."""
    valid_df = select_valid_examples(batch_df)
    count, (in_buffer,) = ordering.build_first_k_predicates(
        valid_df, col("row_id"), lambda _: [buffer_size - num_buffered]
    )
    position = row_number().over(Window.orderBy("row_id")) + num_buffered
    return min(num_buffered + count, buffer_size), valid_df.where(in_buffer).withColumn(
        "buffer_position", position
    )
