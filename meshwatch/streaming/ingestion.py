"""Route ingest requests to client topics and parse topic messages into typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.operators import envelopes
from meshwatch.sources import files
from meshwatch.sources.tables import INGEST_REQUESTS, SENSOR_MESSAGES
from meshwatch.streaming import micro_batches


def ingest_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    train_prefix: str = topics.TRAIN_PREFIX,
    pred_prefix: str = topics.PRED_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Publish posted records to their client's training or prediction topic.

    ``output/messages`` is a message log that downstream jobs can consume. Rejected requests are
    written to ``output/quarantine`` with a reason. Requests are deduplicated by ``request_id``.
    """
    micro_batches.init_topic_log(spark, f"{output}/messages")
    deduplicated_df = INGEST_REQUESTS.stream(spark, requests).dropDuplicates(
        ["request_id"]
    )
    validated_df = envelopes.validate_requests(deduplicated_df)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This write needs no shuffle, so it populates the batch's cache in the same pass.
        micro_batches.write_batch(
            envelopes.get_rejected_requests(batch_df), f"{output}/quarantine", batch_id
        )
        accepted_df = envelopes.get_accepted_messages(batch_df)
        micro_batches.write_by_topic(accepted_df, f"{output}/messages", batch_id)

    def is_new_batch(batch_id: int) -> bool:
        return not micro_batches.is_batch_written(
            spark, f"{output}/quarantine", batch_id
        )

    envelopes_df = envelopes.with_envelopes(validated_df, train_prefix, pred_prefix)
    return micro_batches.start_stateful(
        envelopes_df, output, publish_batch, every, "append", reads_whole=is_new_batch
    )


def parse_records(
    spark: SparkSession, message_log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Parse messages from all client topics into typed sensor records in ``output/records``."""
    records_df = envelopes.parse_typed_records(
        SENSOR_MESSAGES.stream(spark, message_log, in_order=False)
    )
    files.make_folder(spark, f"{output}/records")
    return micro_batches.create_stream_writer(records_df, output, every).start(
        f"{output}/records", "parquet"
    )
