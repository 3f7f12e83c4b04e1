"""End-to-end threat detection pipeline, from request ingestion to evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meshwatch import topics
from meshwatch.jobs.training import cross_validate
from meshwatch.sources.model_store import ModelStore
from meshwatch.sources.tables import read_output
from meshwatch.streaming.ingestion import ingest_requests
from meshwatch.streaming.quality import WINDOW_SIZE, measure_windows
from meshwatch.streaming.scoring import SCORED_DDL, score_messages


def detect_threats(
    spark: SparkSession,
    requests: str,
    config_log: str,
    output: str,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Ingest, train, select a model, score and evaluate; return detection counts per client.

    The stages write to ``ingested``, ``trained``, ``scored`` and ``quality`` under ``output``. Rerun the
    job to resume after an interruption or to process new requests. Models are trained once, as soon
    as a config and labelled examples are available; until then, prediction requests remain pending.
    """
    message_log = f"{output}/ingested/messages"
    store = ModelStore(spark, f"{output}/trained")
    prediction_log = f"{output}/scored/messages"
    ingest_requests(spark, requests, f"{output}/ingested").awaitTermination()
    if not store.is_trained():
        cross_validate(spark, message_log, config_log, store.folder)
    if store.is_trained():
        score_messages(
            spark, message_log, store.folder, f"{output}/scored"
        ).awaitTermination()
        measure_windows(
            spark, prediction_log, f"{output}/quality", window_size
        ).awaitTermination()

    scored_df = read_output(spark, prediction_log, SCORED_DDL).withColumnRenamed(
        "source_topic", "topic"
    )
    return scored_df.groupBy(
        topics.extract_client_id(topics.PRED_PREFIX).alias("client_id")
    ).agg(
        expr("count(*) AS scored"),
        expr("count(label) AS labelled"),
        expr("count_if(label = 1) AS threats"),
        expr("count_if(prediction = 1) AS flagged"),
        expr("count_if(prediction = label) AS correct"),
    )
