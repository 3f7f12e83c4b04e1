"""Wrap posted records in message envelopes and parse envelopes into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from meshwatch import records, topics
from meshwatch.functions import json_fields as fields
from meshwatch.functions.clock import format_utc_timestamp
from meshwatch.functions.json_values import upsert_json_keys

ENVELOPE_DDL = (
    "message_id bigint, topic string, appended_at timestamp, message_key string, payload string, "
    "key_count int"
)
REJECT_DDL = (
    "request_id bigint, received_at timestamp, client_id string, data_type string, body string, "
    "reason string"
)
TYPED_RECORD_DDL = (
    "message_id bigint, data_type string, client_id string, event_time timestamp, "
    f"{records.RECORD_DDL}"
)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add each request's rejection ``reason`` (null if valid) and its ``sensor`` as JSON."""
    # A JSON object without a quotation mark has no keys, so it is empty.
    reason = (
        when(coalesce("client_id", lit("")) == "", "no_client")
        .when(~col("readable"), "unreadable")
        .when(~col("body").contains('"'), "empty")
        .when(~coalesce("data_type", lit("")).isin("train", "pred"), "bad_type")
    )
    payload_df = requests_df.withColumn("payload", col("body"))
    return fields.with_fields(
        payload_df, sensor=fields.raw_json_field(records.SENSOR_KEY)
    ).withColumn("reason", reason)


def with_envelopes(
    validated_df: DataFrame, train_prefix: str, pred_prefix: str
) -> DataFrame:
    """Add the message topic, key and payload to each accepted request.

    The envelope's client id and timestamp override those in the body. The key contains only the
    sensor id, which keeps each sensor's messages in the same broker partition.
    """
    overrides = {
        records.CLIENT_KEY: col("client_id"),
        records.TIME_KEY: format_utc_timestamp("received_at"),
    }
    prefix = when(col("data_type") == "train", train_prefix).otherwise(pred_prefix)
    key = concat(
        lit(f'{{"{records.SENSOR_KEY}": '), coalesce("sensor", lit("null")), lit("}")
    )
    enriched_df = upsert_json_keys(
        validated_df.drop("body"), overrides, isnull("reason")
    )
    return enriched_df.withColumns(
        {"topic": concat(prefix, "client_id"), "message_key": key}
    )


def get_accepted_messages(envelopes_df: DataFrame) -> DataFrame:
    """Return the accepted requests as message log rows."""
    return envelopes_df.where(isnull("reason")).select(
        col("request_id").alias("message_id"),
        "topic",
        col("received_at").alias("appended_at"),
        "message_key",
        "payload",
        "key_count",
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests unchanged, each with its rejection reason."""
    rejected_df = validated_df.where(isnotnull("reason")).withColumn(
        "body", col("payload")
    )
    return rejected_df.select(
        "request_id", "received_at", "client_id", "data_type", "body", "reason"
    )


def mark_processed(df: DataFrame, condition: Column) -> DataFrame:
    """Set ``processed`` in the payloads matching ``condition``, and add ``key_count`` to all rows."""
    return upsert_json_keys(df, {records.PROCESSED_KEY: lit(True)}, condition)


def data_type() -> Column:
    """Return ``train`` or ``pred`` for a message on a client topic."""
    return when(topics.matches_pattern(topics.TRAIN_PATTERN), "train").otherwise("pred")


def measure_fields() -> dict[str, fields.Field]:
    """Return one numeric field per measure, keyed by column name."""
    return dict(zip(records.MEASURES, map(fields.number, records.MEASURE_KEYS)))


def parse_labelled_measures(messages_df: DataFrame) -> DataFrame:
    """Parse measures into ``features``, keeping missing values, for messages with a ``label`` of 0 or 1."""
    parsed_df = fields.read_fields(
        messages_df,
        features=fields.number_array_field(records.MEASURE_KEYS),
        label=fields.flag_field(records.LABEL_KEY),
    )
    return parsed_df.where(isnotnull("label"))


def parse_typed_records(messages_df: DataFrame) -> DataFrame:
    """Parse the messages on all clients' training and prediction topics into typed sensor records."""
    parsed_df = fields.read_fields(
        messages_df.where(topics.matches_pattern(topics.CLIENT_PATTERN)),
        event_time=fields.timestamp_field(records.TIME_KEY),
        sensor_id=fields.integer_field(records.SENSOR_KEY),
        ip_address=fields.text(records.ADDRESS_KEY),
        **measure_fields(),
        pinged_ip=fields.text(records.PINGED_KEY),
        is_malicious=fields.flag_field(records.LABEL_KEY),
    )
    client_id = when(
        data_type() == "train", topics.extract_client_id(topics.TRAIN_PREFIX)
    ).otherwise(topics.extract_client_id(topics.PRED_PREFIX))
    return parsed_df.select(
        "message_id",
        data_type().alias("data_type"),
        client_id.alias("client_id"),
        "event_time",
        *records.RECORD_COLUMNS,
    )


def parse_predictions(
    messages_df: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Parse scored messages, keeping those with a ``prediction`` of 0 or 1 and non-null ``required`` columns.

    The available columns are ``label``, ``client_id``, ``sensor_id`` and ``event_time``.
    """
    available_fields = {
        "prediction": fields.flag_field(records.PREDICTION_KEY),
        "label": fields.flag_field(records.LABEL_KEY),
        "client_id": fields.text(records.CLIENT_KEY),
        "sensor_id": fields.integer_field(records.SENSOR_KEY),
        "event_time": fields.timestamp_field(records.TIME_KEY),
    }
    selected_fields = {
        name: available_fields[name] for name in ("prediction", *required, *optional)
    }
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("prediction", *required)
    )
    parsed_df = fields.read_fields(messages_df, **selected_fields)
    return parsed_df.where(not_null_filter).select(
        "message_id", "appended_at", *selected_fields
    )
