"""Check streaming queries that have no SQL equivalent by replaying their input tables in plain Python."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from meshwatch import topics
from meshwatch.plans import configs, configs_sql, ingestion, monitoring
from meshwatch.records import MEASURE_KEYS
from meshwatch.sources.tables import CONFIG_MESSAGES, INGEST_REQUESTS, SENSOR_MESSAGES
from tests.support import json_number, run_sql, strict_object, worst_cut


@pytest.fixture(scope="module")
def results(spark, data_dir, concurrently):
    return concurrently(lambda query: query(spark, data_dir).toArrow().to_pylist())


@pytest.fixture
def result(case, results):
    return results[case].result()


def read_json_rows(table, data_dir, column="payload"):
    """Return rows where ``column`` is a JSON object, sorted by ID, with the parsed object under ``doc``."""
    arrow_table = pq.read_table(table.path(data_dir))
    rows = arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
    return [
        row | {"doc": doc}
        for row in rows
        if (doc := strict_object(row[column])) is not None
    ]


@pytest.fixture(scope="module")
def messages(data_dir):
    return read_json_rows(SENSOR_MESSAGES, data_dir)


@pytest.fixture(scope="module")
def accepted(data_dir):
    requests = read_json_rows(INGEST_REQUESTS, data_dir, "body")
    routable = [
        row
        for row in requests
        if row["client_id"] and row["data_type"] in ("train", "pred")
    ]
    return {row["request_id"]: row for row in routable if row["doc"]}


@pytest.fixture(scope="module")
def race_features(data_dir):
    return run_sql(data_dir, configs_sql.WINNING_CONFIG)["feature"].to_pylist()


def has_numeric_fields(doc, keys):
    return all(json_number(doc.get(key)) is not None for key in keys)


def is_valid_example(doc, features):
    return has_numeric_fields(doc, features) and json_number(
        doc.get("Is_Malicious")
    ) in (0, 1)


def assert_alarms_in_tolerance(rows, features, alarm_ids):
    """Assert that each alarm has a window split above the drift bound, and no other check exceeds twice the bound."""
    values = np.array([[row["doc"][key] for key in features] for row in rows], float)
    start = 0
    window_ends = {
        rows[end - 1]["message_id"]: end for end in range(32, len(rows) + 1, 32)
    }
    assert set(alarm_ids) <= set(window_ends)
    for message_id, end in window_ends.items():
        bound_ratio = max(map(worst_cut, values[start:end].T))
        assert bound_ratio > 1 if message_id in alarm_ids else bound_ratio <= 2
        start = end if message_id in alarm_ids else start


@pytest.mark.parametrize("case", [ingestion.ingest_sensor_requests])
def test_accepted_requests_are_enveloped(result, accepted):
    assert sorted(row["request_id"] for row in result) == list(accepted)
    for row in result:
        request = accepted[row["request_id"]]
        timestamp = f"{request['received_at']:%Y-%m-%d %H:%M:%S}"
        envelope = request["doc"] | {
            "clientId": request["client_id"],
            "DATE_TIME": timestamp,
        }
        assert row["topic"] == f"sensor_{request['data_type']}_{request['client_id']}"
        assert (row["date_time"], json.loads(row["payload"])) == (timestamp, envelope)
        assert (
            row["key_count"]
            == len(envelope)
            == len(json.loads(row["payload"], object_pairs_hook=list))
        )
        assert json.loads(row["message_key"]) == {"sensorId": envelope.get("sensorId")}


@pytest.mark.parametrize("case", [configs.merge_selector_topics])
def test_selector_messages_are_marked_processed_once_configured(
    result, messages, data_dir
):
    config_to_sensor_topic = dict(zip(topics.CONFIG_TOPICS, topics.SENSOR_TOPICS))
    configured_at = {}
    for row in sorted(
        read_json_rows(CONFIG_MESSAGES, data_dir), key=lambda row: row["published_at"]
    ):
        features = row["doc"].get("features")
        if isinstance(features, list) and set(map(type, features)) == {str}:
            configured_at.setdefault(
                config_to_sensor_topic.get(row["topic"]), row["published_at"]
            )
    messages_by_id = {
        row["message_id"]: row
        for row in messages
        if row["topic"] in topics.SENSOR_TOPICS
    }
    assert sorted(row["message_id"] for row in result) == list(messages_by_id)
    for row in result:
        source = messages_by_id[row["message_id"]]
        assert row["marked"] == (
            configured_at[source["topic"]] <= source["appended_at"]
        )
        assert row["key_count"] == len(json.loads(row["payload"]))
        if row["marked"]:
            assert json.loads(row["payload"]) == source["doc"] | {"processed": True}
        else:
            assert row["payload"] == source["payload"]


@pytest.mark.parametrize("case", [monitoring.drift_alarms])
def test_drift_alarms_agree_with_exhaustive_split_search(result, messages):
    assert result
    for topic in topics.SENSOR_TOPICS:
        for feature in MEASURE_KEYS:
            rows = [
                row
                for row in messages
                if row["topic"] == topic and has_numeric_fields(row["doc"], [feature])
            ]
            alarm_ids = [
                r["message_id"]
                for r in result
                if (r["topic"], r["feature"]) == (topic, feature)
            ]
            assert_alarms_in_tolerance(rows, [feature], alarm_ids)
