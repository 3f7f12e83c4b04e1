"""Results worked out by hand, on a few rows that are made up for the tests."""

import json
import math
from datetime import date

from meshwatch.plans import ingestion, monitoring
from tests.support import timestamp_at, create_data_dir, make_message, normalize_rows


def test_single_class_day_has_null_auc_and_undefined_ratios_are_zero(spark, tmp_path):
    pairs_by_day = [
        [(1, 1), (1, 0), (0, 1), (0, 1), (0, 1), (0, 0), (2, 1), (1, "1")],
        [(0, 0)],
        [(1, 0), (1, 1)],
    ]
    predictions = [
        (day, {"Is_Malicious": label, "prediction": prediction})
        for day, pairs in enumerate(pairs_by_day)
        for label, prediction in pairs
    ]
    messages = [
        (message_id, timestamp_at(86_400 * day), json.dumps(payload))
        for message_id, (day, payload) in enumerate(predictions)
    ]
    data_dir = create_data_dir(tmp_path, prediction_messages=messages)
    assert normalize_rows(monitoring.binary_metrics_per_day(spark, data_dir)) == [
        (date(2025, 3, 9), 1, 3, 1, 1, 1 / 3, 1 / 4, 1 / 2, 1 / 3, 3 / 8),
        (date(2025, 3, 10), 0, 0, 0, 1, 1, 0, 0, 0, None),
        (date(2025, 3, 11), 1, 0, 1, 0, 1 / 2, 1, 1 / 2, 2 / 3, None),
    ]


def test_keys_differing_by_case_are_profiled_separately_but_share_a_column(
    spark, tmp_path
):
    messages = [
        make_message(
            1,
            "sensor_data_topic_a",
            '{"clientId": "a", "Tür": 1, "TÜR": "1", "snr": 2, "Payload": 0}',
        ),
        make_message(
            2,
            "sensor_data_topic_b",
            '{"clientId": "b", "T\\u00fcr": "x", "Tür": 2.5, "new": {"deep": 1}}',
        ),
        make_message(3, "sensor_data_topic_b", '{"clientId": 3, "new": null}'),
    ]
    data_dir = create_data_dir(
        tmp_path,
        sensor_messages=messages,
        sensor_archive=[(1, "a", '{"SNR": 1}', None)],
    )
    assert normalize_rows(ingestion.archive_new_columns(spark, data_dir)) == [
        ("clientid", 1, 2, 1),
        ("new", 2, 1, 1),
        ("tür", 1, 2, 2),
    ]
    profile = normalize_rows(ingestion.payload_key_profile(spark, data_dir))
    assert [(*row[:4], row[4].second, row[5].second) for row in profile] == [
        ("Payload", "number", 1, 1, 1, 1),
        ("TÜR", "string", 1, 1, 1, 1),
        ("Tür", "number", 2, 2, 1, 2),
        ("clientId", "number", 1, 1, 3, 3),
        ("clientId", "string", 2, 2, 1, 2),
        ("new", "null", 1, 1, 3, 3),
        ("new", "object", 1, 1, 2, 2),
        ("snr", "number", 1, 1, 1, 1),
    ]
