"""The streams that train and score, on small logs that are made up for the tests."""

import json
import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from meshwatch.jobs.detection import detect_threats
from meshwatch.learning.recipes import ENSEMBLES
from meshwatch.learning.training_set import train
from meshwatch.sources.model_store import BEST, ModelStore
from meshwatch.sources.tables import (
    CONFIG_MESSAGES,
    INGEST_REQUESTS,
    SENSOR_MESSAGES,
    read_output,
)
from meshwatch.streaming import quality, retraining, training
from tests.support import (
    append,
    append_to_logs,
    timestamp_at,
    config,
    delete_last_commit,
    make_message,
    make_payloads,
    normalize_rows,
    make_classification_data,
)


def test_buffer_fills_across_restarts_and_trains_once(spark, tmp_path):
    records = make_payloads(*make_classification_data(260, width=3))
    records[3]["a"], records[4]["Is_Malicious"] = "1", 2
    messages = [
        make_message(n, f"sensor_train_{n % 3}", record)
        for n, record in enumerate(records)
    ]
    messages[5] = make_message(5, "sensor_train_0", "cut off {")
    config_path = append(
        tmp_path / "configs",
        CONFIG_MESSAGES,
        [config(1, "race", {"features": ["b", "a"]})],
    )
    output_dir = f"{tmp_path}/out"
    store = ModelStore(spark, f"{tmp_path}/trained")

    def run_stream(rows):
        log_paths = append(tmp_path / "log", SENSOR_MESSAGES, rows), config_path
        training.forward_and_train(
            spark, *log_paths, output_dir, store.folder, buffer_size=200
        ).awaitTermination()
        delete_last_commit(output_dir)
        return sorted(tmp_path.glob("trained/**/*"))

    assert run_stream(messages[:202]) == []
    assert run_stream(messages[202:230]) == run_stream(messages[230:]) != []

    forwarded_rows = normalize_rows(
        read_output(spark, f"{output_dir}/messages", training.FORWARDED_DDL)
    )
    assert [row[3] for row in forwarded_rows] == [
        1,
        2,
        3,
        None,
        None,
        *range(4, 201),
        *[None] * 57,
    ]
    assert all(
        json.loads(row[4]) == records[row[0]] | {"processed": True}
        for row in forwarded_rows
    )
    leaderboard = store.leaderboard().toPandas().set_index("model_name")
    assert (
        set(leaderboard.index) == set(ENSEMBLES)
        and leaderboard.avg_accuracy.min() > 0.9
    )
    for name in ENSEMBLES:
        (fold_metrics,) = map(
            pd.read_csv, tmp_path.glob(f"trained/fold_metrics/model_name={name}/*.csv")
        )
        assert fold_metrics.test_rows.tolist() == [40] * 5
        assert fold_metrics.weighted_f1.mean() == pytest.approx(
            leaderboard.avg_f1[name]
        )
    assert store.load("ExtraTrees").features == ["b", "a"]


def test_drift_and_feature_changes_start_epochs_and_replace_models(spark, tmp_path):
    values, labels = make_classification_data(500, width=3)
    values[200:, 2] += 100
    labels[200:] = 1 - labels[200:]
    watched_messages = [
        make_message(2 * n, "watched", record)
        for n, record in enumerate(make_payloads(values, labels))
    ]
    output_dir = f"{tmp_path}/out"
    store = ModelStore(spark, f"{tmp_path}/out")
    threat_before_drift = np.array([[3.5, -2.5, 50.0]])

    def run_stream(messages, configs):
        log_paths = append_to_logs(tmp_path, messages, configs)
        names = ["own", "none"], ["watched", "idle"]
        retraining.retrain_on_drift(
            spark, *log_paths, output_dir, *names, buffer_size=150
        ).awaitTermination()

    other_messages = [
        make_message(1, "idle", {"a": 1}),
        make_message(3, "watched", {"a": 1}),
    ]
    run_stream(
        watched_messages[:300] + other_messages,
        [config(1, "own", {"features": ["a", "b", "c"]})],
    )
    assert store.load("RandomForest", "watched").predict(threat_before_drift) > 0.5
    delete_last_commit(output_dir)
    run_stream(watched_messages[300:480], [])
    assert store.load("RandomForest", "watched").predict(threat_before_drift) < 0.5
    delete_last_commit(output_dir)
    run_stream(watched_messages[480:], [config(2, "own", {"features": ["a"]})])

    report = retraining.epoch_report(spark, output_dir).toPandas()
    epochs = report.groupby(["topic", "epoch", "first_message_id", "usable"]).accuracy
    assert list(epochs.groups) == [
        ("watched", 0, 0, 223),
        ("watched", 1, 446, 257),
        ("watched", 2, 960, 20),
    ]
    assert epochs.size().tolist() == [5, 5, 5] and epochs.count().tolist() == [5, 5, 0]
    assert report.accuracy.min() > 0.9
    (metrics,) = map(pd.read_csv, tmp_path.glob("out/metrics/topic=watched/*.csv"))
    assert (
        sorted(metrics.model_name) == sorted(ENSEMBLES)
        and (metrics.training_seconds > 0).all()
    )
    forwarded_rows = normalize_rows(
        read_output(
            spark, f"{output_dir}/messages", "source_topic string, payload string"
        )
    )
    assert len(forwarded_rows) == 502
    assert all(
        ("processed" in payload) == (topic == "watched")
        for topic, payload in forwarded_rows
    )


def test_detection_pipeline_waits_for_model_and_resumes(spark, tmp_path):
    records = make_payloads(*make_classification_data(300, width=3))
    del records[250]["a"], records[251]["Is_Malicious"]
    request_types = ["pred"] * 30 + ["train"] * 200 + ["pred"] * 70
    requests = [
        (n, timestamp_at(n), request_types[n], f"c{n % 2}", json.dumps(record))
        for n, record in enumerate(records)
    ]
    config_path = append(
        tmp_path / "configs",
        CONFIG_MESSAGES,
        [config(1, "race", {"features": ["a", "b"]})],
    )
    output_dir = f"{tmp_path}/out"

    def run_pipeline(rows):
        requests_path = append(tmp_path / "requests", INGEST_REQUESTS, rows)
        return detect_threats(
            spark, requests_path, config_path, output_dir, window_size=40
        ).toPandas()

    assert run_pipeline(requests[:30]).empty
    assert run_pipeline(requests[30:260]).scored.sum() == 59
    delete_last_commit(f"{output_dir}/scored")
    report = run_pipeline(requests[255:])

    assert sorted(report.client_id) == ["c0", "c1"]
    assert (report.scored.sum(), report.labelled.sum()) == (
        99,
        98,
    ) and report.correct.sum() > 90
    store = ModelStore(spark, f"{output_dir}/trained")
    best_entry = max(
        store.leaderboard().collect(),
        key=lambda row: (*row[1:5], -row.training_seconds),
    )
    assert store.load(BEST).model_name == best_entry.model_name
    schema = "message_id bigint, prediction int, payload string"
    scored_df = read_output(spark, f"{output_dir}/scored/messages", schema)
    for message_id, prediction, payload in scored_df.collect():
        assert json.loads(payload) == json.loads(payload) | records[message_id] | {
            "prediction": prediction
        }
    quarantine_df = read_output(
        spark, f"{output_dir}/scored/quarantine", "message_id bigint, reason string"
    )
    assert normalize_rows(quarantine_df) == [(250, "bad_features")]
    assert quality.read_finished_windows(spark, f"{output_dir}/quality").count() == 2
