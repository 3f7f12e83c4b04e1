"""The streams that move messages, on small logs that are made up for the tests."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from meshwatch.operators import payload_keys
from meshwatch.operators.envelopes import ENVELOPE_DDL
from meshwatch.plans.configs import features_by_config_in_force
from meshwatch.session import BATCH_ROWS, get_shuffle_partitions
from meshwatch.sources import files
from meshwatch.sources.tables import (
    FLAGGED_IPS,
    INGEST_REQUESTS,
    PREDICTION_MESSAGES,
    SENSOR_ARCHIVE,
    SENSOR_MESSAGES,
    Table,
    read_output,
    create_small_df,
)
from meshwatch.streaming import (
    archive,
    ingestion,
    kafka,
    micro_batches,
    quality,
    selectors,
    threats,
)
from meshwatch.streaming.keyed_table import KeyedTable
from tests.support import (
    append,
    append_to_logs,
    timestamp_at,
    config,
    create_data_dir,
    delete_last_commit,
    make_message,
    normalize_rows,
    count_executed_stages,
)


def test_ingestion_envelopes_routes_and_deduplicates_requests(spark, tmp_path):
    log = tmp_path / "requests"
    output = f"{tmp_path}/out"
    body = '{"sensorId": 1, "clientId": "forged", "clientid": "kept", "n": {"a": null}, "sensorId": "s"}'
    first = [
        (1, timestamp_at(0.9), "train", "süd/1", body),
        (2, timestamp_at(1), "Train", "1", body),
        (3, timestamp_at(2), "pred", "", ""),
    ]
    second = [
        first[0],
        (4, timestamp_at(3), "pred", "1", '{"x": null}'),
        (5, timestamp_at(4), "x", "1", "{}"),
    ]
    for rows in first, second:
        requests_path = append(log, INGEST_REQUESTS, rows)
        ingestion.ingest_requests(
            spark, requests_path, output, "t_", "p_"
        ).awaitTermination()
        delete_last_commit(output)

    train_row, pred_row = sorted(
        read_output(spark, f"{output}/messages", ENVELOPE_DDL).collect()
    )
    assert (
        train_row.topic,
        train_row.key_count,
        json.loads(train_row.message_key),
    ) == ("t_süd/1", 5, {"sensorId": "s"})
    envelope_fields = {"clientId": "süd/1", "DATE_TIME": "2025-03-09 06:59:00"}
    assert json.loads(train_row.payload) == json.loads(body) | envelope_fields
    assert (pred_row.topic, pred_row.key_count, json.loads(pred_row.message_key)) == (
        "p_1",
        3,
        {"sensorId": None},
    )
    assert (
        len({path.name for path in tmp_path.glob("out/messages/*/topic_folder=*")}) == 2
    )
    rejected_df = read_output(
        spark, f"{output}/quarantine", "request_id bigint, reason string"
    )
    assert normalize_rows(rejected_df) == [
        (2, "bad_type"),
        (3, "no_client"),
        (5, "empty"),
    ]


def ingest(spark, base_dir, requests):
    """Append and ingest one file; return the run ID, all published IDs and all rejected IDs with their reasons."""
    log = append(base_dir / "requests", INGEST_REQUESTS, requests)
    query = ingestion.ingest_requests(spark, log, f"{base_dir}/out")
    query.awaitTermination()
    published_df = read_output(spark, f"{base_dir}/out/messages", "message_id bigint")
    rejected_df = read_output(
        spark, f"{base_dir}/out/quarantine", "request_id bigint, reason string"
    )
    return (
        query.runId,
        [message_id for (message_id,) in normalize_rows(published_df)],
        normalize_rows(rejected_df),
    )


def test_ingestion_counts_new_batch_without_extra_stage(spark, tmp_path):
    requests = [
        (1, timestamp_at(0), "train", "c", '{"a": 1}'),
        (2, timestamp_at(1), "train", "c", "{}"),
    ]
    run_id, published, rejected = ingest(spark, tmp_path, requests)
    assert (published, rejected) == ([1], [(2, "empty")])
    # Expected stages: scan; deduplicate and quarantine; shuffle by topic; publish.
    assert count_executed_stages(spark, run_id) == 4


def test_ingestion_handles_nulls_and_batches_without_new_requests(spark, tmp_path):
    valid = (1, timestamp_at(0), "pred", "c", '{"a": 1}')
    without_id = (None, timestamp_at(0), "pred", "c", '{"a": 1}')
    invalid = [
        (2, timestamp_at(0), "pred", None, "{}"),
        (3, timestamp_at(0), "pred", "c", None),
        (4, None, None, "c", '{"a": 1}'),
    ]
    assert ingest(spark, tmp_path, [])[1:] == ([], [])
    for requests in (
        invalid + invalid,
        invalid,
        [valid, valid, without_id, without_id, *invalid],
    ):
        _, published, rejected = ingest(spark, tmp_path, requests)
        assert rejected == [(2, "no_client"), (3, "unreadable"), (4, "bad_type")]
    assert published == [1, None]


def test_ingestion_deduplicates_after_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("a failure made up for the test")

    requests = [
        (
            request_id,
            timestamp_at(request_id),
            "pred",
            "c",
            '{"a": 1}' if request_id else "{",
        )
        for request_id in range(40)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(micro_batches, "write_by_topic", fail)
        ingest(spark, tmp_path, requests[:30])
    assert ingest(spark, tmp_path, requests)[1:] == (
        list(range(1, 40)),
        [(0, "unreadable")],
    )


def test_subscribe_prunes_partitions_of_other_topics(spark, tmp_path):
    log, received = f"{tmp_path}/log", []
    rows = [
        make_message(message_id, topic, "")
        for message_id, topic in enumerate(["a_1", "a_süd/1", "b_1", "c_1"])
    ]
    micro_batches.init_topic_log(spark, log)
    micro_batches.write_by_topic(
        create_small_df(spark, rows, SENSOR_MESSAGES.schema), log, 0
    )
    (tmp_path / "log/batch=0/topic_folder=b_1/broken.parquet").write_text(
        "made up for the test"
    )
    stream = micro_batches.subscribe(spark, log, "a_.*|c_.*")
    query = micro_batches.start(
        stream,
        f"{tmp_path}/out",
        lambda batch_df, _: received.extend(batch_df.collect()),
        None,
    )
    query.awaitTermination()
    assert sorted(row.message_id for row in received) == [0, 1, 3]


def test_file_listing_tasks_are_capped_at_shuffle_partitions(spark, tmp_path):
    num_topics = 4 * get_shuffle_partitions(spark) + 32
    sc = spark.sparkContext
    for i in range(num_topics):
        append(
            tmp_path / f"topic_folder=a_{i}",
            SENSOR_MESSAGES,
            [make_message(i, f"a_{i}", "")],
        )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        messages_df = SENSOR_MESSAGES.read(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert messages_df.count() == num_topics
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert tracker.getStageInfo(job.stageIds[0]).numTasks <= get_shuffle_partitions(
        spark
    )


def test_running_stream_discovers_new_clients(spark, tmp_path):
    log = append(
        tmp_path / "log",
        SENSOR_MESSAGES,
        [make_message(1, "sensor_train_old", {"SNR": 1})],
    )
    query = ingestion.parse_records(
        spark, log, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append(
            tmp_path / "arriving",
            SENSOR_MESSAGES,
            [make_message(2, "sensor_pred_new_1", {"SNR": 2})],
        )
        (tmp_path / "arriving").rename(tmp_path / "log" / "later")
        query.processAllAvailable()
    finally:
        query.stop()
    records_df = spark.read.parquet(f"{tmp_path}/out/records").select(
        "data_type", "client_id", "snr"
    )
    assert normalize_rows(records_df) == [("pred", "new_1", 2.0), ("train", "old", 1.0)]


def test_archive_schema_evolution_backfills_columns_and_preserves_keys(spark, tmp_path):
    seed_path = append(
        tmp_path / "old",
        SENSOR_ARCHIVE,
        [(70, "c", '{"SNR": 1}', None), (9, "c", "[]", timestamp_at(0))],
    )
    log = tmp_path / "log"
    output = f"{tmp_path}/archive"
    topic = "sensor_data_topic_c"
    first = [
        make_message(
            5,
            topic,
            {"clientId": "c", "snr": 2, "SNR": "3", "Payload": 0, "Höhe.m": [1]},
        ),
        make_message(6, topic, {"clientId": 7, "ignored": 1}),
        make_message(7, "Sensor_data_topic_c", {"clientId": "c"}),
    ]
    second = [
        make_message(8, topic, "{"),
        make_message(90, topic, {"clientId": "d", "a b": None, "z": True, "": 1}),
    ]
    for rows in first, second:
        messages_path = append(log, SENSOR_MESSAGES, rows)
        archive.archive_messages(
            spark, messages_path, output, start_from=seed_path
        ).awaitTermination()
        delete_last_commit(output)

    archive_df = archive.Archive(spark, output).read()
    assert archive_df.columns[5:] == [
        "snr",
        "clientid",
        "höhe.m",
        "a b",
        "z",
        "_other_keys",
    ]
    assert [(row.archive_id, *row[4:]) for row in sorted(archive_df.collect())] == [
        (9, None, None, None, None, None, None, None),
        (70, None, "1", None, None, None, None, {}),
        (71, 5, '"3"', '"c"', "[1]", None, None, {}),
        (72, 90, None, '"d"', None, "null", "true", {"": "1"}),
    ]
    assert payload_keys.unpivot_key_columns(archive_df).count() == 8
    rejected_df = read_output(
        spark, f"{output}/quarantine", "message_id bigint, reason string"
    )
    assert normalize_rows(rejected_df) == [(6, "no_client"), (8, "unreadable")]


def test_archive_computes_columns_and_ids_in_one_pass(spark, tmp_path):
    seed_path = append(
        tmp_path / "old", SENSOR_ARCHIVE, [(1, "c", '{"a": 1, "b": 2}', None)]
    )
    rows = [make_message(1, "sensor_data_topic_c", {"clientId": "c", "z": 1})]
    log = append(tmp_path / "log", SENSOR_MESSAGES, rows)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "creation")
    try:
        query = archive.archive_messages(
            spark, log, f"{tmp_path}/out", start_from=seed_path
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    query.awaitTermination()
    # Two stages to aggregate and one to write; the stream needs one more to cache the batch and write the quarantine.
    assert (
        count_executed_stages(spark, "creation"),
        count_executed_stages(spark, query.runId),
    ) == (3, 4)


@pytest.mark.parametrize(
    "payload", [None, "", "[]", "{}", '{"Payload": 1}', '{"": 1, "_message_id": 2}']
)
def test_new_archive_ids_exceed_id_of_seed_row_without_key_columns(
    spark, tmp_path, payload
):
    seed_rows = [
        (3, "c", '{"a": 1}', None),
        (50, "c", payload, None),
        (None, "c", '{"b": 1}', None),
    ]
    seed_path = append(tmp_path / "old", SENSOR_ARCHIVE, seed_rows)
    log = append(
        tmp_path / "log",
        SENSOR_MESSAGES,
        [make_message(7, "sensor_data_topic_c", {"clientId": "c"})],
    )
    archive.archive_messages(
        spark, log, f"{tmp_path}/out", start_from=seed_path
    ).awaitTermination()
    archive_df = archive.Archive(spark, f"{tmp_path}/out").read()
    assert archive_df.columns[5:] == ["a", "b", "clientid", "_other_keys"]
    assert normalize_rows(archive_df.select("archive_id")) == [
        (3,),
        (50,),
        (51,),
        (None,),
    ]


def test_archive_handles_duplicate_ids_and_batches_without_rows_or_new_keys(
    spark, tmp_path
):
    topic = "sensor_data_topic_c"
    output = f"{tmp_path}/out"
    client = {"clientId": "c"}
    duplicate = make_message(4, topic, client | {"z": 1})
    without_id = (None, topic, None, None, json.dumps(client))
    batches = [
        [
            duplicate,
            duplicate,
            make_message(6, topic, client | {"é": 1, "b": 2, "B": 3, "a": 4}),
        ],
        [],
        [make_message(7, topic, None), make_message(8, None, client)],
        [make_message(20, topic, client), without_id],
        [make_message(30, topic, client)],
    ]
    for rows in batches:
        log = append(tmp_path / "log", SENSOR_MESSAGES, rows)
        archive.archive_messages(spark, log, output).awaitTermination()
    archive_df = archive.Archive(spark, output).read()
    assert archive_df.columns[5:] == ["clientid", "z", "a", "b", "é", "_other_keys"]
    ids = normalize_rows(archive_df.select("archive_id", "_message_id"))
    assert ids == [(1, 4), (1, 4), (3, 6), (4, 20), (5, 30), (None, None)]
    rejected_df = read_output(
        spark, f"{output}/quarantine", "message_id bigint, reason string"
    )
    assert normalize_rows(rejected_df) == [(7, "unreadable")]


def test_archive_adds_columns_beyond_one_thousand_keys(spark, tmp_path):
    wide_payload = {f"junk{i}": i for i in range(1_005)}
    for i, payload in enumerate([wide_payload, {"Real": 7}]):
        rows = [make_message(i, "sensor_data_topic_c", payload | {"clientId": "c"})]
        log = append(tmp_path / "log", SENSOR_MESSAGES, rows)
        archive.archive_messages(spark, log, f"{tmp_path}/out").awaitTermination()
    archive_df = archive.Archive(spark, f"{tmp_path}/out").read()
    assert normalize_rows(archive_df.select("junk1004", "real")) == [
        ("1004", None),
        (None, "7"),
    ]


def test_merged_messages_are_marked_processed_once_selector_is_configured(
    spark, tmp_path
):
    ga = "ga_sensor_data_topic"
    pso = "pso_sensor_data_topic"
    output = f"{tmp_path}/out"
    payload = '{ "a": 1.50, "processed": false }'
    valid_config = {"features": ["a"]}
    batches = [
        (
            [
                make_message(1, ga, payload),
                make_message(10, ga, payload),
                make_message(11, pso, payload),
                make_message(12, ga, "[]"),
            ],
            [
                config(10, "ga_optimisation_results", valid_config),
                config(2, "pso_optimization_results", {}),
            ],
        ),
        (
            [
                make_message(20, ga, "{}"),
                make_message(21, pso, payload),
                make_message(40, pso, payload),
                make_message(41, "x", payload),
            ],
            [config(30, "pso_optimization_results", valid_config)],
        ),
    ]
    for messages, configs in batches:
        logs = append_to_logs(tmp_path, messages, configs)
        selectors.merge_topics(spark, *logs, output).awaitTermination()
        delete_last_commit(output)

    merged = normalize_rows(
        read_output(spark, f"{output}/messages", selectors.MERGED_DDL)
    )
    assert [row[:4] for row in merged] == [
        (1, "ga", False, 2),
        (10, "ga", True, 2),
        (11, "pso", False, 2),
        (20, "ga", True, 1),
        (21, "pso", False, 2),
        (40, "pso", True, 2),
    ]
    assert all(
        json.loads(row[4])["processed"] if row[2] else row[4] == payload
        for row in merged
    )


def test_active_config_is_selected_by_timestamp_not_id(spark, tmp_path):
    def make_config(config_id, seconds, features):
        return (
            config_id,
            "dnn_result",
            timestamp_at(seconds),
            json.dumps({"features": features}),
        )

    configs = [
        make_config(9, 10, ["a"]),
        make_config(1, 200_000, ["b"]),
        make_config(2, 200_000, ["A", "b", "b"]),
    ]
    configs.append(make_config(3, 300_000, ["a", 1]))
    arrival_times = 9, 10, 199_999, 200_000, 9_000_000
    messages = [
        make_message(seconds, "dnn_sensor_data_topic", {"a": 1, "b": 2})
        for seconds in arrival_times
    ]
    input_dir = create_data_dir(
        tmp_path, sensor_messages=messages, config_messages=configs
    )
    result_df = features_by_config_in_force(spark, input_dir)
    expected = [
        (None, None),
        (9, [1.0]),
        (9, [1.0]),
        (2, [None, 2.0, 2.0]),
        (2, [None, 2.0, 2.0]),
    ]
    assert [row[2:] for row in normalize_rows(result_df)] == expected


def test_client_windows_close_exactly_once(spark, tmp_path):
    output, ids = f"{tmp_path}/out", iter(range(100))

    def make_predictions(client, *pairs):
        records = (
            {"clientId": client, "Is_Malicious": label, "prediction": prediction}
            for label, prediction in pairs
        )
        return [(next(ids), timestamp_at(0), json.dumps(record)) for record in records]

    first = make_predictions("a", (1, 1), (0, 1), (0, 0)) + make_predictions(
        "b", (0, 1), (0, "1"), (0, 1)
    )
    second = make_predictions("b", (0, 1), (1, 1)) + make_predictions(None, (1, 1))
    for rows in first, second:
        log = append(tmp_path / "log", PREDICTION_MESSAGES, rows)
        quality.measure_windows(
            spark, log, output, window_size=3, per_client=True
        ).awaitTermination()
        delete_last_commit(output)

    published = sorted(SENSOR_MESSAGES.read(spark, f"{output}/messages").collect())
    assert [row[:2] for row in published] == [
        (2, "metrics_data_topic"),
        (6, "metrics_data_topic"),
    ]
    assert [json.loads(row.payload) for row in published] == [
        pytest.approx(
            {"accuracy": 2 / 3, "precision": 5 / 6, "recall": 2 / 3, "f1_score": 2 / 3}
        ),
        {"accuracy": 0, "precision": 0, "recall": 0, "f1_score": 0},
    ]
    open_windows_df = quality.read_open_windows(spark, output).select(
        "client_id", "window_no", "tp"
    )
    assert normalize_rows(open_windows_df) == [("b", 2, 1)]


def test_drift_detector_state_persists_across_restart(spark, tmp_path):
    output = f"{tmp_path}/out"
    readings = [{"a": 50 * (n >= 100), "b": "n/a" if n % 2 else 1} for n in range(200)]
    messages = [
        make_message(n, "watched", reading) for n, reading in enumerate(readings)
    ]
    for rows in messages[:100], messages[100:]:
        log = append(tmp_path / "log", SENSOR_MESSAGES, rows)
        selectors.watch_drift(
            spark, log, output, ["watched"], ["a", "b"]
        ).awaitTermination()
        delete_last_commit(output)
    alarms = normalize_rows(
        read_output(spark, f"{output}/alarms", selectors.ALARMS_DDL)
    )
    assert alarms == [("watched", "a", 127, 128, pytest.approx(50 * 28 / 128))]


def test_ping_screening_uses_updated_flagged_ips(spark, tmp_path):
    output = f"{tmp_path}/out"
    for batch_id, flagged_ips in enumerate(
        [[" 192.0.2.1 ", "192.0.2.1", "", None], ["192.0.2.2"]]
    ):
        pinged_ips = ["192.0.2.1 ", "192.0.2.2", " ", 7]
        rows = [
            make_message(10 * batch_id + n, "any", {"Pinged_IP": address})
            for n, address in enumerate(pinged_ips)
        ]
        flagged_ips_path = append(
            tmp_path / "list", FLAGGED_IPS, [(address, None) for address in flagged_ips]
        )
        log = append(tmp_path / "log", SENSOR_MESSAGES, rows)
        threats.screen_pings(spark, log, flagged_ips_path, output).awaitTermination()
    pings = normalize_rows(
        read_output(spark, f"{output}/pings", "message_id bigint, pinged_ip string")
    )
    assert pings == [(0, "192.0.2.1"), (10, "192.0.2.1"), (11, "192.0.2.2")]


def test_upserts_are_compacted_once_changes_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"])

    def upsert(keys, batch_id):
        table.upsert(
            create_small_df(spark, [(key, batch_id) for key in keys], "k int, v int"),
            batch_id,
        )
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
        )

    upsert(range(5_000), 0)
    assert (
        upsert([1, -1], 9)
        == upsert([1, -1], 9)
        == ["changes/batch=9", "snapshots/batch=0"]
    )
    upsert(range(1, 6_000), 10)
    assert normalize_rows(table.read().where("k < 3")) == [
        (-1, 9),
        (0, 0),
        (1, 10),
        (2, 10),
    ]
    assert upsert([2], 11) == upsert([2], 11) == ["snapshots/batch=11"]
    assert normalize_rows(table.read().groupBy("v").count()) == [
        (0, 1),
        (9, 1),
        (10, 5_998),
        (11, 1),
    ]


def test_backlog_is_split_by_id_range_and_only_failed_batch_is_retried(
    spark, setting, tmp_path
):
    setting(BATCH_ROWS, 10)
    attempts = []

    def process_batch(batch_df, batch_id):
        attempts.append(
            (batch_id, sorted(row.message_id for row in batch_df.collect()))
        )
        if len(attempts) == 2:
            raise OSError("a failure made up for the test")

    def run_stream(*ids_per_file):
        for ids in ids_per_file:
            log = append(
                tmp_path / "log",
                SENSOR_MESSAGES,
                [make_message(n, "any", "") for n in ids],
            )
        stream = SENSOR_MESSAGES.stream(spark, log)
        micro_batches.start(
            stream, f"{tmp_path}/out", process_batch, None
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream(range(0, 30, 2), range(1, 30, 2))
    run_stream(range(30, 40))
    assert attempts == [(i, list(range(10 * i, 10 * i + 10))) for i in (0, 1, 1, 2, 3)]


def test_state_cleanup_retains_versions_for_replay_and_from_earlier_runs(
    spark, tmp_path
):
    micro_batches.StateValue(spark, str(tmp_path)).save(0, "earlier run")
    state = micro_batches.StateValue(spark, str(tmp_path))
    for batch_id in 1, 2, 10, 10:
        state.save(batch_id, batch_id)
    assert (state.load(0), state.load(10), state.load()) == (None, 2, 10)
    assert sorted(files.children(spark, str(tmp_path))) == [
        "batch=0",
        "batch=10",
        "batch=2",
    ]


def test_kafka_records_get_ids_in_partition_and_batch_order(spark, tmp_path):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_table = Table("records", schema)
    output = f"{tmp_path}/out"
    batches = [
        [("t", 0, 7), ("t", 0, 9), ("t", 1, 0), ("u", 0, 3)],
        [("t", 0, 10), ("t", 1, 1)],
    ]
    for positions in batches:
        rows = [
            (None, repr(position).encode(), *position, timestamp_at(0))
            for position in reversed(positions)
        ]
        stream = records_table.stream(
            spark, append(tmp_path / "in", records_table, rows)
        )
        kafka.start_message_log(stream, output).awaitTermination()
        delete_last_commit(output)
    messages_df = SENSOR_MESSAGES.read(spark, f"{output}/messages")
    expected_payloads = [
        repr(position) for positions in batches for position in positions
    ]
    assert [row.payload for row in sorted(messages_df.collect())] == expected_payloads
    assert max(Counter(row.message_id for row in messages_df.collect()).values()) == 1
    assert kafka.to_kafka_records(messages_df).columns == ["topic", "key", "value"]


def test_connector_options_override_the_defaults():
    options = kafka.connector_options(
        "host:1", ["startingOffsets=latest", "a=b=c"], startingOffsets="earliest"
    )
    assert options == {
        "kafka.bootstrap.servers": "host:1",
        "startingOffsets": "latest",
        "a": "b=c",
    }
