"""Check that streams match a single run when input arrives in two parts, with micro-batching and a simulated crash."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from meshwatch.functions import scores
from meshwatch.operators.envelopes import REJECT_DDL, TYPED_RECORD_DDL
from meshwatch.plans import configs_sql, ingestion_sql, monitoring_sql, statistics_sql
from meshwatch.session import BATCH_ROWS, RANGE_ROWS
from meshwatch.sources import tables
from meshwatch.sources.tables import (
    CONFIG_MESSAGES,
    INGEST_REQUESTS,
    PREDICTION_MESSAGES,
    SENSOR_MESSAGES,
)
from meshwatch.streaming import (
    delivery,
    feature_ranking,
    ingestion,
    quality,
    selectors,
    threats,
)
from tests.support import append, assert_same_rows, delete_last_commit, run_sql


class StreamCase(NamedTuple):
    source: tables.Table
    start: Callable
    read: Callable
    statement: str


def make_output_reader(subdir, schema):
    return lambda spark, output: tables.read_output(spark, f"{output}/{subdir}", schema)


def kept(table_factory):
    return lambda spark, output: table_factory(spark, output).read()


def committed_records(spark, output):
    return spark.read.schema(TYPED_RECORD_DDL).parquet(f"{output}/records")


def window_scores(spark, output):
    window_columns = "window_no", "first_message_id", "last_message_id"
    return quality.read_finished_windows(spark, output).select(
        *window_columns, *scores.weighted_scores()
    )


STREAM_CASES = {
    "rejects": StreamCase(
        INGEST_REQUESTS,
        ingestion.ingest_requests,
        make_output_reader("quarantine", REJECT_DDL),
        ingestion_sql.REJECTED_REQUESTS,
    ),
    "records": StreamCase(
        SENSOR_MESSAGES,
        ingestion.parse_records,
        committed_records,
        ingestion_sql.TYPED_RECORDS,
    ),
    "configs": StreamCase(
        CONFIG_MESSAGES,
        selectors.track_configs,
        kept(selectors.configs_table),
        configs_sql.LATEST_CONFIGS,
    ),
    "rankings": StreamCase(
        SENSOR_MESSAGES,
        feature_ranking.rank_features,
        kept(feature_ranking.rankings_table),
        statistics_sql.DAILY_FEATURE_RANKINGS,
    ),
    "windows": StreamCase(
        PREDICTION_MESSAGES,
        quality.measure_windows,
        window_scores,
        monitoring_sql.WINDOW_METRICS,
    ),
    "hours": StreamCase(
        PREDICTION_MESSAGES,
        threats.count_by_hour,
        kept(threats.hours_table),
        monitoring_sql.HOURLY_THREATS,
    ),
    "sensors": StreamCase(
        PREDICTION_MESSAGES,
        threats.track_sensors,
        kept(threats.sensors_table),
        monitoring_sql.SENSOR_STATUS,
    ),
    "late": StreamCase(
        SENSOR_MESSAGES,
        delivery.find_late_messages,
        make_output_reader("late", delivery.LATE_DDL),
        monitoring_sql.LATE_MESSAGES,
    ),
    "resends": StreamCase(
        PREDICTION_MESSAGES,
        delivery.drop_resends,
        make_output_reader("messages", PREDICTION_MESSAGES.schema),
        monitoring_sql.DEDUPLICATED_MESSAGES,
    ),
}


@pytest.fixture(scope="module")
def small_ranges(spark):
    spark.conf.set(RANGE_ROWS, "700")
    spark.conf.set(BATCH_ROWS, "1500")
    yield
    spark.conf.unset(BATCH_ROWS)
    spark.conf.unset(RANGE_ROWS)


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory, small_ranges, concurrently):
    base_dir = tmp_path_factory.mktemp("restarts")

    def run_with_restart(name):
        stream_case = STREAM_CASES[name]
        log = f"{base_dir}/{name}/log"
        output = f"{base_dir}/{name}/output"
        rows = pq.read_table(stream_case.source.path(data_dir))
        rows = rows.sort_by(rows.column_names[0])
        split_index = rows.num_rows * 9 // 20
        stream_case.start(
            spark, append(log, stream_case.source, rows[:split_index]), output
        ).awaitTermination()
        delete_last_commit(output)
        stream_case.start(
            spark, append(log, stream_case.source, rows[split_index:]), output
        ).awaitTermination()
        return stream_case.read(spark, output).toArrow()

    return concurrently(run_with_restart)


@pytest.mark.parametrize("case", STREAM_CASES)
def test_restart_does_not_lose_or_duplicate_rows(case, results, data_dir):
    assert_same_rows(
        results[case].result(), run_sql(data_dir, STREAM_CASES[case].statement)
    )
