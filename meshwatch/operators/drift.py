"""Drift detection over ordered messages, without processing a topic's history in a single task.

Each series is split into segments by message id, and the segments are summarised in parallel.
Merging the summaries gives each segment's initial window, assuming no earlier alarm, so a wave
(a group of consecutive segments) can be scanned in parallel. Results are valid up to and including
a series' first segment with an alarm. The next attempt resumes after that segment with a shorter
lookahead, which keeps the total work linear even if every segment raises an alarm.
"""

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, min_by, struct, when

from meshwatch.operators import adwin
from meshwatch.operators.ordering import RANGE, Ordered
from meshwatch.operators.partials import to_matrix
from meshwatch.session import cores, ship_package
from meshwatch.sources.tables import (
    arrow_schema,
    to_arrow_table,
    large_row_writer,
    read_output,
)
from meshwatch.workspace import cached, scratch_folder

ALARMS_DDL = (
    "topic string, series int, row_id bigint, window_size bigint, means array<double>"
)

# Detector state by topic and series number.
Windows = dict[tuple[str, int], adwin.Window]

# Each segment with an alarm triggers another scan attempt, so prefer a few large segments.
_ENOUGH_RANGES = 16

_SERIES_KEYS = ["topic", "series"]
_KEY_DDL = f"topic string, series int, {RANGE} int"
_SEGMENT_DDL = f"{_KEY_DDL}, summary string, row_ids binary, cells binary"
_START_DDL = f"{_KEY_DDL}, start string"
_SCAN_DDL = (
    f"{_KEY_DDL}, finish string, "
    "alarms array<struct<row_id: bigint, window_size: bigint, means: array<double>>>"
)


def detect_drift(
    rows: DataFrame, windows: Windows, jointly: bool, folder: str
) -> tuple[DataFrame, Windows]:
    """Detect drift in ``rows``, resuming from the detector state in ``windows``.

    ``rows`` needs the columns ``topic``, ``row_id`` and ``features``, and is read several times.
    Each feature is a separate series, numbered by position, that skips non-finite values. If
    ``jointly`` is set, a topic's features form a single series 0 and are reset together.
    Returns the alarms, written under ``folder``, and the windows after the last row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    ordered = Ordered.by_id(
        rows.select("topic", "row_id", "features"), "row_id", _ENOUGH_RANGES
    )
    num_ranges = ordered.ranges
    ranges_per_wave = 2 * cores(spark)
    segments = _build_segments(ordered, jointly).withColumn(
        "wave", expr(f"{RANGE} DIV {ranges_per_wave}")
    )
    windows = dict(windows)
    with scratch_folder(spark, "segments") as staging_dir:
        large_row_writer(segments).partitionBy("wave").parquet(staging_dir)
        staged_df = spark.read.schema(f"{_SEGMENT_DDL}, wave int").parquet(staging_dir)
        for wave, first_range in enumerate(range(0, num_ranges, ranges_per_wave)):
            wave_range = range(
                first_range, min(first_range + ranges_per_wave, num_ranges)
            )
            _scan_wave(
                staged_df.where(col("wave") == wave),
                wave_range,
                windows,
                f"{folder}/{wave}",
            )
    return read_output(spark, folder, ALARMS_DDL), {
        k: w for k, w in windows.items() if w
    }


def _scan_wave(
    segments: DataFrame, wave_range: range, windows: Windows, folder: str
) -> None:
    """Scan every series to the end of the wave, updating ``windows`` in place."""
    pending_df, scan_ranges = segments, {}
    for attempt in itertools.count():
        with cached(_scan_to_first_alarm(pending_df, windows)) as results_df:
            # Collects one row per series, bounded by the caller's number of topics and features.
            alarmed = expr("size(alarms) > 0 AS alarmed")
            progress = results_df.select(
                *_SERIES_KEYS, RANGE, "finish", alarmed
            ).collect()
            if any(row.alarmed for row in progress):
                results_df.select(*_SERIES_KEYS, inline("alarms")).write.parquet(
                    f"{folder}/{attempt}"
                )
        windows.update(
            {
                (row.topic, row.series): _deserialize_window(row.finish)
                for row in progress
            }
        )
        alarm_segments = {
            (row.topic, row.series): row[RANGE] for row in progress if row.alarmed
        }
        scan_ranges = {
            key: next_scan_range(
                scan_ranges.get(key, wave_range), alarm_segments.get(key)
            )
            for key in scan_ranges or alarm_segments
        }
        scan_ranges = {
            key: scan_range
            for key, scan_range in scan_ranges.items()
            if scan_range.start < wave_range.stop
        }
        if not scan_ranges:
            return
        predicates = (
            when(
                (col("topic") == topic) & (col("series") == series),
                col(RANGE).between(scan_range[0], scan_range[-1]),
            )
            for (topic, series), scan_range in scan_ranges.items()
        )
        pending_df = segments.where(coalesce(*predicates))


def next_scan_range(previous_range: range, alarm_segment: int | None) -> range:
    """Return the segments to scan next: half as many after an alarm, otherwise twice as many."""
    if alarm_segment is None:
        return range(previous_range.stop, previous_range.stop + 2 * len(previous_range))
    return range(
        alarm_segment + 1, alarm_segment + 1 + max(len(previous_range) // 2, 1)
    )


def _build_segments(ordered: Ordered, jointly: bool) -> DataFrame:
    schema = arrow_schema(_SEGMENT_DDL)

    def encode_segments(key: tuple, messages: pa.Table) -> pa.Table:
        sorted_messages = messages.sort_by("row_id")
        ids = sorted_messages["row_id"].to_numpy()
        features = to_matrix(sorted_messages["features"])
        segment_rows = []
        for series, values in enumerate(
            [features] if jointly else features.T[:, :, None]
        ):
            is_finite = np.isfinite(values).all(axis=1)
            if is_finite.any():
                summary = _serialize_window(adwin.Window.of(values[is_finite]).pruned())
                buffers = ids[is_finite].tobytes(), values[is_finite].tobytes()
                segment_rows.append(
                    (key[0].as_py(), series, key[1].as_py(), summary, *buffers)
                )
        return to_arrow_table(segment_rows, schema)

    partitioned_df = ordered.rows.repartition(
        max(ordered.ranges, cores(ordered.rows.sparkSession)), "topic", RANGE
    )
    return partitioned_df.groupBy("topic", RANGE).applyInArrow(
        encode_segments, _SEGMENT_DDL
    )


def _scan_to_first_alarm(segments: DataFrame, windows: Windows) -> DataFrame:
    """Return each series' scan result for its first segment with an alarm, or else its last segment."""
    start_schema = arrow_schema(_START_DDL)
    scan_schema = arrow_schema(_SCAN_DDL)

    def compute_start_windows(key: tuple, summaries: pa.Table) -> pa.Table:
        series_key = tuple(part.as_py() for part in key)
        window, start_rows = windows.get(series_key), []
        for segment in summaries.sort_by(RANGE).to_pylist():
            start_rows.append((*series_key, segment[RANGE], _serialize_window(window)))
            window = _deserialize_window(segment["summary"]).after(window).pruned()
        return to_arrow_table(start_rows, start_schema)

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(segment["row_ids"], np.int64)
            values = np.frombuffer(segment["cells"]).reshape(len(ids), -1)
            detections, window = adwin.scan(
                _deserialize_window(segment["start"]), values
            )
            alarms = [
                (ids[index], size, means.tolist()) for index, size, means in detections
            ]
            key = segment["topic"], segment["series"], segment[RANGE]
            yield from to_arrow_table(
                [(*key, _serialize_window(window), alarms)], scan_schema
            ).to_batches()

    keys = [*_SERIES_KEYS, RANGE]
    starts_df = (
        segments.select(*keys, "summary")
        .groupBy(*_SERIES_KEYS)
        .applyInArrow(compute_start_windows, _START_DDL)
    )
    partitioned_df = (
        segments.drop("summary")
        .join(starts_df, keys)
        .repartition(cores(segments.sparkSession), *keys)
    )
    scans_df = partitioned_df.mapInArrow(scan_segments, _SCAN_DDL)
    sort_key = expr(
        f"struct(size(alarms) = 0, if(size(alarms) = 0, -{RANGE}, {RANGE}))"
    )
    outcome = min_by(struct(RANGE, "finish", "alarms"), sort_key).alias("outcome")
    return (
        scans_df.groupBy(*_SERIES_KEYS).agg(outcome).select(*_SERIES_KEYS, "outcome.*")
    )


def windows_to_json(windows: Windows) -> list:
    """Convert detector state to a JSON-serialisable list for storage between micro-batches."""
    return [
        [topic, series, window.to_json()] for (topic, series), window in windows.items()
    ]


def windows_from_json(state: list) -> Windows:
    """Restore detector state from the output of ``windows_to_json``."""
    return {
        (topic, series): adwin.Window.from_json(window)
        for topic, series, window in state
    }


def _serialize_window(window: adwin.Window | None) -> str | None:
    return json.dumps(window.to_json()) if window else None


def _deserialize_window(text: str | None) -> adwin.Window | None:
    return adwin.Window.from_json(json.loads(text)) if text else None
