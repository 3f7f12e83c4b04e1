"""Builders for small tables, and comparisons. All readings and addresses are made up for the tests."""

import json
import math
import tracemalloc
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meshwatch.learning.blocks import BINS, Block
from meshwatch.learning.examples import Examples
from meshwatch.operators.partials import to_list_array
from meshwatch.sources import tables

START_TIME = datetime(2025, 3, 9, 6, 59, tzinfo=UTC)
TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def as_json(payload):
    return json.dumps(payload) if isinstance(payload, dict) else payload


def make_message(message_id, topic, payload):
    return message_id, topic, timestamp_at(message_id), None, as_json(payload)


def config(config_id, topic, payload):
    return config_id, topic, timestamp_at(config_id), as_json(payload)


def append(path, table, rows):
    """Append rows (tuples or an Arrow table) to a directory as a new Parquet file."""
    if not isinstance(rows, pa.Table):
        rows = tables.to_arrow_table(rows, tables.arrow_schema(table.schema))
    table_dir = Path(path)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


def append_to_logs(base_dir, messages, configs):
    """Append to the message log and the config log, and return both paths."""
    message_log = append(base_dir / "messages", tables.SENSOR_MESSAGES, messages)
    return message_log, append(base_dir / "configs", tables.CONFIG_MESSAGES, configs)


def create_data_dir(data_dir, **rows_by_table):
    """Create a data directory containing every table. Unspecified tables are written empty."""
    for table in TABLES:
        append(table.path(str(data_dir)), table, rows_by_table.get(table.name, []))
    return str(data_dir)


def delete_last_commit(output_dir):
    """Simulate a stream that crashed after writing its last micro-batch but before committing it."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def count_executed_stages(spark, job_group):
    """Count the stages executed by a job group. A streaming query's job group is its ``runId``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(1 for stage in stages if stage and stage.numCompletedTasks)


def make_classification_data(num_rows, width=5, seed=0):
    """Generate features and labels. Threats are the minority class; only the first two features are informative."""
    rng = np.random.default_rng(seed)
    labels = (rng.random(num_rows) < 0.25).astype(np.int32)
    values = rng.normal(size=(num_rows, width))
    values[:, :2] += labels[:, None] * np.array([3.5, -2.5])
    return values.round(2), labels


def make_arrow_examples(values, labels, **extra_columns):
    row_ids = np.arange(len(labels)) * 7 + 2**33
    return pa.table(
        {
            "row_id": row_ids,
            "features": to_list_array(values),
            "label": labels,
            **extra_columns,
        }
    )


def make_examples(spark, values, labels, **extra_columns):
    feature_names = tuple(f"f{index:02}" for index in range(values.shape[1]))
    return Examples(
        spark.createDataFrame(make_arrow_examples(values, labels, **extra_columns)),
        feature_names,
    )


def make_payloads(values, labels):
    """Convert synthetic features and labels to payload dicts with feature keys a, b, c and so on."""
    rows = zip(values.tolist(), labels.tolist())
    return [dict(zip("abcdefgh", row)) | {"Is_Malicious": label} for row, label in rows]


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table.name, pq.read_table(table.path(data_dir)))
        return pa.table(connection.sql(statement))


def normalize_rows(table):
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_columns = [
        index
        for index, column in enumerate(columns)
        if not pa.types.is_floating(column.type)
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_columns],
    )


def assert_same_rows(actual, expected):
    actual, expected = normalize_rows(actual), normalize_rows(expected)
    assert len(actual) == len(expected)
    assert not [
        pair for pair in zip(actual, expected) if not all(map(_is_close, *pair))
    ][:3]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=2e-9) or repr(
            left
        ) == repr(right)
    return left == right


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_number(value):
    return float(value) if type(value) in (int, float) else None


def worst_cut(window):
    """Return the maximum ratio of the difference in means to the ADWIN bound over all cut points."""
    n, window = len(window), window - window[0]
    cuts = np.arange(5, n - 4)
    prefix_sums = window.cumsum()
    mean_diff = np.abs(
        prefix_sums[cuts - 1] / cuts
        - (prefix_sums[-1] - prefix_sums[cuts - 1]) / (n - cuts)
    )
    m = 1 / (cuts - 4) + 1 / (n - cuts - 4)
    d = np.log(2 * np.log(n) / 0.002)
    return (mean_diff / (np.sqrt(2 * m * window.var() * d) + 2 * m * d / 3)).max()


def f1_score(pdf):
    scored = pdf.dropna(subset=["label", "prediction"])
    return (
        2
        * (scored.label * scored.prediction).sum()
        / (scored.label.sum() + scored.prediction.sum())
    )


def measure_peak_memory(func):
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_random_block(num_rows, width):
    """Build a block of random binned features with labels that are independent of them."""
    rng = np.random.default_rng(0)
    bins = rng.integers(BINS, size=(width, num_rows), dtype=np.uint8)
    labels = rng.integers(2, size=num_rows)
    return Block(
        np.arange(num_rows, dtype=np.uint64),
        bins,
        labels.astype(float),
        np.ones((1, num_rows), np.int32),
    )
