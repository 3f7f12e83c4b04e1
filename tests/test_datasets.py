"""Tests for the jobs that read and write readings as CSV."""

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from meshwatch.jobs import datasets
from meshwatch.records import RECORD_KEYS
from meshwatch.sources.csv_files import read_readings
from meshwatch.sources.tables import NODE_READINGS
from tests.support import append, assert_same_rows, timestamp_at


def test_training_table_round_trips_through_csv_and_is_overwritten(spark, tmp_path):
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    rows = [
        (n + 2**40, 5, timestamp_at(n), "unknown", *[x] * 17, n - 2 or None)
        for n, x in enumerate(edge_cases)
    ]
    raw_path = append(tmp_path / "raw", NODE_READINGS, rows)
    datasets.build_training_table(spark, raw_path, str(tmp_path))
    training_df = datasets.build_training_table(spark, raw_path, str(tmp_path))
    assert [repr(tuple(row)) for row in sorted(training_df.collect())] == [
        repr((r[0], *r[4:])) for r in rows
    ]
    assert_same_rows(read_readings(spark, f"{tmp_path}/training_table"), training_df)


def test_raw_csv_is_typed_and_assigned_row_ids_in_file_order(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    lines = [
        f"{n},2025-03-03T00:00:00Z,10.0.0.1,{n / 2 if n else 'n/a'},{n},{n % 2}.0"
        for n in range(200)
    ]
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        "\n".join(["Node_ID,Timestamp,IP_Address,SNR,Hop Count,Is_Malicious", *lines])
    )
    training_df = datasets.build_training_table(spark, str(raw_path), str(tmp_path))
    assert training_df.columns == ["row_id", "snr", "Hop Count", "is_malicious"]
    assert sorted(map(tuple, training_df.collect())) == [
        (n + 1, n / 2 or None, n, n % 2) for n in range(200)
    ]


def test_missing_identifier_columns_raise(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("row_id,Node_ID,SNR,Is_Malicious\n1,1,2.0,0\n")
    with pytest.raises(ValueError, match="reported_at, ip_address"):
        datasets.build_training_table(spark, f"{tmp_path}/raw.csv", str(tmp_path))


def test_shards_are_equal_sized_contiguous_and_written_in_order(
    spark, small_data_dir, tmp_path
):
    table = pq.read_table(NODE_READINGS.path(small_data_dir)).sort_by(
        [("row_id", "descending")]
    )[:798]
    raw_path = append(tmp_path / "raw", NODE_READINGS, table)
    records = (
        datasets.shard_dataset(spark, raw_path, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )

    assert records.row_id.tolist() == sorted(table["row_id"].to_pylist())[:795]
    assert records.shard.tolist() == [
        shard for shard in range(1, 6) for _ in range(159)
    ]
    is_fixed_ip = records.pinged_ip.isin(datasets.FIXED_ADDRESSES)
    assert (
        0.15 < is_fixed_ip.mean() < 0.25
        and records.pinged_ip[is_fixed_ip].nunique() == 4
    )
    octets = records.pinged_ip[~is_fixed_ip].str.split(".", expand=True).astype(int)
    assert (
        octets.shape[1] == 4
        and (octets.min() < 8).all()
        and octets.max().between(248, 255).all()
    )
    for shard, expected in records.groupby("shard"):
        written = pd.concat(
            map(pd.read_csv, sorted(tmp_path.glob(f"shards/shard={shard}/*.csv")))
        )
        assert tuple(written.columns) == RECORD_KEYS
        assert written.Pinged_IP.tolist() == expected.pinged_ip.tolist()
