"""Tests that compare drift alarms with a brute-force check of every cut point in the window."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meshwatch.operators import adwin, drift
from meshwatch.session import RANGE_ROWS
from tests.support import make_examples, worst_cut


def make_step_series(seed, levels, length, noise, trend=0.0):
    means = np.repeat(levels, length) + trend * np.arange(len(levels) * length)
    return means + np.random.default_rng(seed).normal(0, noise, len(means))


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    levels=st.lists(st.floats(-20, 20), min_size=1, max_size=5),
    length=st.integers(3, 700),
    noise=st.sampled_from([0.0, 0.02, 1.0, 30.0]),
    trend=st.sampled_from([0.0, 0.001]),
    border=st.integers(0, 2000),
)
def test_alarms_match_brute_force_and_ignore_batch_boundaries(
    seed, levels, length, noise, trend, border
):
    series = make_step_series(seed, levels, length, noise, trend) + 1e6
    detected, _ = adwin.scan(None, series[:, None])
    alarms = {row + 1: (size, means[0]) for row, size, means in detected}
    start = 0
    assert all(end % 32 == 0 for end in alarms)
    for end in range(32, len(series) + 1, 32):
        bound_ratio = worst_cut(series[start:end])
        if end in alarms:
            assert bound_ratio > adwin.MARGIN * 0.999
            assert alarms[end] == (
                end - start,
                pytest.approx(series[start:end].mean(), abs=1e-6),
            )
            start = end
        else:
            assert bound_ratio < 1.72

    before, window = adwin.scan(None, series[:border, None])
    after, _ = adwin.scan(
        window and adwin.Window.from_json(window.to_json()), series[border:, None]
    )
    assert [row + 1 for row, *_ in before] + [
        border + row + 1 for row, *_ in after
    ] == list(alarms)


def test_long_stationary_series_has_no_alarms_and_small_state():
    alarms, window = adwin.scan(
        None, make_step_series(0, [100.0], 100_000, 25.0)[:, None]
    )
    assert alarms == [] and window.size == 100_000 and len(window.cuts) < 120


@pytest.mark.parametrize("jointly", [False, True])
def test_parallel_detection_matches_sequential_scan(
    spark, setting, monkeypatch, tmp_path, jointly
):
    setting(RANGE_ROWS, 1000)
    monkeypatch.setattr(drift, "cores", lambda _: 2)
    values = np.column_stack(
        [
            make_step_series(1, [0, 0, 2, 2, 2, -1], 1000, 1),
            make_step_series(2, [5, 9, 9], 2000, 2),
        ]
    )
    values[::17, 1] = np.nan
    topics = np.where(np.arange(6000) % 5 == 0, "calm", "hot")
    values[topics == "calm"] = 1.0
    examples_df = make_examples(spark, values, np.zeros(6000), topic=topics).rows
    alarms_df, windows = drift.detect_drift(
        examples_df, {}, jointly, f"{tmp_path}/alarms"
    )

    row_ids = np.array(
        sorted(row.row_id for row in examples_df.select("row_id").collect())
    )
    expected = []
    for series_id, series_values in enumerate(
        [values] if jointly else [values[:, :1], values[:, 1:]]
    ):
        mask = (topics == "hot") & np.isfinite(series_values).all(axis=1)
        detected, window = adwin.scan(None, series_values[mask])
        expected += [
            ("hot", series_id, row_ids[mask][row], size) for row, size, _ in detected
        ]
        assert windows["hot", series_id].size == window.size
    assert len(expected) >= 2
    assert sorted(row[:4] for row in alarms_df.collect()) == expected
    assert windows["calm", 0].size == 1200


@pytest.mark.parametrize("period", [1, 2, 7, 100, 10**6])
def test_segment_rescans_are_bounded_for_any_alarm_frequency(period):
    scan_range, num_scanned = range(4_096), 0
    while scan_range.start < 4_096:
        num_scanned += len(scan_range)
        scan_range = drift.next_scan_range(
            scan_range, next((i for i in scan_range if i % period == period - 1), None)
        )
    assert num_scanned <= 4 * 4_096
