"""Tests for the command-line interface."""

import inspect

import pytest

from meshwatch import cli
from meshwatch.sources.tables import PREDICTION_MESSAGES
from meshwatch.streaming import quality


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_exposes_its_parameters_as_options(job):
    parameters = list(inspect.signature(job).parameters.values())[1:]
    required = [
        f"--{p.name.replace('_', '-')}=1" for p in parameters if p.default is p.empty
    ]
    arguments = vars(
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), *required])
    )
    assert arguments.pop("job") is job
    assert list(arguments) == [parameter.name for parameter in parameters]


def test_options_are_typed():
    command = "retrain-on-drift --message-log m --config-log c --output o --sensor-topics a b --buffer-size 7"
    arguments = cli.build_parser().parse_args(command.split())
    assert (arguments.sensor_topics, arguments.buffer_size, arguments.every) == (
        ["a", "b"],
        7,
        None,
    )
    assert "measure-windows" in cli.build_parser().format_help()


def test_streaming_job_processes_all_available_data(
    spark, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    log_path = PREDICTION_MESSAGES.path(small_data_dir)
    cli.main(
        [
            "measure-windows",
            "--prediction-log",
            log_path,
            "--output",
            str(tmp_path),
            "--window-size",
            "120",
        ]
    )
    assert quality.read_finished_windows(spark, str(tmp_path)).count() == 2
