"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meshwatch.jobs import (
    datasets,
    detection,
    selection,
    studies,
    training,
    upload_race,
    uploads,
)
from meshwatch.session import build_session
from meshwatch.streaming import (
    archive,
    delivery,
    feature_ranking,
    ingestion,
    kafka,
    quality,
    retraining,
    scoring,
    selectors,
    serving,
    threats,
)
from meshwatch.streaming.training import forward_and_train

JOBS: tuple[Callable[..., DataFrame | StreamingQuery], ...] = (
    detection.detect_threats,
    kafka.import_topics,
    kafka.export_log,
    ingestion.ingest_requests,
    ingestion.parse_records,
    archive.archive_messages,
    datasets.build_training_table,
    datasets.shard_dataset,
    uploads.load_uploads,
    uploads.export_upload,
    selection.select_features,
    selection.race_selectors,
    upload_race.race_uploads,
    selection.compare_selectors,
    studies.evaluate_configs,
    feature_ranking.rank_features,
    selectors.track_configs,
    selectors.merge_topics,
    training.train_detector,
    training.cross_validate,
    training.train_multiclass,
    training.train_by_topic,
    training.train_by_client,
    forward_and_train,
    retraining.retrain_on_drift,
    studies.study_models,
    scoring.score_messages,
    serving.score_topics,
    training.score_archive,
    studies.challenge_deployed_model,
    quality.measure_windows,
    selectors.watch_drift,
    threats.count_by_hour,
    threats.track_sensors,
    threats.screen_pings,
    delivery.drop_resends,
    delivery.find_late_messages,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace contains the selected ``job`` and its keyword arguments."""
    parser = argparse.ArgumentParser(
        "meshwatch", description="Threat detection for sensor networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    options = {
        "type": (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then await termination (streaming) or show the result (batch)."""
    args = vars(build_parser().parse_args(argv))
    result = args.pop("job")(build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(50, truncate=False)
